"""Helpers for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

TEXTS_PER_BATCH = 256


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def make_text_udf(
    batch_fn: Callable[..., Sequence[Any]], result_type: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn``, which returns one value per text, as an Arrow UDF called with a text column name.

    Each batch of texts is passed as a list of bytes, with nulls as empty bytes. Extra columns are passed as
    additional lists.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BATCH):
                columns = batch.slice(start, TEXTS_PER_BATCH).flatten()
                yield pa.array(
                    batch_fn(*[column.to_pylist() for column in columns]), arrow_type
                )

    return lambda text_column, *extra_columns: text_udf(
        F.struct(utf8(text_column), *extra_columns)
    )


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word, in order, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Every list must contain exactly ``width`` numbers and no nulls."""
    return lists.flatten().to_numpy().reshape(len(lists), width)
