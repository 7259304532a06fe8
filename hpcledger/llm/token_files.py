"""Read and write flat token files for training: contiguous ids, an end-of-document id after each text, and no index.

Tasks access the files through Arrow file systems, which support byte-range reads, whereas Spark's readers load
the whole file.
"""

import base64
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hpcledger.llm.batches import utf8
from hpcledger.operators.ordered import Earlier, with_prefix_aggregates
from hpcledger.runtime import checkpoint, make_folder

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# tiktoken's splitter overflows its stack on very long runs, so texts with a run this long are pre-split in Python.
LONG_RUN_THRESHOLD = 8192


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: little-endian unsigned ids of ``width`` bytes, with ``separator`` ending each document."""

    separator: int = 50256
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (1, 2, 4, 8) or not 0 <= self.separator < 256**self.width:
            raise ValueError(
                f"The width must be 1, 2, 4 or 8 bytes and hold the separator: {self}"
            )

    @property
    def dtype(self) -> str:
        """The NumPy dtype string of the token ids."""
        return f"<u{self.width}"


def count_tokens(
    spark: SparkSession,
    paths: Sequence[str],
    layout: TokenFormat = TokenFormat(),
    *,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the given files and folders, with its position and token count.

    The output columns are ``path``, ``ordinal``, ``offset``, ``n_tokens`` and ``closed``.

    The blocks of a file are searched for separators in parallel. A prefix scan over per-block summaries then gives
    each block the number of preceding documents and the start of its first document, which may be many blocks back.

    Ordinals and offsets are zero-based within a file, and ``n_tokens`` excludes the separator. Consecutive
    separators delimit an empty document. Tokens after the last separator form a document with ``closed`` set to
    false, and a truncated final id is ignored. Empty files and empty folders produce no rows.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(
                    block["path"],
                    block["start"],
                    block_tokens,
                    block["file_tokens"],
                    layout,
                )
                yield batch.slice(row_index, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    files = spark.read.format("binaryFile").load(list(paths))
    sizes = files.selectExpr(
        "_metadata.file_path AS path", f"length div {layout.width} AS file_tokens"
    ).distinct()
    starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = sizes.filter(F.col("file_tokens") > 0).withColumn(
        "start", F.explode(starts)
    )
    # The rows are tiny but expensive to process, so fix the partition count to stop Spark from coalescing them.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    scanned = checkpoint(
        blocks.repartition(n_partitions, "path", "start").mapInArrow(
            scan_blocks, f"{blocks.schema.toDDL()}, ends array<bigint>"
        )
    )

    summaries = scanned.select(
        "path",
        "start",
        F.size("ends").alias("documents"),
        F.array_max("ends").alias("last"),
    )
    prefix_aggs = {
        "documents_before": Earlier.sum(F.col("documents")),
        "end_before": Earlier.max(F.col("last")),
    }
    joined = scanned.join(
        with_prefix_aggregates(summaries, ["path"], ["start"], prefix_aggs),
        ["path", "start"],
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.coalesce("end_before", F.lit(-1))), 1, F.size("ends")
    )
    documents = joined.select(
        "*", F.posexplode(F.arrays_zip(previous_ends.alias("previous"), "ends"))
    )
    return documents.select(
        "path",
        (F.coalesce("documents_before", F.lit(0)) + F.col("pos")).alias("ordinal"),
        (F.col("col.previous") + 1).alias("offset"),
        (F.col("col.ends") - F.col("col.previous") - 1).alias("n_tokens"),
        (F.col("col.ends") < F.col("file_tokens")).alias("closed"),
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    layout: TokenFormat = TokenFormat(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the full texts into one file per partition, and return each row's id, ``file_name`` and ``ordinal``.

    ``vocabulary`` is the path to a BPE ranks file, and defaults to the one in TOKENIZER_DIR. A null text is written
    as an empty document, and special-token strings are encoded as ordinary text. Tokenization is exact for texts
    and runs of any length, and empty input produces no tokens. Files appear only once complete and are named by
    content hash, so task retries are idempotent.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a vocabulary, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
        )
    spark = docs.sparkSession
    lines = (
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)
    }
    if layout.separator in ranks.values() or max(ranks.values()) >= 256**layout.width:
        raise ValueError(
            f"The vocabulary uses the separator, or has ids too large for {layout}"
        )
    broadcast_ranks = spark.sparkContext.broadcast(ranks)
    uri = make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(broadcast_ranks.value)
        filesystem, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        digest = xxhash.xxh3_64()
        doc_ids = []
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for batch in batches:
                for text in batch["text"]:
                    token_ids = [
                        *encode(text.as_py().decode(errors="replace")),
                        layout.separator,
                    ]
                    token_bytes = np.array(token_ids, layout.dtype).tobytes()
                    digest.update(token_bytes)
                    file.write(token_bytes)
                # Copy the ids so that they don't keep the batch's texts in memory.
                doc_ids.append(pa.concat_arrays([batch["id"]]))
        file_name = (
            f"part-{TaskContext.get().partitionId():05}-{digest.hexdigest()}.bin"
        )
        filesystem.move(temp_path, f"{root}/{file_name}")
        if n_docs := sum(map(len, doc_ids)):
            index = {
                "id": pa.chunked_array(doc_ids),
                "file_name": pa.repeat(file_name, n_docs),
                "ordinal": np.arange(n_docs),
            }
            yield from pa.table(index).to_batches()

    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    schema = (
        StructType([texts.schema["id"]])
        .add("file_name", "string")
        .add("ordinal", "long")
    )
    return checkpoint(texts.mapInArrow(write_partition, schema)).withColumnRenamed(
        "id", id_column
    )


def _find_document_ends(
    url: str, start: int, block_tokens: int, file_tokens: int, layout: TokenFormat
) -> np.ndarray:
    """Return a block's separator positions, plus the end of file if it is the last block and has no trailing separator."""
    n_tokens = min(block_tokens, file_tokens - start)
    filesystem, path = FileSystem.from_uri(url)
    with filesystem.open_input_file(path) as file:
        tokens = np.frombuffer(
            file.read_at(n_tokens * layout.width, start * layout.width),
            layout.dtype,
            n_tokens,
        )
    ends = np.flatnonzero(tokens == layout.separator) + start
    is_unterminated = start + n_tokens == file_tokens and tokens[-1] != layout.separator
    return np.append(ends, file_tokens) if is_unterminated else ends


def _build_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    text_encoder, piece_encoder = (
        tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )

    def encode(text: str) -> list[int]:
        chunks = (
            text[end - LONG_RUN_THRESHOLD : end]
            for end in range(LONG_RUN_THRESHOLD, len(text), LONG_RUN_THRESHOLD)
        )
        if all(len(chunk.split(maxsplit=1)) == 2 for chunk in chunks):
            return text_encoder.encode_ordinary(text)
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, text)
            for token in piece_encoder.encode_ordinary(piece)
        ]

    return encode
