"""Stupid-backoff language model scoring (Brants et al., 2007), implemented as a count, a join and a sum.

1. Documents are tokenised and grouped into blocks. Each block is exploded into one row per distinct n-gram, so
   even the most frequent n-gram is emitted only once per block.
2. Those rows are partitioned by n-gram key (the full 64-bit hash) and aggregated into the count table.
3. The count table is joined to the exploded n-grams.
4. The counts are regrouped by block and expanded to one row per word. Each word backs off to its longest known
   n-gram, and the log scores are summed per document.

Larger inputs produce more blocks and partitions rather than larger ones. Keys are counted and joined in waves (one
pass per key range), so only one wave's n-grams are on disk at a time. Consecutive rows with the same destination
are packed into a *run*, a single row of arrays, because shuffling a narrow row costs several times as much as
counting it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.batches import (
    find_run_starts,
    splitmix64,
    make_text_udf,
    utf8,
    hash_words,
)
from hpcledger.llm.tables import (
    SHUFFLE_CLEANUP_CONF,
    scratch_tables,
    materialise_parquet,
)
from hpcledger.runtime import rebind_to_session, make_unique_folder_path, clone_session

BLOCK_BYTES = 3 * 2**20

# Longer sequences of rows with the same destination are split into multiple runs.
MAX_RUN_LENGTH = 128

# Keys are computed in batches of this many words so that intermediate arrays fit in the CPU cache.
WORDS_PER_BATCH = 2**13

# Partitions are kept small to limit hash table size. Each task processes several to amortise its startup cost.
PARTITIONS_PER_TASK = 4

# Key of the empty n-gram. It occurs once per word, so its count is the total number of words in the corpus.
EMPTY_KEY = np.uint64(0)

# Each block is a single large row, so Parquet row groups and Arrow batches must be limited to a few rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}

# The aggregation needs fewer columns than the join. Disabling column pruning lets both reuse one n-gram shuffle.
SHUFFLE_REUSE_CONF = {
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ColumnPruning"
}

# Size the codegen fast hash map to hold all keys of a partition. Any overflow falls back to the regular hash map.
HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}


@dataclass(frozen=True)
class NgramCounts:
    """A ``table`` with the ``key`` and ``count`` of each n-gram of up to ``order`` words; see ``ngram_key``.

    To score multiple corpora with one model, write the table to storage and reload it with the same order.
    """

    table: DataFrame
    order: int


def ngram_key(text_column: str) -> Column:
    """Return the key of the n-gram formed by a text's words. Null or blank text maps to the total word count's key."""

    def compute_key(text: bytes) -> np.int64:
        keys = reduce(_extend_keys, hash_words(text), np.array([EMPTY_KEY]))
        return keys.view(np.int64)[0]

    return make_text_udf(lambda texts: [compute_key(text) for text in texts], "bigint")(
        text_column
    )


def count_ngrams(
    corpus: DataFrame,
    *,
    order: int = 3,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> NgramCounts:
    """Count all n-grams in the corpus. Text is split on ASCII whitespace, and only ASCII letters are lowercased."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _cut(batches, block_bytes):
            keys, counts = _Ngrams(*_words(block["text"]), order).counted()
            yield pa.record_batch({"key": keys, "occurrences": counts})

    ngrams = corpus.select(utf8(text_column).alias("text")).mapInArrow(
        count_per_block, "key bigint, occurrences bigint"
    )
    return NgramCounts(_sum_counts_by_key(ngrams), order)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    waves: int = 4,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``log10_score``, ``perplexity``, ``n_backed_off`` and ``n_unknown``.

    A word's score is the relative frequency of the longest known n-gram ending at that word, multiplied by
    ``backoff`` for each context word dropped. An unknown word has a relative frequency of 1 / (corpus words + 1).
    Without ``counts``, n-grams of up to ``order`` words are counted over ``docs`` and scoring is leave-one-out: each
    row's own counts are excluded, as otherwise every n-gram would be known. Duplicate rows still contribute to each
    other's counts. Null or blank text has no words, a score of 0 and a null perplexity. Texts are never truncated,
    and an empty input returns an empty result.

    Increasing ``waves`` reduces shuffle space but recomputes the n-grams more often. It does not affect the scores.
    """
    if min(order, waves) < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order and the waves must be positive, and the backoff factor in (0, 1]"
        )
    spark = docs.sparkSession
    session = clone_session(
        spark,
        SHUFFLE_CLEANUP_CONF
        | LARGE_ROW_PARQUET_OPTIONS
        | SHUFFLE_REUSE_CONF
        | HIGH_CARDINALITY_AGG_CONF,
    )
    table, order = (
        (rebind_to_session(session, counts.table), counts.order)
        if counts
        else (None, order)
    )

    def compute_wave_counts(wave: int) -> DataFrame:
        joined = _joined(
            _exploded(texts, order, wave, waves, partitions), table, partitions
        )
        n_tasks = max(
            partitions // PARTITIONS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        return materialise(_collect_block_counts(joined.coalesce(n_tasks))).withColumn(
            "wave", F.lit(wave)
        )

    with scratch_tables(session, "ngrams") as materialise:
        input_df = rebind_to_session(
            clone_session(spark, LARGE_ROW_PARQUET_OPTIONS),
            docs.select(id_column, utf8(text_column)).toDF("id", "text"),
        )
        blocks = rebind_to_session(
            spark, materialise(_encode_blocks(input_df, block_bytes))
        )
        texts = rebind_to_session(session, blocks.drop("ids"))
        partitions = max(blocks.count(), 1)
        block_counts = rebind_to_session(
            spark, reduce(DataFrame.unionByName, map(compute_wave_counts, range(waves)))
        )
        words = _get_counts_by_word(
            blocks.drop("ids"), block_counts, order, waves, leave_out=table is None
        )
        ids = blocks.select("block", F.posexplode("ids").alias("text", "id"))
        scores = materialise_parquet(
            _compute_backoff_scores(ids, words, order, backoff),
            make_unique_folder_path(spark, "scores"),
        )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words")).alias(
        "perplexity"
    )
    return scores.select(
        F.col("id").alias(id_column),
        "n_words",
        "log10_score",
        perplexity,
        "n_backed_off",
        "n_unknown",
    )


class _Ngrams:
    """The concatenated words of a block, each with its ``text`` index and its ``position`` within that text.

    ``keys[k]`` holds the key of the ``k + 1``-word n-gram ending at each word, or ``EMPTY_KEY`` if there is none.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, order: int) -> None:
        self._words = words
        self._sizes = sizes
        self._order = order

    @cached_property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._sizes), dtype=np.int32), self._sizes)

    @cached_property
    def position(self) -> np.ndarray:
        starts = (np.cumsum(self._sizes) - self._sizes).astype(np.int32)
        return np.arange(len(self._words), dtype=np.int32) - np.repeat(
            starts, self._sizes
        )

    @cached_property
    def keys(self) -> np.ndarray:
        return np.concatenate(list(self._key_stretches()), axis=1)

    def counted(self, wave: int = 0, waves: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return one wave's distinct keys and their counts. A key's index in the result is its *slot*."""
        key_batches = chain(
            [np.array([EMPTY_KEY])], map(np.ravel, self._key_stretches())
        )
        wave_keys = np.concatenate(
            [keys.compress(_assign_waves(keys, waves) == wave) for keys in key_batches]
        )
        wave_keys.sort()
        starts = find_run_starts(wave_keys)
        keys = wave_keys[starts]
        counts = np.diff(starts, append=len(wave_keys))
        counts[keys == EMPTY_KEY] = len(self._words)
        return keys.view(np.int64), counts

    def _key_stretches(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self._words) + 1, WORDS_PER_BATCH):
            overlap = min(start, self._order - 1)
            batch_slice = slice(start - overlap, start + WORDS_PER_BATCH)
            words = self._words[batch_slice]
            position = self.position[batch_slice]
            keys = np.full((self._order, len(words)), EMPTY_KEY)
            keys[0] = words
            for context_len in range(1, self._order):
                keys[context_len, 1:] = _extend_keys(
                    keys[context_len - 1, :-1], words[1:]
                )
                keys[context_len][position < context_len] = EMPTY_KEY
            yield keys[:, overlap:]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    hashes_by_text = [hash_words(text) for text in texts.to_pylist()]
    return np.concatenate(hashes_by_text), np.array(
        [len(words) for words in hashes_by_text]
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd after a byte shuffle, which groups bytes of equal significance."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.copy(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    value_bytes = np.zeros(byte_planes.shape[::-1], np.uint8)
    for byte_index in np.flatnonzero(byte_planes.max(axis=1, initial=0)):
        value_bytes[:, byte_index] = byte_planes[byte_index]
    return value_bytes.view("<i8").ravel()


def _assign_waves(keys: np.ndarray, waves: int) -> np.ndarray:
    """Return each key's wave index. Waves split the key space into equal, ascending ranges."""
    return (keys >> np.uint64(32)) * np.uint64(waves) >> np.uint64(32)


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one word to each."""
    return splitmix64(keys) + words


def _cut(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of text. Duplicate rows may end up in different blocks."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, end in pairwise(
            [*find_run_starts(cumulative_bytes // block_bytes), len(cumulative_bytes)]
        ):
            yield batch[start:end]


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode each ``block`` as its texts' ``ids`` and ``sizes``, with ``words`` as indices into its ``vocabulary``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _cut(batches, block_bytes):
            words, sizes = _words(block["text"])
            encoded = pc.dictionary_encode(words)
            arrays = {
                "sizes": sizes,
                "vocabulary": encoded.dictionary.to_numpy(),
                "words": encoded.indices.to_numpy(),
            }
            ids = pa.ListArray.from_arrays([0, len(block)], block["id"])
            yield pa.record_batch(
                {"ids": ids}
                | {name: [_compress_ints(values)] for name, values in arrays.items()}
            )

    schema = f"ids array<{texts.schema['id'].dataType.simpleString()}>, sizes binary, vocabulary binary, words binary"
    return texts.mapInArrow(encode, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _decode_block_ngrams(block: dict, order: int) -> _Ngrams:
    sizes, vocabulary, words = (
        _decompress_ints(block[name]) for name in ("sizes", "vocabulary", "words")
    )
    return _Ngrams(vocabulary.view(np.uint64)[words], sizes, order)


def _pack_runs(
    shared: dict[str, np.ndarray], listed: dict[str, np.ndarray], by: str
) -> pa.RecordBatch:
    """Pack consecutive rows with equal ``by`` into runs: first value of ``shared`` columns, arrays of ``listed``."""
    n_rows = len(shared[by])
    starts = np.union1d(
        find_run_starts(shared[by]), np.arange(0, n_rows, MAX_RUN_LENGTH)
    )
    offsets = np.append(starts, n_rows).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in listed.items()
    }
    return pa.record_batch(
        {name: values[starts] for name, values in shared.items()} | list_columns
    )


def _exploded(
    blocks: DataFrame, order: int, wave: int, waves: int, partitions: int
) -> DataFrame:
    """Return each block's distinct n-grams for one wave, as runs. ``share`` is the id of the key-range partition."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = _decode_block_ngrams(block, order).counted(wave, waves)
            partition_ids = (
                _assign_waves(keys.view(np.uint64), waves * partitions)
                % np.uint64(partitions)
            ).astype(np.int32)
            shared = {
                "share": partition_ids,
                "block": np.full(len(keys), block["block"]),
                "first_slot": np.arange(len(keys)),
            }
            yield _pack_runs(shared, {"keys": keys, "occurrences": counts}, by="share")

    schema = "share int, block bigint, first_slot bigint, keys array<bigint>, occurrences array<bigint>"
    return blocks.mapInArrow(explode_blocks, schema)


def _explode_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per n-gram."""
    ngrams = runs.select("*", F.posexplode("keys").alias("place", "key"))
    return ngrams.selectExpr(
        "share",
        "block",
        "key",
        "first_slot + place AS slot",
        "occurrences[place] AS occurrences",
    )


def _sum_counts_by_key(ngrams: DataFrame, *dependent_columns: str) -> DataFrame:
    """Return the total ``count`` per key, retaining ``dependent_columns``, which must be determined by the key."""
    return ngrams.groupBy(*dependent_columns, "key").agg(
        F.sum("occurrences").alias("count")
    )


def _joined(runs: DataFrame, table: DataFrame | None, partitions: int) -> DataFrame:
    """Join each block's n-grams to their ``count`` in ``table``, or across all blocks if no table is given."""
    if table is None:
        ngrams = _explode_runs(runs.repartitionById(partitions, "share"))
        # Singleton n-grams are unknown under leave-one-out scoring, so dropping them does not affect the scores.
        table = (
            _sum_counts_by_key(ngrams, "share")
            .filter(F.col("count") > 1)
            .hint("shuffle_hash")
        )
        matched = ngrams.join(table, ["share", "key"])
    else:
        matched = _explode_runs(runs).repartition(partitions, "key").join(table, "key")
    return matched.select("block", "slot", "count")


def _collect_block_counts(joined: DataFrame) -> DataFrame:
    """Collect each block's ``counts`` in slot order, compressed because they are stored until all waves finish."""

    def pack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, slots, counts = (
                batch[name].to_numpy() for name in ("block", "slot", "count")
            )
            yield _pack_runs(
                {"block": blocks},
                {"slots": slots.astype(np.int32), "counts": counts},
                by="block",
            )

    def merge_runs(runs: pa.Table) -> pa.Table:
        slots = pc.list_flatten(runs["slots"]).to_numpy()
        counts = np.zeros(slots.max() + 1, np.int64)
        counts[slots] = pc.list_flatten(runs["counts"]).to_numpy()
        return pa.table(
            {"block": runs["block"][:1], "counts": [_compress_ints(counts)]}
        )

    typed = joined.withColumn("count", F.col("count").cast("bigint"))
    packed = typed.mapInArrow(
        pack_by_block, "block bigint, slots array<int>, counts array<bigint>"
    )
    return packed.groupBy("block").applyInArrow(
        merge_runs, "block bigint, counts binary"
    )


def _get_counts_by_word(
    blocks: DataFrame, block_counts: DataFrame, order: int, waves: int, leave_out: bool
) -> DataFrame:
    """Return one row per word, with the counts of each n-gram ending at that word and of that n-gram's context."""
    count_columns = [
        f"{prefix}_{n}" for prefix in ("count", "context") for n in range(1, order + 1)
    ]
    column_names = ["block", "text", "position", *count_columns]

    def expand_to_words(block: pa.Table, wave_counts: pa.Table) -> pa.Table:
        ngrams = _decode_block_ngrams(block.to_pylist()[0], order)
        keys, slots = _factorize_keys(np.append(EMPTY_KEY, ngrams.keys))
        slots = slots[1:].reshape(ngrams.keys.shape)
        counts_by_slot = np.zeros(len(keys), np.int64)
        wave_offsets = np.searchsorted(
            _assign_waves(keys, waves), np.arange(waves, dtype=np.uint64)
        )
        for row in wave_counts.to_pylist():
            decoded_counts = _decompress_ints(row["counts"])
            counts_by_slot[wave_offsets[row["wave"]] :][
                : len(decoded_counts)
            ] = decoded_counts
        counts = counts_by_slot[slots]
        n_words = np.full(len(ngrams.text), counts_by_slot[0])
        if leave_out:
            counts = np.maximum(
                counts - _count_within_document(slots, ngrams.text, len(keys)), 0
            )
            n_words = np.maximum(n_words - np.bincount(ngrams.text)[ngrams.text], 0)
        context_counts = [n_words, *np.roll(counts[:-1], 1, axis=1)]
        block_ids = pa.repeat(block["block"][0], len(ngrams.text))
        return pa.table(
            [block_ids, ngrams.text, ngrams.position, *counts, *context_counts],
            names=column_names,
        )

    schema = ", ".join(
        [
            "block bigint, text int, position int",
            *(f"{name} bigint" for name in count_columns),
        ]
    )
    return (
        blocks.groupBy("block")
        .cogroup(block_counts.groupBy("block"))
        .applyInArrow(expand_to_words, schema)
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them.

    Sorting values is much faster than argsort, so each index is packed into its key's low bits. A second sort over
    the nearly sorted result fixes the few keys that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_indices = packed.view(np.int64)
    sorted_keys = keys[sort_indices]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_indices = sort_indices[sorted_keys.argsort(kind="stable")]
        sorted_keys = keys[sort_indices]
    starts = find_run_starts(sorted_keys)
    slots = np.empty_like(sort_indices)
    slots[sort_indices] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return sorted_keys[starts], slots


def _count_within_document(
    slots: np.ndarray, text: np.ndarray, n_slots: int
) -> np.ndarray:
    """Count how often each n-gram in ``slots`` occurs within its own document."""
    doc_counts = np.empty_like(slots)
    counts_by_slot = np.zeros(n_slots, np.int64)
    for start, end in pairwise([*find_run_starts(text), len(text)]):
        doc_slots = slots[:, start:end].ravel()
        np.add.at(counts_by_slot, doc_slots, 1)
        doc_counts[:, start:end] = counts_by_slot[doc_slots].reshape(len(slots), -1)
        counts_by_slot[doc_slots] = 0
    return doc_counts


def _compute_backoff_scores(
    ids: DataFrame, words: DataFrame, order: int, backoff: float
) -> DataFrame:
    """Score each word by backing off to its longest known n-gram, then sum the log scores per document."""
    is_unknown = F.col("count_1") == 0
    n_words = F.col("context_1")
    score = F.when(is_unknown, 1 / (n_words + 1)).otherwise(
        F.col("count_1") / F.greatest(n_words, F.lit(1))
    )
    backed_off = F.lit(False)
    for n in range(2, order + 1):
        count = F.col(f"count_{n}")
        context_count = F.col(f"context_{n}")
        has_context = F.col("position") >= n - 1
        is_known = has_context & count.between(1, context_count)
        score = F.when(is_known, count / context_count).otherwise(
            score * F.when(has_context, backoff).otherwise(1.0)
        )
        backed_off = F.when(has_context, ~is_known).otherwise(backed_off)
    doc_scores = words.groupBy("block", "text").agg(
        F.count("*").alias("n_words"),
        F.sum(F.log10(score)).alias("log10_score"),
        F.count_if(backed_off).alias("n_backed_off"),
        F.count_if(is_unknown).alias("n_unknown"),
    )
    return (
        ids.join(doc_scores, ["block", "text"], "left")
        .drop("block", "text")
        .fillna(0, doc_scores.columns[2:])
    )
