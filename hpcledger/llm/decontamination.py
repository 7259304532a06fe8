"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: A-Z are lowercased, and every non-alphanumeric ASCII
character is a word separator. The automaton is built once and broadcast, and each document is scanned once in a
map-only pass, with no shuffle.

Windows (word n-grams) overlap, so indexing all of them would store each word up to n times. Instead, the automaton
stores each item once, split into segments of half a window. Every window contains a complete segment, and the few
candidate windows around each matched segment are verified by their 128-bit digests.

A benchmark too large for a worker's memory is split into shards. The corpus is then scanned once per shard, and
the final scan merges in the hits from the other shards, giving the same result.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.batches import make_text_udf, utf8
from hpcledger.operators.keyed import join_lookup, make_unique_column_name
from hpcledger.operators.ordered import Earlier, with_prefix_aggregates
from hpcledger.runtime import checkpoint

SPACE = ord(" ")
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
OVERLAP_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_SCHEMA}, word_runs {SPANS_SCHEMA}"

DIGEST_DTYPE = "S16"


class _Matcher(NamedTuple):
    """Broadcast state used to scan documents. The automaton's values are match lengths in words.

    ``digests`` holds the sorted window digests of all items, and ``owners`` each digest's index into ``item_ids``.
    """

    automaton: ahocorasick.Automaton | None
    window_words: int
    digests: np.ndarray
    owners: np.ndarray
    item_ids: list[str | None]


class Benchmark:
    """A set of benchmark items to detect in a corpus and exclude from it.

    Each of an item's ``text_columns`` yields sliding windows of ``window_words`` words; a shorter text is a single
    window, and a null or wordless text yields none. Duplicate items count once. Items with a null id are matched but
    omitted from ``item_ids``. A document is contaminated if matching windows cover at least one in ``hit_one_in``
    of its words.

    Every Python worker holds a copy of the automaton, at about 50 bytes per byte of text. To limit memory use, no
    more items are added to an automaton once it reaches ``max_bytes`` of text.
    """

    def __init__(
        self,
        items: DataFrame,
        *,
        id_column: str = "item_id",
        text_columns: Sequence[str] = ("text",),
        window_words: int = 13,
        hit_one_in: int = 20,
        max_bytes: int = 8 * 2**20,
    ) -> None:
        if window_words < 1:
            raise ValueError("A window needs at least one word")
        texts = items.select(
            F.col(id_column).cast("string").alias("id"),
            F.explode(F.array(*map(utf8, text_columns))).alias("text"),
        ).filter(F.length("text") > 0)
        n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        *self._other_parts, last_shard = (
            [texts] if n_bytes <= max_bytes else _cut(texts, n_bytes, max_bytes)
        )
        self._window_words = window_words
        self._hit_one_in = hit_one_in
        self._automaton = self._broadcast(last_shard)

    def overlap(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each document's id, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` flag.

        ``item_ids`` are sorted as strings. ``spans`` locate the runs of matched words in the original text, as
        0-based, end-exclusive code point offsets. A null text has no words, and duplicate rows produce duplicate
        results. Texts are never truncated, and empty input produces empty output.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        scanned = self._with_overlap(texts, "text", "found")
        is_contaminated = self._is_contaminated(F.col("found")).alias("contaminated")
        return scanned.select(
            F.col("id").alias(id_column), "found.*", is_contaminated
        ).drop("word_runs")

    def drop_contaminated(
        self, docs: DataFrame, *, text_column: str = "text"
    ) -> DataFrame:
        """Filter out contaminated rows, preserving all columns. Rows with null or empty text are kept."""
        overlap_column = make_unique_column_name(docs, "found")
        return (
            self._with_overlap(docs, text_column, overlap_column)
            .filter(~self._is_contaminated(F.col(overlap_column)))
            .drop(overlap_column)
        )

    def _with_overlap(
        self, docs: DataFrame, text_column: str, overlap_column: str
    ) -> DataFrame:
        if not self._other_parts:
            return docs.withColumn(overlap_column, _scan(self._automaton, text_column))
        join_key = make_unique_column_name(docs, "digest")
        overlap = F.col(overlap_column)
        keyed = docs.withColumn(join_key, F.md5(utf8(text_column)))

        def find_hits(shard: DataFrame) -> DataFrame:
            broadcast_matcher = self._broadcast(shard)
            scanned = keyed.select(
                join_key, _scan(broadcast_matcher, text_column).alias(overlap_column)
            )
            hits = checkpoint(scanned.filter(overlap["n_hit"] > 0).distinct())
            broadcast_matcher.destroy()
            return hits

        merged_fields = [
            F.flatten(F.collect_list(overlap[field])).alias(field)
            for field in ("item_ids", "word_runs")
        ]
        previous_hits = (
            reduce(DataFrame.union, map(find_hits, self._other_parts))
            .groupBy(join_key)
            .agg(F.struct(*merged_fields).alias(overlap_column))
        )
        joined = join_lookup(keyed, previous_hits, [join_key], "left").drop(join_key)
        return joined.withColumn(
            overlap_column, _scan(self._automaton, text_column, overlap)
        )

    def _broadcast(self, shard: DataFrame) -> Broadcast:
        return shard.sparkSession.sparkContext.broadcast(
            tuple(_build_matcher(shard.collect(), self._window_words))
        )

    def _is_contaminated(self, overlap: Column) -> Column:
        return (overlap["n_hit"] > 0) & (
            self._hit_one_in * overlap["n_hit"] >= overlap["n_words"]
        )


def _cut(texts: DataFrame, n_bytes: int, max_bytes: int) -> list[DataFrame]:
    aggregates = {"before": Earlier.sum(F.length("text"))}
    with_offsets = checkpoint(
        with_prefix_aggregates(
            texts.withColumn("benchmark", F.lit(0)),
            ["benchmark"],
            ["text", "id"],
            aggregates,
        )
    )
    shard_id = F.floor(F.coalesce("before", F.lit(0)) / max_bytes)
    return [
        with_offsets.filter(shard_id == i).select("id", "text")
        for i in range((n_bytes - 1) // max_bytes + 1)
    ]


def _scan(
    broadcast_matcher: Broadcast, text_column: str, *previous_hits: Column
) -> Column:
    def compute_overlaps(*columns: list) -> list[tuple]:
        return [
            _compute_overlap(_Matcher(*broadcast_matcher.value), *row)
            for row in zip(*columns)
        ]

    return make_text_udf(compute_overlaps, OVERLAP_SCHEMA)(text_column, *previous_hits)


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    return b" " + b" ".join(words) + b" "


def _hash_windows(words: list[bytes], windows: Iterable[Sequence[int]]) -> np.ndarray:
    digests = (
        xxhash.xxh3_128_digest(b" ".join(words[start:end])) for start, end in windows
    )
    return np.frombuffer(b"".join(digests), DIGEST_DTYPE)


def _max_piece_words(window_words: int) -> int:
    """Return the largest segment length, in words, for which every window contains a complete segment."""
    return (window_words + 1) // 2


def _build_matcher(
    items: Sequence[tuple[str | None, bytes]], window_words: int
) -> _Matcher:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    segment_words = _max_piece_words(window_words)
    item_ids, digests_by_item = [], []
    for item_id, text in dict.fromkeys(
        (item_id, bytes(text)) for item_id, text in items
    ):
        if words := text.translate(NORMALISATION_TABLE).split():
            length = segment_words if len(words) >= window_words else len(words)
            for start in range(0, len(words) - length + 1, length):
                automaton.add_word(
                    _join_padded(words[start : start + length]).decode("latin-1"),
                    length,
                )
            starts = range(max(len(words) - window_words, 0) + 1)
            digests_by_item.append(
                np.unique(
                    _hash_windows(
                        words, ((start, start + window_words) for start in starts)
                    )
                )
            )
            item_ids.append(item_id)
    automaton.make_automaton()
    digests = np.concatenate([np.zeros(0, DIGEST_DTYPE), *digests_by_item])
    item_indices = np.repeat(
        np.arange(len(digests_by_item), dtype=np.int32), list(map(len, digests_by_item))
    )
    order = np.argsort(digests)
    return _Matcher(
        automaton if item_ids else None,
        window_words,
        digests[order],
        item_indices[order],
        item_ids,
    )


def _find_candidate_windows(matcher: _Matcher, words: list[bytes]) -> np.ndarray | None:
    """Return the word ranges of all matches and of all windows containing a matched segment, or None if no match."""
    padded_text = _join_padded(words)
    window_words = matcher.window_words
    matches = (
        []
        if matcher.automaton is None
        else list(matcher.automaton.iter(padded_text.decode("latin-1")))
    )
    if not matches:
        return None
    end_offsets, lengths = np.array(matches, np.int64).T
    ends = np.searchsorted(
        np.flatnonzero(np.frombuffer(padded_text, np.uint8) == SPACE), end_offsets
    )
    segment_words = _max_piece_words(window_words)
    starts = np.unique(
        ends[lengths == segment_words, None]
        - np.arange(segment_words, window_words + 1)
    )
    starts = starts[(starts >= 0) & (starts + window_words <= len(words))]
    return np.column_stack(
        [np.append(ends - lengths, starts), np.append(ends, starts + window_words)]
    )


def _find_occurrences(
    matcher: _Matcher, words: list[bytes]
) -> tuple[np.ndarray, set[str]]:
    """Return the word ranges where benchmark windows occur in a text, and the ids of the matching items."""
    windows = _find_candidate_windows(matcher, words)
    if windows is None:
        return np.zeros((0, 2), np.int64), set()
    digests = _hash_windows(words, zip(*windows.T.tolist()))
    left, right = (
        np.searchsorted(matcher.digests, digests, side) for side in ("left", "right")
    )
    item_indices = np.concatenate(
        [
            matcher.owners[low:high]
            for low, high in set(zip(left.tolist(), right.tolist()))
        ]
    )
    return windows[left < right], {
        matcher.item_ids[index] for index in set(item_indices.tolist())
    } - {None}


def _compute_overlap(
    matcher: _Matcher, text: bytes, previous_hits: dict | None = None
) -> tuple:
    normalised = text.translate(NORMALISATION_TABLE)
    words = normalised.split()
    hit_ranges, item_ids = _find_occurrences(matcher, words)
    if not len(hit_ranges) and not previous_hits:
        return len(words), 0, [], [], []
    if previous_hits:
        hit_ranges = np.vstack(
            [
                hit_ranges,
                [(run["start"], run["end"]) for run in previous_hits["word_runs"]],
            ]
        )
        item_ids.update(previous_hits["item_ids"])
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(words) + 1) for indices in hit_ranges.T
    )
    hit_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
    return (
        len(words),
        int(hit_mask.sum()),
        sorted(item_ids),
        _to_original_spans(normalised, hit_mask),
        list(zip(*_find_runs(hit_mask))),
    )


def _to_original_spans(
    normalised: bytes, hit_mask: np.ndarray
) -> list[tuple[int, int]]:
    """Map runs of matched words to code point spans in the original text. Normalisation preserves byte offsets."""
    data = np.frombuffer(normalised, np.uint8)
    word_starts, word_ends = _find_runs(data != SPACE)
    run_starts, run_ends = _find_runs(hit_mask)
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    spans = np.column_stack([word_starts[run_starts], word_ends[run_ends - 1]])
    return [
        tuple(span)
        for span in (spans - np.searchsorted(continuation_bytes, spans)).tolist()
    ]


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
