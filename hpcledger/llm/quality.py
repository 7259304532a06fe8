"""Score text quality with a k-nearest-neighbours classifier in a latent semantic analysis (LSA) space.

A text's terms are its hashed words, its character-class trigrams, and the repeat distances of its words and word
bigrams. Term frequencies are weighted by inverse document frequency (IDF) and reduced with truncated SVD. The
labelled vectors are broadcast and each batch of documents is multiplied against all of them, so the neighbour
search is exact and the corpus is not shuffled.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.batches import TEXTS_PER_BATCH, splitmix64, make_text_udf, hash_words

# Character classes by byte. Non-ASCII bytes count as lowercase letters, and unlisted bytes form one extra class.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
N_CLASSES = len(BYTE_CLASSES) + 1
CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        N_CLASSES - 1,
    )
    for byte in range(256)
)

WORD_TERMS = 512
DISTANCE_TERMS = 8
N_TERMS = WORD_TERMS + N_CLASSES**3 + 2 * DISTANCE_TERMS

# Minimum passing score. Also the score of every text when there are no labelled examples.
QUALITY_THRESHOLD = 0.5


class LatentSpace(NamedTuple):
    """Model state that executors need for scoring: the term-to-latent projection and the labelled vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


class QualityClassifier:
    """A classifier fitted on the documents that ``labels`` marks as good (1) or bad (0).

    At most ``max_examples`` documents are used, sampled by lowest id hash. This bounds the data collected to the
    driver (2 KB per example) and broadcast (8 bytes per dimension per example). Null labels and ids are ignored;
    multiple labels for the same id or for identical texts are averaged.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_examples: int = 6000,
        dimensions: int = 48,
        neighbours: int = 5,
    ) -> None:
        if min(max_examples, dimensions, neighbours) < 1:
            raise ValueError("max_examples, dimensions and neighbours must be positive")
        texts_df = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        labels_df = labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).cast("double").alias("label"),
        )
        self.space = _fit_latent_space(
            *_sample_examples(texts_df, labels_df, max_examples), dimensions
        )
        self._shared_space = docs.sparkSession.sparkContext.broadcast(tuple(self.space))
        self._neighbours = neighbours

    def score(self, text_column: str = "text") -> Column:
        """Return the similarity-weighted fraction of good neighbours, from 0 to 1, based only on the row's full text.

        All neighbours tied for k-th place are included. A text with no similar example, such as a null or empty
        one, gets the prior: the fraction of good examples.
        """
        broadcast_space = self._shared_space
        neighbours = self._neighbours

        def score_batch(texts: list[bytes]) -> np.ndarray:
            return score_by_neighbours(
                np.stack([compute_term_vector(text) for text in texts]),
                LatentSpace(*broadcast_space.value),
                neighbours,
            )

        return make_text_udf(score_batch, "double")(text_column)

    def classify(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``score`` and ``predicted`` (1 if it passes, else 0). Empty input gives empty output."""
        scored_df = docs.select(id_column, self.score(text_column).alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def drop_rejected(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Filter to the rows that meet the quality threshold, keeping all columns."""
        return docs.filter(self.score(text_column) >= QUALITY_THRESHOLD)


def compute_term_vector(text: bytes) -> np.ndarray:
    """Return square-rooted term frequencies, normalised per feature group so groups weigh equally at any text length."""
    word_hashes = hash_words(text)
    classes = np.frombuffer(text.translate(CLASS_OF_BYTE), np.uint8).astype(np.int16)
    feature_groups = (
        np.bincount(
            (word_hashes % np.uint64(WORD_TERMS)).astype(np.intp), minlength=WORD_TERMS
        ),
        np.bincount(
            (classes[:-2] * N_CLASSES + classes[1:-1]) * N_CLASSES + classes[2:],
            minlength=N_CLASSES**3,
        ),
        _repeat_distance_histogram(word_hashes),
        _repeat_distance_histogram(splitmix64(word_hashes[:-1]) + word_hashes[1:]),
    )
    return np.sqrt(
        np.concatenate([counts / max(counts.sum(), 1) for counts in feature_groups]),
        dtype=np.float32,
    )


def score_by_neighbours(
    term_vectors: np.ndarray, space: LatentSpace, neighbours: int
) -> np.ndarray:
    """Score a batch of term vectors against all labelled vectors."""
    scores = np.full(len(term_vectors), space.prior)
    if len(space.labels):
        similarities = (
            _normalise_rows(term_vectors @ space.projection) @ space.vectors.T
        )
        kth_index = max(len(space.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index] - 1e-12, 1e-12
        )
        text_indices, neighbour_indices = np.nonzero(
            similarities >= min_similarity[:, None]
        )
        weights = similarities[text_indices, neighbour_indices]
        total_weight, positive_weight = (
            np.bincount(text_indices, votes, len(term_vectors))
            for votes in (weights, weights * space.labels[neighbour_indices])
        )
        np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
    return scores.round(12)


def _repeat_distance_histogram(hashes: np.ndarray) -> np.ndarray:
    """Count first occurrences in bin 0, and repeats by distance to the previous occurrence (1, 2-3, 4-7, ...)."""
    order = np.argsort(hashes, kind="stable")
    distances = np.diff(order)[np.diff(hashes[order]) == 0]
    counts = np.bincount(
        np.minimum(np.frexp(distances)[1], DISTANCE_TERMS - 1), minlength=DISTANCE_TERMS
    )
    counts[0] = len(hashes) - len(distances)
    return counts


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term vectors and labels of a bounded, deterministic sample. Only sampled texts are sent to Python.

    Identical texts are deduplicated so that a large group of duplicates can't dominate the nearest neighbours.
    """
    avg_labels_df = (
        labels_df.filter(F.col("label").between(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sample_df = (
        avg_labels_df.join(texts_df, "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    terms_udf = make_text_udf(
        lambda batch: [
            compute_term_vector(text).astype(np.float16).tobytes() for text in batch
        ],
        "binary",
    )
    examples_df = texts_df.join(F.broadcast(sample_df), "id").select(
        "id", "label", terms_udf("text").alias("terms")
    )
    labels_by_terms = defaultdict(list)
    for row in sorted(
        examples_df.groupBy("id", "label").agg(F.min("terms").alias("terms")).collect()
    ):
        labels_by_terms[bytes(row.terms)].append(row.label)
    vectors = np.frombuffer(b"".join(labels_by_terms), np.float16).reshape(-1, N_TERMS)
    return vectors, np.array(
        [sum(labels) / len(labels) for labels in labels_by_terms.values()]
    )


def _fit_latent_space(
    term_vectors: np.ndarray, labels: np.ndarray, dimensions: int
) -> LatentSpace:
    if not len(labels):
        return LatentSpace(
            np.zeros((N_TERMS, 0)), np.zeros((0, 0)), labels, QUALITY_THRESHOLD
        )
    batches = np.split(
        term_vectors, range(TEXTS_PER_BATCH, len(term_vectors), TEXTS_PER_BATCH)
    )
    idf = (
        np.log((1 + len(term_vectors)) / (1 + np.count_nonzero(term_vectors, axis=0)))
        + 1
    )
    tfidf_batches = (_normalise_rows(batch * idf) for batch in batches)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(batch.T @ batch for batch in tfidf_batches)
    )
    projection = (
        idf[:, None]
        * eigenvectors[
            :, np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
        ]
    )
    vectors = np.vstack([_normalise_rows(batch @ projection) for batch in batches])
    return LatentSpace(projection, vectors, labels, float(labels.mean()))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
