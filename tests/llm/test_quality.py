"""Test the quality classifier against a brute-force k-NN search and on held-out labels."""

import numpy as np
import pytest

from hpcledger.llm.quality import QualityClassifier, compute_term_vector
from hpcledger.llm.queries import quality_scores
from hpcledger.llm.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def text_of(number):
    """Return clean text for even numbers and one of three kinds of synthetic low-quality text for odd numbers."""
    tokens = words(60 + number % 50, number)
    low_quality_texts = (
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(word for word in tokens[:8] for _ in range(12)),
    )
    return low_quality_texts[number % 3] if number % 2 else " ".join(tokens)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, map(text_of, range(300)))
    return QualityClassifier(
        docs.union(docs),
        table(spark, labels, LABEL_SCHEMA),
        max_examples=120,
        neighbours=25,
    )


def test_scores_match_weighted_nearest_neighbour_vote(spark, classifier):
    texts = [text_of(seed) for seed in range(1000, 1040)] + [
        f"{text_of(2)} {text_of(3)}"
    ]
    actual = collect_by_id(classifier.classify(documents(spark, texts)))
    space = classifier.space
    assert len(space.labels) == 120
    for doc_id, text in enumerate(texts):
        vector = compute_term_vector(text.encode()) @ space.projection
        similarities = space.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-25:]
        assert actual[doc_id].score == pytest.approx(
            np.average(space.labels[nearest], weights=similarities[nearest])
        )
    assert [actual[doc_id].predicted for doc_id in range(40)] == [1, 0] * 20


def test_scores_full_text_and_handles_null_duplicate_and_empty_input(spark, classifier):
    text_with_noisy_suffix = (
        f"{generate_text(2000)} {'!! '.join(words(200_000)).upper()}"
    )
    docs = with_clashing_columns(
        table(
            spark,
            [(1, text_with_noisy_suffix, "a"), (None, generate_text(80), None)] * 2,
        )
    )
    assert classifier.drop_rejected(docs).collect() == [
        row for row in docs.collect() if row.doc_id is None
    ]
    blank_rows = classifier.classify(documents(spark, [None, ""])).collect()
    assert [row.score for row in blank_rows] == pytest.approx(
        [classifier.space.prior] * 2
    )
    assert classifier.classify(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 0)], 0.0), ([(1, 1)], 1.0)])
def test_scores_are_constant_with_at_most_one_label(spark, labels, score):
    docs = documents(spark, [None, "some words"])
    actual = (
        QualityClassifier(docs, table(spark, labels, LABEL_SCHEMA))
        .classify(docs)
        .collect()
    )
    assert [row.score for row in actual] == [score, score]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    held_out = quality_scores(spark, data_dir).filter("held_out")
    rows = held_out.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
