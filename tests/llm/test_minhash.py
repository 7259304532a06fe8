"""Near-duplicate groups equal those found by comparing all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from hpcledger.llm import minhash
from hpcledger.llm.minhash import (
    MinHash,
    Signer,
    drop_near_duplicates,
    find_near_duplicate_groups,
    hash_shingles,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    reference_connected_components,
    generate_text,
    table,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    parts = (text or "").encode().lower().split()
    return {
        tuple(parts[start : start + width])
        for start in range(max(len(parts) - width + 1, 1))
        if parts
    }


def assert_matches_brute_force(spark, texts, width=5):
    sets = [shingles(text, width) for text in texts]
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    components = reference_connected_components(range(len(texts)), links)
    found = collect_by_id(
        find_near_duplicate_groups(
            documents(spark, texts), MinHash(shingle_words=width)
        )
    )
    assert found == {
        n: (n, len(sets[n]), root, n == root) for n, root in components.items()
    }
    return components


def edited(original, edits, seed):
    copy = list(original)
    for place, word in zip(
        random.Random(seed).sample(range(len(copy)), edits), words(edits, seed)
    ):
        copy[place] = word
    return " ".join(copy)


def test_groups_around_the_threshold_equal_those_of_all_pairs(spark):
    original = words(200, 1)
    long_text = words(900, 2)
    passage = generate_text(80, 3)
    texts = [" ".join(original)] * 3 + [
        edited(original, 1 + seed % 7, seed) for seed in range(100, 250)
    ]
    texts += [" ".join(long_text[start : start + 200]) for start in range(0, 700, 20)]
    texts += [
        f"{passage} {generate_text(5 + seed % 40, seed)}" for seed in range(300, 400)
    ]
    random.Random(0).shuffle(texts)
    components = assert_matches_brute_force(spark, texts)
    assert 20 < len(set(components.values())) < len(texts) - 100


def test_members_are_linked_even_if_every_centre_is_a_stranger(spark, monkeypatch):
    monkeypatch.setattr(Signer, "buckets", lambda self, shingles: np.zeros(1, np.int64))
    monkeypatch.setattr(minhash, "BLOCK_NODES", 1)
    pairs = [
        edited(words(120, seed), edits, seed + 50)
        for seed in range(6)
        for edits in (0, 1)
    ]
    components = assert_matches_brute_force(spark, ["a short stranger", *pairs])
    assert len(set(components.values())) == 7


def test_variants_that_resemble_only_their_original_cost_few_comparisons_each(
    spark, monkeypatch
):
    def counting(edges, *rest):
        compared.append(edges.count())
        return confirmed(edges, *rest)

    confirmed = minhash._confirmed
    compared = []
    original = words(200, 1)
    monkeypatch.setattr(minhash, "_confirmed", counting)
    texts = [
        *(edited(original, 4, seed) for seed in range(100, 700)),
        " ".join(original),
    ]
    assert set(assert_matches_brute_force(spark, texts).values()) == {0}
    assert sum(compared) < 20 * len(texts)


def generate_templated_pages(count):
    """Pages of 300 words, of which every twelfth is one of three choices. Most pairs just miss the threshold."""
    template = words(300, 9)
    draw = random.Random(count)
    return [
        " ".join(
            word + draw.choice("xyz") if place % 12 == 0 else word
            for place, word in enumerate(template)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "pages, block_nodes, most_copies", [(400, 1024, 2), (300, 64, 8)]
)
def test_templated_pages_travel_once_per_block(
    spark, monkeypatch, pages, block_nodes, most_copies
):
    def counting(step):
        def counted(rows, *rest):
            counts[step.__name__] = rows.count()
            return step(rows, *rest)

        monkeypatch.setattr(minhash, step.__name__, counted)

    counts = {}
    counting(minhash._confirmed)
    counting(minhash._spanning_forests)
    monkeypatch.setattr(minhash, "BLOCK_NODES", block_nodes)
    texts = generate_templated_pages(pages)
    texts += [edited(text.split(), 5, seed) for seed, text in enumerate(texts[:40])]
    assert len(set(assert_matches_brute_force(spark, texts).values())) <= pages
    # A page meets two centres in each band at most.
    assert counts["_confirmed"] < 2 * MinHash().bands * len(texts)
    assert counts["_spanning_forests"] <= most_copies * len(texts)


def test_common_counts_equal_set_intersections(monkeypatch):
    monkeypatch.setattr(minhash, "CELLS_AT_ONCE", 70)
    sets = [
        set(random.Random(seed).sample(range(-40, 40), 1 + 3 * seed))
        for seed in range(20)
    ]
    common = minhash.pairwise_intersection_sizes(
        np.array([x for one in sets for x in one]), np.array([len(one) for one in sets])
    )
    assert common.tolist() == [
        [len(x & y) * (a < b) for b, y in enumerate(sets)] for a, x in enumerate(sets)
    ]


def test_odd_texts_and_the_exact_threshold(spark):
    long_text = words(150_000, 5)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one two",
        "ONE\ttwo\x0b",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
    ]
    texts += [
        generate_text(8, 6),
        generate_text(7, 6),
        generate_text(7, 7),
        generate_text(6, 7),
        "spam " * 500,
        "spam " * 4,
    ]
    components = assert_matches_brute_force(
        spark, [*texts, " ".join(long_text), edited(long_text, 100, 8)], width=4
    )
    assert [components[n] for n in (3, 5, 8, 10, 12, 14, 16, 18)] == [
        3,
        4,
        8,
        10,
        11,
        14,
        15,
        17,
    ]


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    text = generate_text(50)
    rows = [
        (7, text, "a"),
        (3, text, None),
        (3, text, None),
        (None, text, "b"),
        (9, None, "c"),
        (9, None, "c"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        {row for row in docs.collect() if row.doc_id != 7}, key=str
    )


def test_an_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 60, 2000])
def test_densified_signatures_estimate_the_similarity(size):
    signer, agreement = Signer(MinHash()), []
    for seed in range(200):
        pool = [f"{seed}-{number}" for number in range(size)]
        one, other = (
            hash_shingles(" ".join(part).encode(), 1)
            for part in (pool[: -size // 10], pool[size // 10 :])
        )
        agreement.append(np.mean(signer.signature(one) == signer.signature(other)))
        assert set(signer.buckets(one)) & set(signer.buckets(other))
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.015)


def test_impossible_settings_are_refused():
    with pytest.raises(ValueError):
        MinHash(threshold=0)
