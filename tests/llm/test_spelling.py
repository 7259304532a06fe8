"""Test spelling-variant grouping against a brute-force all-pairs comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from hpcledger.llm.spelling import blocks, group_spellings, extract_words
from hpcledger.llm.tables import scratch_tables
from tests.llm.corpora import collect_by_id, documents, table, with_clashing_columns


def is_one_edit_apart(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def reference_spelling_groups(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return {
        word: (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    }


def occurrences(spark, counts):
    df = table(spark, list(counts.items()), "word string, n int")
    return df.withColumn("form", F.explode(F.sequence(F.lit(1), "n")))


def collect_spelling_groups(df, **options):
    return {
        word: tuple(row)
        for word, row in collect_by_id(group_spellings(df, **options)).items()
    }


@pytest.mark.parametrize("max_block", [2048, 3])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, max_block
):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcé𝒳", [5, 4, 2, 1, 1], k=rng.randint(0, 8)))
        for _ in range(1500)
    }
    counts = {word: 2 ** rng.randrange(6) for word in sorted(words)}
    options = {"min_length": 0, "min_count": 1, "max_block": max_block}
    assert collect_spelling_groups(
        occurrences(spark, counts), **options
    ) == reference_spelling_groups(counts)


def test_finds_all_single_character_edits(spark):
    word = "lantern"
    letters = "abcdefghijklmnopqrstuvwxyzÀß"
    edits = {
        word[:pos] + inserted + word[pos + num_deleted :]
        for pos in range(8)
        for inserted in ["", *letters]
        for num_deleted in (0, 1)
    }
    counts = dict.fromkeys(sorted(edits), 3) | {word: 6}
    assert collect_spelling_groups(
        occurrences(spark, counts)
    ) == reference_spelling_groups(counts)


def test_handles_chains_ties_thresholds_and_long_words(spark):
    chain = {"chain" + "s" * step: 3 * 2**step for step in range(7)}
    tie = {
        "tieda": 3,
        "tiedb": 6,
        "tiedé": 6,
        "almost": 3,
        "almosts": 5,
        "swapped": 3,
        "swapepd": 9,
    }
    long_words = {"ab" * 500: 3, "ab" * 300 + "c" + "ab" * 200: 6, "xy" * 100_000: 3}
    excluded = {"chaim": 2, "tied": 50, None: 9}
    counts = chain | tie | long_words
    result = collect_spelling_groups(
        with_clashing_columns(occurrences(spark, counts | excluded))
    )
    assert result == reference_spelling_groups(counts)
    assert [result[word][2] for word in ("chain", "tieda", "almost")] == [
        "chainssssss",
        "tiedb",
        "almost",
    ]


def test_block_size_is_bounded_for_anagrams_with_common_prefix(spark):
    vocabulary = table(
        spark,
        [("samestart" + "".join(p), 3) for p in permutations("abcdef")],
        "word string, n bigint",
    )
    with scratch_tables(spark, "test") as materialise:
        block_sizes = (
            blocks(vocabulary, materialise, max_block=30)
            .groupBy("head", "tail", "width")
            .count()
        )
        assert 1 < block_sizes.agg(F.max("count")).first()[0] <= 30


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    docs = with_clashing_columns(
        documents(spark, [None, "", "Ab3c ÉTÉ×x 霧 don't", "Word " * 50_000])
    )
    actual = Counter(
        map(tuple, extract_words(docs.union(docs.filter("doc_id = 2"))).collect())
    )
    assert actual == {(2, word): 2 for word in ("ab", "c", "ÉtÉ×x", "don", "t")} | {
        (3, "word"): 50_000
    }


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    assert collect_spelling_groups(extract_words(documents(spark, []))) == {}
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(extract_words(documents(spark, [])), min_ratio=1)
