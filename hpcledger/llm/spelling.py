"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Candidate pairs come from PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006). A word is
encoded as a binary vector with one coordinate for each letter's first, second, ... occurrence, so one edit changes
at most two coordinates. If the coordinates are partitioned, neighbouring words therefore differ in at most two parts.
Each way of omitting two parts gives a signature. An equi-join on the signature generates the candidate pairs, which
are then verified by edit distance.

Anagrams have identical vectors, so the number of words per signature would be unbounded. Signatures are therefore
computed within size-limited *blocks*: words of equal length with the same ``head`` (prefix) and ``tail`` (suffix),
which may differ in the ``middle``. One edit leaves half of the middle unchanged, so a block can be split on each
half without losing a pair.
"""

import string
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once
from hpcledger.llm.tables import Materialiser, scratch_tables, materialise_parquet
from hpcledger.operators.keyed import join_lookup
from hpcledger.runtime import make_unique_folder_path

# Matches a word: a sequence of ASCII letters and characters from the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

N_PARTS = 4

# Blocks are also split while their middle exceeds this length, because edit distance is quadratic in the length.
MAX_MIDDLE_LENGTH = 64

# ``width`` is the length of the middle in the longer word of a pair.
_BLOCK_KEY = ("head", "tail", "width")


def extract_words(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = LATIN_WORD_PATTERN,
) -> DataFrame:
    """Return one row per match of ``pattern`` in the full text: the document id and the ``word``, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    matches = docs.select(
        id_column, F.explode(F.regexp_extract_all(text_column, F.lit(pattern), 0))
    ).toDF("id", "run")
    ascii_lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(ascii_lowered)
    return matches.select(F.col("id").alias(id_column), lowered.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    max_block: int = 2048,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` is the number of qualifying words that differ from it by one
    inserted, deleted or substituted code point. ``form`` is the most frequent of these neighbours (ties broken by
    code-point order) if it occurs at least ``min_ratio`` times as often; otherwise it and its count ``form_n`` are
    null. ``root`` is the last word in the chain of forms. ``max_block`` limits how many words can share a signature
    and does not affect the result.

    Every input row counts as an occurrence, including duplicates. Null words are skipped, there is no maximum word
    length, and empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    spark = occurrences.sparkSession
    words = occurrences.select(F.explode(F.array(word_column)).alias("word"))
    # The explode blocks filter pushdown, which would make Spark evaluate a derived word column twice.
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with scratch_tables(spark, "spelling") as materialise:
        vocabulary = materialise(counts.filter(F.col("n") >= min_count))
        forms = materialise(
            _select_canonical_forms(
                vocabulary,
                find_near_word_pairs(vocabulary, materialise, max_block),
                min_ratio,
            )
        )
        with_roots = forms.join(
            _resolve_roots(forms, materialise), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return materialise_parquet(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n"),
            make_unique_folder_path(spark, "spellings"),
        )


def find_near_word_pairs(
    vocabulary: DataFrame, materialise: Materialiser, max_block: int
) -> DataFrame:
    """Return the unique pairs at edit distance 1 in a table of distinct words, as structs ``one`` and ``other``."""
    signatures = _explode_signatures(blocks(vocabulary, materialise, max_block))
    candidates = signatures.alias("one").join(signatures.alias("other"), "signature")
    should_compare = F.expr(
        "one.middle < other.middle AND NOT (one.is_shorter AND other.is_shorter)"
    )
    # Signatures are hashes and can collide, so compare the heads and tails as well.
    is_near = F.expr(
        "levenshtein(one.middle, other.middle, 1) = 1 AND one.head = other.head AND one.tail = other.tail"
    )
    verified = candidates.filter(F.when(should_compare, is_near).otherwise(False))

    def build_word_struct(side: str) -> Column:
        word = F.concat(*[f"{side}.{part}" for part in ("head", "middle", "tail")])
        return F.struct(word.alias("word"), f"{side}.n")

    pair = build_word_struct("one"), build_word_struct("other")
    return verified.select(
        F.least(*pair).alias("one"), F.greatest(*pair).alias("other")
    ).distinct()


def blocks(
    vocabulary: DataFrame, materialise: Materialiser, max_block: int
) -> DataFrame:
    """Assign words to blocks so that every pair at edit distance 1 shares a block. Singleton blocks are dropped.

    Only a block with a one-letter middle can exceed ``max_block``. Its size is bounded by the alphabet, and all of
    its words are within one edit of each other.
    """
    candidate_widths = F.explode(F.array(F.length("word"), F.length("word") + 1))
    pending = vocabulary.select(F.lit(""), "word", F.lit(""), candidate_widths, "n")
    pending = pending.toDF("head", "middle", "tail", "width", "n")
    final_blocks = []
    is_oversized = (F.col("width") > MAX_MIDDLE_LENGTH) | (
        (F.col("width") > 1) & (F.col("size") > max_block)
    )
    while not final_blocks or not pending.isEmpty():
        sub_blocks = _split_blocks(pending).withColumn("block", F.xxhash64(*_BLOCK_KEY))
        sizes = (
            sub_blocks.groupBy("block")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        flagged = materialise(
            join_lookup(sub_blocks, sizes, ["block"])
            .withColumn("is_crowded", is_oversized)
            .drop("block", "size")
        )
        final_blocks.append(flagged.filter("NOT is_crowded"))
        pending = flagged.filter("is_crowded")
    return reduce(DataFrame.unionByName, final_blocks).drop("is_crowded")


def _split_blocks(members: DataFrame) -> DataFrame:
    """Emit each row twice: with the first half of its middle moved to the head, and the second half to the tail."""
    head, middle, tail, width = map(F.col, ("head", "middle", "tail", "width"))
    front_width = F.shiftright(width, 1)
    back_start = F.length(middle) - (width - front_width)

    def build_member(*values: Column) -> Column:
        return F.struct(*values).cast(
            "struct<head: string, middle: string, tail: string, width: int>"
        )

    front_fixed = build_member(
        F.concat(head, F.left(middle, front_width)),
        F.substr(middle, front_width + 1),
        tail,
        width - front_width,
    )
    back_fixed = build_member(
        head,
        F.left(middle, back_start),
        F.concat(F.substr(middle, back_start + 1), tail),
        front_width,
    )
    return members.select(F.inline(F.array(front_fixed, back_fixed)), "n").filter(
        width > 0
    )


def _explode_signatures(members: DataFrame) -> DataFrame:
    """Emit one row per member and signature. Head and tail are constant within a block, so vectors omit them."""

    def hash_parts(letters: Column) -> Column:
        def hash_part(part: int) -> Column:
            return F.xxhash64(
                F.filter(
                    letters, lambda letter: F.pmod(F.hash(letter), N_PARTS) == part
                )
            )

        return F.array(*map(hash_part, range(N_PARTS)))

    def build_signatures(omitted_pairs: list[tuple[int, int]]) -> Column:
        subsets = [
            [part for part in range(N_PARTS) if part not in pair]
            for pair in omitted_pairs
        ]
        return F.array(
            *[
                F.xxhash64(
                    *_BLOCK_KEY,
                    F.lit(subset),
                    *[F.col("parts")[part] for part in subset],
                )
                for subset in subsets
            ]
        )

    multiset = F.sort_array(F.regexp_extract_all("middle", F.lit("(?s)."), 0))
    with_parts = members.withColumn("parts", bind_once(multiset, hash_parts))
    is_shorter = F.length("middle") < F.col("width")
    # An insertion changes a single part, so the shorter word only needs to omit each part once.
    shorter_signatures = F.when(
        is_shorter,
        build_signatures([(part, part + 1) for part in range(0, N_PARTS, 2)]),
    )
    signature = F.explode(
        shorter_signatures.otherwise(
            build_signatures(list(combinations(range(N_PARTS), 2)))
        )
    )
    return with_parts.select(
        "head",
        "middle",
        "tail",
        "n",
        is_shorter.alias("is_shorter"),
        signature.alias("signature"),
    )


def _select_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    def build_edge(source: str, target: str) -> Column:
        rank = F.struct((-F.col(f"{target}.n")).alias("less"), F.col(f"{target}.word"))
        return F.struct(F.col(f"{source}.word"), rank.alias("rank"))

    edges = pairs.select(
        F.inline(F.array(build_edge("one", "other"), build_edge("other", "one")))
    )
    neighbours = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min("rank").alias("best")
    )
    form_n = -F.col("best.less")
    meets_ratio = form_n >= min_ratio * F.col("n")
    return vocabulary.join(neighbours, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_ratio, F.col("best.word")).alias("form"),
        F.when(meets_ratio, form_n).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame, materialise: Materialiser) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, doubling the distance covered each iteration."""
    pointers = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = materialise(
            join_lookup(pointers, pointers.toDF("root", "further"), ["root"], "left")
        )
        pointers = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.filter(F.col("further").isNotNull()).isEmpty():
            return pointers
