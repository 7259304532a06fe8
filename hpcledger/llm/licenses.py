"""Detect licences using the Dice coefficient over word bigrams, with built-in Spark functions only.

A licence may span a whole file or a single line, so each text is compared in full and by paragraph, line and
sentence. The Dice coefficient of two bigram multisets is twice their overlap divided by the sum of their sizes. It
can reach a threshold t only if both the smaller multiset and the overlap are at least t / (2 - t) times the size of
the larger. This bound lets passages be joined to the broadcast templates on size, and filters out most of them before
their bigrams are computed. Only matches are shuffled.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once
from hpcledger.llm.license_templates import (
    LICENSE_NAME_PATTERN,
    LICENSE_QUALIFIER_PATTERN,
    TEMPLATES,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Delimiters for paragraphs (a line that is blank or has only comment markers), lines and sentences.
PASSAGE_DELIMITERS = (r"\n[ \t\r#*/;-]*+\n", r"\n", r"[.!?]\s")

# Captures the last clause of a copyright statement, which is also treated as a passage.
COPYRIGHT_CLAUSE_PATTERN = (
    r"(?:copyright|©)[^\n]{0,200}?[,;] ([^\n.!?,;]{1,200}+)(?![^\n.!?])"
)

MAX_TEMPLATE_CHARACTERS = 8 * 2**20

# The join key is a log-scale size bucket, so a long template isn't replicated for every size it could match.
SIZE_BUCKETS_PER_DOUBLING = 4


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id and distinct matching ``passage`` (normalised), with its best ``license`` and ``dice``.

    ``templates`` contains (licence name, text) pairs. Matching ignores case, punctuation and the licence/license
    spelling. Regardless of similarity, a passage is rejected if it lacks the template's name or version, or if only
    one of the two has a negation or a qualifier such as NonCommercial. Ties are broken by licence name, ascending.
    A passage needs at least two words to match. Texts are never truncated, and empty input yields no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    min_dice = Fraction(threshold).limit_denominator(10**4)
    min_ratio = min_dice / (2 - min_dice)
    template_df = _build_template_table(docs.sparkSession, templates)
    vocabulary, max_template_size = (
        template_df.select(F.explode("words").alias("word"), "size")
        .agg(
            F.array_join(F.collect_set("word"), " "),
            F.coalesce(F.max("size"), F.lit(0)),
        )
        .first()
    )

    def is_candidate(words: Column) -> Column:
        size = F.size(words).cast("long") - 1
        # Upper bound: each shared bigram ends with a vocabulary word, and the first one also starts with one.
        max_overlap = (
            F.size(F.filter(words, lambda word: word.isin(vocabulary.split()))).cast(
                "long"
            )
            - 1
        )
        return size.between(
            1, math.floor(max_template_size / min_ratio)
        ) & _meets_ratio(max_overlap, size, min_ratio)

    passage = F.explode(bind_once(_normalise_text(text_column), _split_passages))
    passages = docs.select(F.col(id_column).alias("id"), passage.alias("passage"))
    words = F.explode(
        F.filter(
            F.array(F.regexp_extract_all("passage", F.lit(WORD_PATTERN), 0)),
            is_candidate,
        )
    )
    candidates = _with_terms(_with_bigrams(passages.select("id", words.alias("words"))))

    min_size = F.floor(F.col("size") * float(min_ratio))
    max_size = F.ceil(F.col("size") / float(min_ratio))
    size_bucket = F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size)))
    template = F.struct("license", "size", "bigrams", "names", "qualifiers")
    bucketed_templates = template_df.select(
        template.alias("template"), size_bucket.alias("class")
    )
    has_names = F.size(F.array_except("template.names", "names")) == 0
    terms_match = has_names & (
        F.size(F.array_except("template.qualifiers", "qualifiers")) == 0
    )
    terms_match &= F.size(F.array_except("qualifiers", "template.qualifiers")) == 0
    sizes = F.col("size"), F.col("template.size")
    sizes_compatible = _meets_ratio(F.least(*sizes), F.greatest(*sizes), min_ratio)
    overlap = F.size(F.array_intersect("bigrams", "template.bigrams")).cast("long")
    return (
        candidates.join(
            F.broadcast(bucketed_templates),
            _size_bucket(F.col("size")) == F.col("class"),
        )
        .filter(
            F.when(
                sizes_compatible & terms_match,
                _meets_ratio(2 * overlap, sum(sizes), min_dice),
            )
        )
        .groupBy("id", F.array_join("words", " ").alias("passage"))
        .agg(
            F.min(
                F.struct((-2 * overlap / sum(sizes)).alias("loss"), "template.license")
            ).alias("best")
        )
        .select(
            F.col("id").alias(id_column),
            "passage",
            "best.license",
            (-F.col("best.loss")).alias("dice"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate ``find_license_matches`` per id into sorted ``licenses``, the ``best_license`` and its ``dice``.

    If nothing matches, as with null and empty texts, ``licenses`` is empty and the other two columns are null. Rows
    with the same id, including null, are treated as parts of one document.
    """
    matches = find_license_matches(
        docs, templates, threshold, id_column=id_column, text_column=text_column
    )
    matches_with_all_ids = matches.drop("passage").unionByName(
        docs.select(id_column), allowMissingColumns=True
    )
    sort_key = F.when(F.col("dice").isNotNull(), F.struct(-F.col("dice"), "license"))
    return matches_with_all_ids.groupBy(id_column).agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(sort_key)["license"].alias("best_license"),
        F.max("dice").alias("dice"),
    )


def _meets_ratio(part: Column, whole: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= whole * min_ratio.numerator


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1))) * SIZE_BUCKETS_PER_DOUBLING)


def _split_passages(text: Column) -> Column:
    clauses = F.regexp_extract_all(text, F.lit(COPYRIGHT_CLAUSE_PATTERN))
    return F.array_distinct(
        F.concat(
            F.array(text),
            *[F.split(text, pattern) for pattern in PASSAGE_DELIMITERS],
            clauses,
        )
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Add the ``bigrams`` of ``words`` and their count as ``size``.

    Each bigram is suffixed with its occurrence number, so a set intersection gives the multiset intersection.
    """
    words, size = F.col("words"), F.size("words") - 1
    bigrams = F.zip_with(
        F.slice(words, 1, size),
        F.slice(words, 2, size),
        lambda x, y: F.concat_ws(" ", x, y),
    )

    def number_occurrences(sorted_bigrams: Column) -> Column:
        def number_run(start: Column, end: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), end - start),
                lambda n: F.concat_ws(" ", sorted_bigrams[start], n),
            )

        def number_runs(starts: Column) -> Column:
            return F.zip_with(
                starts,
                F.array_append(F.slice(starts, 2, F.size(starts)), size),
                number_run,
            )

        indices = F.transform(sorted_bigrams, lambda _, i: i)
        return F.flatten(
            bind_once(
                F.filter(
                    indices,
                    lambda i: ~sorted_bigrams[i].eqNullSafe(
                        F.get(sorted_bigrams, i - 1)
                    ),
                ),
                number_runs,
            )
        )

    return df.withColumns(
        {
            "size": size.cast("long"),
            "bigrams": bind_once(F.sort_array(bigrams), number_occurrences),
        }
    )


def _with_terms(df: DataFrame) -> DataFrame:
    text = F.array_join("words", " ")
    patterns = {"names": LICENSE_NAME_PATTERN, "qualifiers": LICENSE_QUALIFIER_PATTERN}
    return df.withColumns(
        {
            name: F.regexp_extract_all(text, F.lit(pattern), 0)
            for name, pattern in patterns.items()
        }
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates are broadcast, and may hold {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    templates_json = F.lit(
        json.dumps([{"license": name, "text": text} for name, text in templates])
    )
    parsed = F.from_json(templates_json, "array<struct<license string, text string>>")
    df = spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
    words = F.regexp_extract_all(_normalise_text("text"), F.lit(WORD_PATTERN), 0)
    return _with_terms(
        _with_bigrams(
            df.select("license", words.alias("words")).filter(F.size("words") > 1)
        )
    )


def _normalise_text(text_column: str) -> Column:
    return F.replace(F.lower(text_column), F.lit("licence"), F.lit("license"))
