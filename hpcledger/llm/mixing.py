"""Mix sources to target weights by systematic sampling, with built-in functions only.

Sources share a budget of words by weight. Every document of a source is expected as often as the source's target
is a multiple of its size. These expected copies are laid end to end, shifted by one random offset per source, and
a document is taken once for each integer that its stretch crosses. Documents lie in order of size, so a source
misses its target by less than its largest document. The prefix sums are taken over slices of that order side by
side, so no source has to fit in a task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.operators.keyed import join_lookup
from hpcledger.operators.ordered import (
    Earlier,
    with_row_number,
    with_prefix_aggregates,
    with_sliced_prefix_aggregates,
)
from hpcledger.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copies are decimals, whose sums don't depend on the order of adding.
DECIMAL_TYPE = "decimal(22, 15)"
DECIMAL_SUM_TYPE = "decimal(32, 15)"

_ELEMENTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Mixture:
    """The mix to make.

    ``weights`` maps each source (None for rows without one) to its weight, and leaves out those it doesn't name.
    A sequence of weights is instead dealt in turn to the sources in code point order, null last. The mix holds
    ``budget`` times the corpus's words. No source gives more than ``max_epochs`` times its own; what that cuts off
    is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                f"A mixture needs weights, and nothing in it may be negative: {self}"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Give each row its id, source, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Null is a source of its own, and a null text has size 0. Rows equal in id, source and text each count towards
    their source and each have a stretch of their own. Ties in size are broken by a hash, so reruns agree. Texts of
    any length are counted whole, and an empty table gives an empty plan.
    """
    units = _systematic_sample(docs, mixture, id_column, text_column, source_column)
    # Numbered in two steps, so that no array grows with a row's repeats.
    numbered = units.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows", F.lit(_ELEMENTS_PER_BATCH)))
    )
    last = F.least("rows", F.col("row") + _ELEMENTS_PER_BATCH - 1)
    numbered = numbered.withColumn("row", F.explode(F.sequence("row", last)))
    return numbered.withColumn(
        "copies", _count_copies(F.col("start"), F.col("expected"), F.col("row"))
    ).select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    copy_column: str = "copy",
) -> DataFrame:
    """Each row as often as ``plan_mix`` takes it, numbered from 1 in ``copy_column``, which replaces a namesake."""
    units = _systematic_sample(docs, mixture, id_column, text_column, source_column)
    drawn = checkpoint(
        units.select(
            F.struct("id", "source", "text_hash").alias("key"),
            "rows",
            "start",
            "expected",
        )
    )
    keyed = docs.select(
        F.struct(*_document_key_columns(id_column, text_column, source_column)),
        F.struct("*"),
    ).toDF("key", "doc")
    numbered = keyed.join(drawn.filter("rows = 1"), "key").withColumn("row", F.lit(1))
    if not drawn.filter("rows > 1").isEmpty():
        repeats = keyed.join(drawn.filter("rows > 1"), "key").withColumn(
            "arrival", F.monotonically_increasing_id()
        )
        repeats = repeats.withColumns(
            {"unit": F.to_json("key"), "rest": F.xxhash64(F.col("doc").cast("string"))}
        )
        numbered = numbered.unionByName(
            with_row_number(repeats, ["unit"], ["rest", "arrival"], "row").select(
                *numbered.columns
            )
        )
    taken = numbered.withColumn(
        "copies", _count_copies(F.col("start"), F.col("expected"), F.col("row"))
    ).filter("copies > 0")
    copied = taken.select(
        "doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return copied.select(
        F.col("doc").withField(copy_column, F.col("copy")).alias("doc")
    ).select("doc.*")


def compute_source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``rank`` in code point order and its ``target`` to rows of ``source`` and ``source_size``.

    A target is the lesser of the source's cap and its weight times a common level. Sources reach their caps in
    the order of cap by weight, so the level is the highest that results from capping a first few of that order.
    """
    numbered = with_row_number(
        sizes.withColumn("corpus", F.lit(0)),
        ["corpus"],
        [F.col("source").asc_nulls_last()],
    )
    sources = checkpoint(
        numbered.withColumns(
            {
                "weight": _source_weight(mixture),
                "cap": F.col("source_size") * float(mixture.max_epochs),
            }
        )
    )
    words, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    before = with_prefix_aggregates(
        sources.filter(F.col("weight") > 0),
        ["corpus"],
        [F.col("cap") / F.col("weight"), "rank"],
        {
            "capped_words": Earlier.sum(F.col("cap")),
            "capped_weight": Earlier.sum(F.col("weight")),
        },
    ).fillna(0, ["capped_words", "capped_weight"])
    free_words = mixture.budget * (words or 0) - F.col("capped_words")
    free_weight = F.greatest((weight or 0) - F.col("capped_weight"), F.col("weight"))
    level = before.agg(F.max(free_words / free_weight)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        "rank",
        F.least("cap", level * F.col("weight")).alias("target"),
    )


def _source_weight(mixture: Mixture) -> Column:
    if not isinstance(mixture.weights, Mapping):
        return F.lit([float(weight) for weight in mixture.weights])[
            (F.col("rank") - 1) % len(mixture.weights)
        ]
    named = {
        source: float(weight)
        for source, weight in mixture.weights.items()
        if source is not None
    }
    names = F.lit(list(named)).cast("array<string>")
    weights = F.lit(list(named.values())).cast("array<double>")
    found = F.coalesce(
        F.try_element_at(F.map_from_arrays(names, weights), F.col("source")), F.lit(0.0)
    )
    return F.when(
        F.col("source").isNull(), float(mixture.weights.get(None, 0))
    ).otherwise(found)


def _document_key_columns(
    id_column: str, text_column: str, source_column: str
) -> list[Column]:
    return [
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(text_column).alias("text_hash"),
    ]


def _systematic_sample(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """One row per distinct document, with its ``rows``, the copies ``expected`` of each, and where they ``start``."""
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    measured = docs.select(
        *_document_key_columns(id_column, text_column, source_column),
        size.alias("size"),
    )
    units = checkpoint(
        measured.groupBy(*measured.columns).agg(F.count("*").alias("rows"))
    )
    words = F.col("size") * F.col("rows")
    sources = compute_source_targets(
        units.groupBy("source").agg(F.sum(words).alias("source_size")), mixture
    )

    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        DECIMAL_TYPE
    )
    lined_up = with_sliced_prefix_aggregates(
        join_lookup(units, sources, ["source"]).withColumn("expected", expected),
        ["rank"],
        ["size", F.xxhash64("id", "text_hash", F.lit(mixture.seed)), "id"],
        {"before": Earlier.sum(_multiply_decimal(F.col("expected"), F.col("rows")))},
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(mixture.seed)), F.lit(2**32)) / 2**32
    ).cast(DECIMAL_TYPE)
    return lined_up.withColumn(
        "start", F.coalesce("before", F.lit(0)).cast(DECIMAL_SUM_TYPE) + offset
    )


def _count_copies(start: Column, expected: Column, row: Column) -> Column:
    """How many integers the stretch of a document's n-th row crosses."""
    return (
        F.floor(start + _multiply_decimal(expected, row))
        - F.floor(start + _multiply_decimal(expected, row - 1))
    ).cast("long")


def _multiply_decimal(expected: Column, count: Column) -> Column:
    return (expected * count.cast("decimal(15)")).cast(DECIMAL_SUM_TYPE)
