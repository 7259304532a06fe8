"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once, extract_spans
from hpcledger.llm.pii.candidates import (
    GENERATORS,
    features,
    get_pii_kind,
    generate_candidates,
)
from hpcledger.llm.pii.model import SpanModel
from hpcledger.operators.keyed import make_unique_column_name


def with_personal_spans(
    docs: DataFrame,
    model: SpanModel,
    *,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add an array column of PII spans, each with ``kind``, ``start``, ``end``, ``proven`` and ``score``.

    An existing column of the same name is replaced. Validated (``proven``) spans, i.e. well-formed email and IPv4
    addresses, card numbers and international phone numbers, are always kept with a score of 1. Any other candidate
    is kept if its score reaches its generator's threshold, unless it is contained in one of the spans just before
    it. Spans are sorted by start and then by generator. Offsets are zero-based code points with an exclusive end.
    Null and empty texts have no spans. Rows are processed independently, including duplicates, and empty input
    produces empty output.
    """

    def with_features(candidate: Column) -> Column:
        span_fields = [
            candidate[field].alias(field)
            for field in ("start", "generator", "end", "proven")
        ]
        return F.struct(
            *span_fields,
            F.when(~candidate["proven"], features(candidate)).alias("features"),
        )

    temp_column = make_unique_column_name(docs, f"{spans_column}_found")
    score_sql = f"if(c.proven, 1D, transform(array(c.features), features -> {model.probability})[0])"
    scored = F.expr(
        f"transform(`{temp_column}`, c -> struct(c.start, c.generator, c.end, c.proven, {score_sql} AS score))"
    )
    selected = F.filter(
        scored,
        lambda span: span["score"] >= F.lit(list(model.thresholds))[span["generator"]],
    )
    return (
        docs.withColumn(
            temp_column,
            F.transform(generate_candidates(F.col(text_column)), with_features),
        )
        .withColumn(
            spans_column,
            F.transform(
                bind_once(F.sort_array(selected), _drop_contained_spans), _with_pii_kind
            ),
        )
        .drop(temp_column)
    )


def redact(
    docs: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by ``with_personal_spans`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, and
    all other columns are unchanged.
    """
    temp_column = make_unique_column_name(docs, "spans")
    text = F.col(text_column)
    spans = F.col(temp_column)
    spans_df = with_personal_spans(
        docs, model, text_column=text_column, spans_column=temp_column
    )
    return spans_df.withColumn(
        text_column, F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
    ).drop(temp_column)


def _drop_contained_spans(spans: Column) -> Column:
    def should_keep(span: Column, index: Column) -> Column:
        lookback = F.least(index, F.lit(len(GENERATORS)))
        preceding_spans = F.slice(spans, index - lookback + 1, lookback)
        return span["proven"] | ~F.exists(
            preceding_spans, lambda previous: previous["end"] >= span["end"]
        )

    return F.filter(spans, should_keep)


def _with_pii_kind(span: Column) -> Column:
    fields = [span[field].alias(field) for field in ("start", "end", "proven", "score")]
    return F.struct(get_pii_kind(span).alias("kind"), *fields)


def _mask_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted independently, a gap exists exactly where the n-th end precedes the next start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

    def build_redacted_text(gap_spans: Column) -> Column:
        def append_placeholder(segment: Column, index: Column) -> Column:
            placeholder = F.concat(
                F.lit("["), F.upper(F.get(spans, index)["kind"]), F.lit("]")
            )
            return F.when(
                gap_spans[index]["start"] <= gap_spans[index]["end"],
                F.concat_ws("", segment, placeholder),
            )

        return F.array_join(
            F.transform(extract_spans(text, gap_spans), append_placeholder), ""
        )

    return bind_once(gaps, build_redacted_text)
