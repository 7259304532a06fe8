"""Column expressions that the operators made of built-in functions share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda so_far, number: so_far + number)


def cumulative_sum(numbers: Column) -> Column:
    """The sum of an array of integers up to and including each element.

    Sums are taken over stretches of about the square root of its length, so long arrays don't take quadratic time.
    """

    def by_stretches(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1
        sums = F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda n: total(F.slice(values, n * width + 1, width)),
        )

        def up_to(index: Column, stretch_sums: Column) -> Column:
            whole = (index / width).cast("int")
            rest = index % width
            return total(F.slice(stretch_sums, 1, whole)) + total(
                F.slice(values, index - rest + 1, rest + 1)
            )

        return bind_once(
            sums,
            lambda stretch_sums: F.transform(
                values, lambda _, index: up_to(index, stretch_sums)
            ),
        )

    return bind_once(numbers, by_stretches)


def extract_spans(text: Column, spans: Column) -> Column:
    """The part of ``text`` under each span, whose ``start`` and exclusive ``end`` count code points from 0.

    The text is cut in a fixed-width encoding, because finding a position in UTF-8 means reading all before it.
    """

    def excerpt(wide: Column, span: Column) -> Column:
        piece = F.substring(
            wide, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda wide: F.transform(spans, lambda span: excerpt(wide, span)),
    )
