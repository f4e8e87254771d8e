"""Column expressions for half-open ranges of text offsets, each packed into a single long.

Packed ranges sort by start offset, and arrays of them are shuffled as primitive values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.llm.frames import evaluate_once

START_SHIFT = 32


def pack_range(start: Column, end: Column) -> Column:
    """Pack the range ``[start, end)`` into a long."""
    return F.shiftleft(start.cast("long"), START_SHIFT) + end


def range_start(span: Column) -> Column:
    """Return the inclusive start offset of a packed range."""
    return F.shiftright(span, START_SHIFT)


def range_end(span: Column) -> Column:
    """Return the exclusive end offset of a packed range."""
    return span.bitwiseAND((1 << START_SHIFT) - 1)


def unpack_ranges(spans: Column) -> Column:
    """Unpack ranges into structs with ``start`` and ``end`` fields."""
    return F.transform(
        spans,
        lambda span: F.struct(
            range_start(span).alias("start"), range_end(span).alias("end")
        ),
    )


def complement_ranges(spans: Column, size: Column) -> Column:
    """Return the sorted gaps that ``spans`` leave in ``[0, size)``. Spans may overlap, not nest."""

    def find_gaps(sorted_spans: Column) -> Column:
        def gap_before(span: Column, index: Column) -> Column:
            return pack_range(
                range_end(F.coalesce(F.get(sorted_spans, index - 1), F.lit(0))),
                range_start(span),
            )

        return F.filter(
            F.transform(sorted_spans, gap_before),
            lambda gap: range_start(gap) < range_end(gap),
        )

    return evaluate_once(
        F.sort_array(F.concat(spans, F.array(pack_range(size, size)))), find_gaps
    )


def slice_bytes(text: Column, span: Column) -> Column:
    """Return the slice of binary ``text`` covered by ``span``."""
    start = range_start(span).cast("int")
    end = range_end(span).cast("int")
    return F.substring(text, start + 1, end - start)


def _trim_to_char_boundaries(text: Column, span: Column) -> Column:
    """Shrink a range to exclude partial UTF-8 characters at either end."""

    def snap_to_boundary(offset: Column, step: int) -> Column:
        boundary = offset + 3 * step
        for distance in (2, 1, 0):
            byte = F.substring(text, (offset + distance * step + 1).cast("int"), 1)
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            boundary = F.when(is_continuation, boundary).otherwise(
                offset + distance * step
            )
        return boundary

    return pack_range(
        snap_to_boundary(range_start(span), 1), snap_to_boundary(range_end(span), -1)
    )


def concat_slices(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the slices of binary ``text`` covered by ``spans``."""

    def join_slices(raw_text: Column) -> Column:
        ranges = spans
        if whole_characters:
            ranges = F.transform(
                spans, lambda span: _trim_to_char_boundaries(raw_text, span)
            )
        return F.array_join(
            F.transform(
                ranges, lambda span: slice_bytes(raw_text, span).cast("string")
            ),
            "",
        )

    return evaluate_once(text, join_slices).cast("binary")
