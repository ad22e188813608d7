"""Column expressions for arrays of text spans: structs of ``start`` and ``end`` code point offsets.

``start`` is zero-based and ``end`` is exclusive. A text can have very many spans, so these
expressions avoid O(spans^2) and O(spans * text length) running time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    size,
    sqrt,
    substring,
    transform,
    when,
    zip_with,
)

SPANS = "array<struct<start: int, end: int>>"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of an integer array, starting from 0, and append the total.

    Appending copies the array, so the values are scanned in about sqrt(n) blocks of sqrt(n) each.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(initial).cast("array<int>"), append_next)

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        scanned = zip_with(
            blocks,
            F.slice(scan(totals, lit(0)), 1, size(blocks)),
            lambda block, initial: F.slice(scan(block, initial), 2, size(block)),
        )
        return concat(array(lit(0)), flatten(scanned))

    def split_into_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 16
        starts = sequence(lit(1), greatest(size(items), lit(1)), block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    return let(let(values, split_into_blocks), scan_blocks)


def preceding_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans before each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's replacement. Null text stays null.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), encoded), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            preceding_text = slice_text(max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index],
                concat(preceding_text, replacement(span)),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    # UTF-32 is fixed-width, so a code point can be located without scanning the preceding text.
    replaced = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            preceding_max_end(spans), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. ``spans`` must be sorted by start."""
    return replace_spans(text, spans, lambda span: lit(""))
