"""Column expressions for strings and arrays, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression referenced in an array lambda for every element, which is
    quadratic on long texts. Binding it to a lambda argument evaluates it only once.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Null yields a single empty line."""
    return F.split(null_to_empty(text), "\n")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty integer array with ``combine``, starting from 0.

    Appending to an array copies it, so the scan runs within small blocks and then across them.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(carries, 1, F.size(blocks)),
                lambda block, carry: F.transform(
                    F.slice(block, 2, _SCAN_BLOCK_SIZE),
                    lambda value: combine(carry, value),
                ),
            )
        )

    return let(let(values, scan_blocks), merge_blocks)
