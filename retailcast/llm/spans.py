"""Find spans of text by pattern, with built-in functions only and in time linear in the text.

A span is a struct of ``start`` and ``end`` (code points from 0, the end excluded) and ``kind``.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailcast.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40


def find_match_spans(text: Column, pattern: str, worth_searching: Column) -> Column:
    """The leftmost, non-overlapping matches of a pattern that never matches an empty string.

    Each has ``start``, ``end``, ``value``, and the text just ``before`` it, back to the previous
    match at most. ``worth_searching`` is a cheap condition that every text with a match meets.
    """

    def describe(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def locate(values: Column) -> Column:
        located = let(F.split(text, pattern), lambda gaps: describe(values, gaps))
        return F.when(F.size(values) > 0, located)

    found = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)
    return F.coalesce(F.when(worth_searching, found), F.array())


def with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Call ``body(spans, reach)``, where ``reach[i]`` is the greatest end before span ``i``.

    ``reach`` has one more element than ``spans``: the greatest end of all.
    """

    def reach(bound: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), bound.end)
        return let(prefix_scan(ends, F.greatest), lambda reached: body(bound, reached))

    return let(spans, reach)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, given in order of start, by ``[KIND]``. Overlapping ones share one mark."""

    def rebuild(ordered: Column, reach: Column) -> Column:
        def stitch(chars: Column) -> Column:
            def between(start: Column, end: Column) -> Column:
                return F.decode(
                    F.substring(chars, start * 4 + 1, (end - start) * 4), "UTF-32"
                )

            marked = F.transform(
                ordered,
                lambda span, at: F.when(
                    span.start >= reach[at],
                    F.format_string(
                        "%s[%s]", between(reach[at], span.start), F.upper(span.kind)
                    ),
                ),
            )
            tail = between(F.element_at(reach, -1), F.length(text))
            return F.concat(F.array_join(marked, ""), tail)

        # With four bytes to every code point, cutting does not walk the text from its start.
        return let(F.encode(text, "UTF-32"), stitch)

    return F.when(F.size(spans) > 0, with_running_max_end(spans, rebuild)).otherwise(
        text
    )
