"""Quality rules: remove per-host boilerplate lines and flag low-quality documents.

Uses only built-in Spark functions. Line counting shuffles only hashes; the text is shuffled once,
or not at all if the caller does not select the cleaned text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.expressions import WORD_PATTERN, let, lines, null_to_empty, words
from retailcast.llm.frames import (
    null_safe_join,
    stash_input_columns,
    materialize,
    with_column_evaluated_once,
    restore_input_columns,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    documents, or in more than ``max_line_share`` of them and at least ``min_line_documents``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is flagged as ``depleted`` if
    boilerplate accounts for more than ``max_removed_percent`` of its words.
    """

    max_line_documents: int = 25
    max_line_share: float = 0.1
    min_line_documents: int = 5
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 70


def _filter_duplicate_keys(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def find_duplicates(items: Column) -> Column:
        shifted = F.slice(items, 2, F.size(items))
        pairs = F.zip_with(
            items, shifted, lambda a, b: F.when(key(a) == key(b), F.array(a, b))
        )
        return F.flatten(F.array_compact(pairs))

    return let(sorted_items, find_duplicates)


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Count words in repeated n-grams, sorting by a 32-bit hash and comparing text only on ties."""

    def ngram_at(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(_WINDOW_WORDS)]

    hashed_starts = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - _WINDOW_WORDS),
        lambda start: F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start,
    )
    candidates = _filter_duplicate_keys(
        F.sort_array(hashed_starts), lambda packed: F.shiftright(packed, 32)
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**31 - 1).cast("int")
    )
    ngrams = F.transform(
        F.array_distinct(starts),
        lambda pos: F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("text"), pos.alias("at")
        ),
    )
    repeated_starts = _filter_duplicate_keys(
        F.sort_array(ngrams), lambda ngram: ngram.text
    ).at
    covered = F.flatten(
        F.transform(
            repeated_starts, lambda pos: F.sequence(pos, pos + _WINDOW_WORDS - 1)
        )
    )
    return F.when(
        F.size(all_words) > _WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts named in ``STATISTICS``; all are 0 for null or empty text.

    The fields count words, code points in words, markup symbols, duplicates of earlier lines
    (ignoring lines without words), and words in repeated trigrams. ``line_words`` holds the word
    count of each line.
    """
    text = null_to_empty(text)
    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words_by_line: Column, all_words: Column) -> Column:
        values = (
            F.size(all_words),
            F.length(F.array_join(all_words, "")),
            F.octet_length(text) - F.octet_length(F.regexp_replace(text, _SYMBOLS, "")),
            let(
                lines_with_words,
                lambda items: F.size(items) - F.size(F.array_distinct(items)),
            ),
            _words_in_repeated_windows(all_words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values)
            ),
            F.transform(words_by_line, F.size).alias("line_words"),
        )

    return let(
        F.transform(lines(text), words),
        lambda words_by_line: let(
            F.flatten(words_by_line),
            lambda all_words: build_stats(words_by_line, all_words),
        ),
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase and trim the line, collapse whitespace, and replace each run of digits with 0."""
    collapsed = F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.lower(F.trim(F.regexp_replace(collapsed, "[0-9]+", "0")))


def _boilerplate_positions(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return sorted boilerplate line numbers for each ``host`` and ``document`` that has any."""
    line_hashes = materialize(
        docs.select(
            "host",
            "document",
            F.posexplode(F.transform(lines("text"), _normalise_line)).alias(
                "line_no", "line"
            ),
        )
        .filter(F.col("line") != "")
        .withColumn("line", F.xxhash64("line")),
        "line-hashes",
    )
    host_sizes = line_hashes.groupBy("host").agg(
        F.count_distinct("document").alias("host_size")
    )
    n_documents = F.col("n_documents")
    exceeds_max_documents = n_documents > rules.max_line_documents
    boilerplate = null_safe_join(
        line_hashes.groupBy("host", "line")
        .agg(F.count_distinct("document").alias("n_documents"))
        .filter(exceeds_max_documents | (n_documents >= rules.min_line_documents)),
        host_sizes,
        ["host"],
    ).filter(
        exceeds_max_documents
        | (n_documents > F.col("host_size") * rules.max_line_share)
    )
    return (
        null_safe_join(line_hashes, boilerplate, ["host", "line"], "left_semi")
        .groupBy("host", "document")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(all_lines: Column) -> Column:
        segments = F.zip_with(
            F.concat(F.array(F.lit(-1)), line_numbers),
            F.concat(line_numbers, F.array(F.size(all_lines))),
            lambda prev_pos, next_pos: F.slice(
                all_lines, prev_pos + 2, next_pos - prev_pos - 1
            ),
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(F.size(line_numbers) == 0, text).otherwise(
        let(lines(text), join_remaining)
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag documents that fail the rules.

    Adds the ``STATISTICS`` of the original text, ``base_failed``, ``n_removed_lines``,
    ``n_removed_words``, ``depleted``, ``kept`` (neither failed nor depleted) and ``clean_text``.

    Identical texts within a host are counted once, so duplicates do not turn their own lines into
    boilerplate; every input row is still returned. Null hosts are grouped as one host, and no id
    column is required. Blank lines and lines exactly at a maximum threshold are kept. Null or empty
    text is left unchanged and fails the base rules. Long texts are never truncated.
    """
    text = F.col("text")
    staged = stash_input_columns(
        docs, text=text, host=F.col(host), document=F.unhex(F.md5(text))
    )
    with_stats = with_column_evaluated_once(staged, "statistics", text_statistics(text))
    statistics = F.col("statistics")
    removed = F.col("removed")
    annotated = (
        null_safe_join(
            with_stats, _boilerplate_positions(staged, rules), ["host", "document"]
        )
        .withColumn("removed", F.coalesce(removed, F.array().cast("array<int>")))
        .withColumn(
            "n_removed_words",
            F.aggregate(
                removed, F.expr("0L"), lambda acc, i: acc + statistics.line_words[i]
            ),
        )
    )
    base_failed = (statistics.n_words < rules.min_words) | (
        statistics.n_repeat_words * 100 > statistics.n_words * rules.max_repeat_percent
    )
    depleted = (
        F.col("n_removed_words") * 100 > statistics.n_words * rules.max_removed_percent
    )
    return restore_input_columns(
        annotated,
        docs,
        **{name: statistics[name] for name in STATISTICS},
        base_failed=base_failed,
        n_removed_lines=F.size(removed).cast("long"),
        n_removed_words=F.col("n_removed_words"),
        depleted=depleted,
        kept=~base_failed & ~depleted,
        clean_text=_remove_lines(text, removed),
    )
