"""Quality filtering based on text metrics and per-host boilerplate detection.

Uses only built-in Spark functions. Counting lines shuffles their hashes rather than their text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.collections import let
from kerbflow.llm.joins import (
    materialize_for_join,
    aggregate_by_key,
    unique_column_name,
    with_lookup_columns,
)
from kerbflow.llm.lines import WORD_PATTERN, split_lines, remove_lines
from kerbflow.operators.reuse import checkpointed

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 8
_SYMBOLS = "[#*$%&|<>]+"


class QualityThresholds(NamedTuple):
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is removed if it appears in more than this many of its host's documents...
    max_holders: int = 100
    # ...or in more than this percentage of them, provided it appears in at least `min_holders`.
    max_host_percent: int = 1
    min_holders: int = 5
    # Minimum word count per document, both before and after boilerplate removal.
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and run quality checks on every document.

    Adds the following columns, replacing any with the same name. The first six describe the
    original text:

    ``n_words``          tokens separated by ASCII whitespace
    ``word_chars``       code points in words
    ``n_symbols``        characters among ``#*$%&|<>``
    ``n_dup_lines``      non-blank lines that duplicate an earlier line
    ``n_repeat_words``   words in an eight-word window that occurs more than once
    ``base_failed``      too few words, or too many repeated words
    ``n_removed_lines``, ``n_removed_words``  amount of boilerplate removed
    ``kept``             passed the base checks and has enough text left after removal

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace.
    Identical texts from a host count as one document, so duplicates never inflate boilerplate
    counts and all get the same result. Rows with a null host are treated as one host. Null or empty
    texts have no words, are left unchanged and fail the checks. ``doc_id`` is not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    host_key = F.xxhash64(F.col(host_col).cast("string"))
    page_key = F.unhex(F.md5(F.concat_ws(":", host_key.cast("string"), text)))
    pages = docs.select(
        host_key.alias("host"), page_key.alias("page"), text.alias("text")
    )
    boilerplate = _find_boilerplate(_hashed_lines(pages), limits)

    # Use a generator to compute the metrics once; Spark inlines a plain column into later filters.
    metrics_col = unique_column_name(docs, "measures")
    with_metrics = docs.withColumn(
        metrics_col, F.explode(F.array(_compute_metrics(text)))
    )
    metrics = F.col(metrics_col)
    n_words = metrics["n_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )

    def build_output_columns(removed: Column) -> dict[str, Column]:
        n_removed_words = F.zeroifnull(removed["n_words"])
        failed_after_removal = (n_words - n_removed_words < limits.min_words) | (
            100 * n_removed_words > limits.max_removed_percent * n_words
        )
        return {
            "text": remove_lines(F.col("text"), removed["lines"]),
            **{metric: metrics[metric] for metric in METRIC_COLUMNS},
            "base_failed": base_failed,
            "n_removed_lines": F.zeroifnull(F.array_size(removed["lines"])).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "kept": ~base_failed & ~failed_after_removal,
        }

    join_key = unique_column_name(docs, "page")
    return with_lookup_columns(
        with_metrics.withColumn(join_key, page_key),
        F.col(join_key),
        boilerplate,
        build_output_columns,
    ).drop(metrics_col, join_key)


def _hashed_lines(pages: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its normalized hash and word count."""
    normalized = F.regexp_replace(
        F.lower("line"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    line = F.col("line")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return checkpointed(
        pages.select(
            "host",
            "page",
            F.posexplode(split_lines(F.col("text"))).alias("number", "line"),
        )
        .where(line.rlike(WORD_PATTERN))
        .withColumn("line", F.trim(F.regexp_replace(normalized, "[0-9]+", "0")))
        .withColumns({"line": F.xxhash64(line), "n_words": n_spaces + 1})
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected page."""
    doc_frequency = F.col("holders")
    repeated_lines = checkpointed(
        lines.groupBy("host", "line")
        .agg(F.count_distinct("page").alias("holders"))
        .where(doc_frequency >= min(limits.min_holders, limits.max_holders + 1))
    )
    pages_per_host = aggregate_by_key(
        lines, "host", F.count_distinct("page").alias("pages")
    )
    frequent_lines = repeated_lines.join(pages_per_host, "host").where(
        (doc_frequency > limits.max_holders)
        | (100 * doc_frequency > limits.max_host_percent * F.col("pages"))
    )
    page_boilerplate = (
        lines.join(
            materialize_for_join(frequent_lines.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("page")
        .agg(F.collect_set(F.struct("number", "n_words")).alias("found"))
    )
    n_words = F.aggregate(
        "found.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    removed = F.struct(F.col("found.number").alias("lines"), n_words.alias("n_words"))
    return page_boilerplate.select("page", removed.alias("removed"))


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column) -> Column:
        non_blank_lines = F.filter(
            split_lines(text), lambda line: line.rlike(WORD_PATTERN)
        )
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, "")),
            let(non_blank_lines, _count_duplicates),
            let(
                let(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes),
                _count_repeated_words,
            ),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics_struct)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of ``WINDOW_WORDS`` words."""
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, idx: F.xxhash64(F.slice(words, idx + 1, WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting keeps this near-linear on long texts."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_hash = F.get(sorted_windows, idx - 1)["hash"]
            next_hash = F.get(sorted_windows, idx + 1)["hash"]
            return entry["hash"].eqNullSafe(prev_hash) | entry["hash"].eqNullSafe(
                next_hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, idx: F.least(
                start - F.get(starts, idx - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda window, idx: F.struct(window.alias("hash"), idx.alias("start"))
    )
    starts = let(F.sort_array(indexed_windows), find_repeated_starts)
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(starts, count_covered_words)
    )
