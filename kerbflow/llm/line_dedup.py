"""Deduplication of line blocks that also appear in an earlier document.

Each document is reduced to a sequence of line hashes. Shared lines generate candidate pairs,
patience diff aligns each pair, and only the resulting line ranges are joined back to the text.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import select_id_and_text
from kerbflow.llm.joins import aggregate_by_key, with_lookup_columns
from kerbflow.llm.lines import WORD_PATTERN, split_lines, remove_lines
from kerbflow.llm.patience import common_blocks
from kerbflow.operators.reuse import checkpointed

MIN_BLOCK_WORDS = 20
MAX_RARE_DOC_FREQUENCY = 100

_WHITE_SPACE = " \t\v\f\r"
_EARLIER_DOC_KEY = ["earlier_id", "earlier_version"]
_BLOCK_COLUMNS = ("doc_id", "version", "first_line", "last_line", "earlier_id")


def remove_copied_blocks(
    docs: DataFrame,
    min_words: int = MIN_BLOCK_WORDS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
) -> DataFrame:
    """Remove line blocks of at least ``min_words`` words that appear in an earlier document.

    Earlier means a smaller ``doc_id``. For each rare line (document frequency at most
    ``rare_holders``), a document is aligned with the earliest document containing that line. More
    frequent lines count only in runs of at least ``min_words`` words, which are also paired with
    their earliest document. A passage is therefore removed from ``text`` even if it was widely
    copied or moved, short boilerplate phrases generate no pairs, and each line generates at most
    three pairs.

    Lines are trimmed before comparison. Blank lines neither match nor break a block. Adds or
    replaces ``copied_blocks`` (zero-based ``first_line`` and ``last_line``, plus ``earlier_id``)
    and ``n_removed_lines``. All rows are preserved; a fully copied document gets empty text. Rows
    with a null id or text are unchanged and do not affect other rows. Rows with the same id are
    never aligned with each other, and duplicate rows get the same result.
    """
    sequences = _build_line_sequences(select_id_and_text(docs).dropna())
    earlier = sequences.select("doc_id", "version", "lines.hash").toDF(
        *_EARLIER_DOC_KEY, "old"
    )

    def slice_around_overlap(
        sequence_col: str, first_col: str, last_col: str
    ) -> Column:
        # A run spans at most `min_words` lines. Dropping lines further than that from the overlap
        # avoids carrying a very long document in full through each of its many pairs.
        start = F.greatest(F.col(first_col) - min_words, F.lit(0))
        return F.slice(sequence_col, start + 1, F.col(last_col) + min_words + 1 - start)

    blocks = (
        _overlapping_pairs(sequences, min_words, rare_holders)
        .join(sequences, ["doc_id", "version"])
        .withColumn("lines", slice_around_overlap("lines", "first_place", "last_place"))
        .join(earlier, _EARLIER_DOC_KEY)
        .withColumn("old", slice_around_overlap("old", "earlier_first", "earlier_last"))
        .select(
            "doc_id",
            "version",
            "earlier_id",
            "old",
            "lines.hash",
            "lines.number",
            "lines.n_words",
        )
        .mapInArrow(
            partial(_align_pairs, min_words),
            ", ".join(f"{c} long" for c in _BLOCK_COLUMNS),
        )
    )
    blocks_by_doc = blocks.groupBy(F.struct("doc_id", "version").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct(*_BLOCK_COLUMNS[2:]))).alias("blocks")
    )
    text = F.col("text").cast("string")
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version")
    )

    def build_output_columns(copied_blocks: Column) -> dict[str, Column]:
        spans = F.transform(
            copied_blocks,
            lambda block: F.sequence(block["first_line"], block["last_line"]),
        )
        line_numbers = F.array_distinct(F.flatten(spans)).cast("array<int>")
        return {
            "text": remove_lines(text, line_numbers),
            "n_removed_lines": F.zeroifnull(F.array_size(line_numbers)).cast("long"),
            "copied_blocks": F.coalesce(copied_blocks, F.array()),
        }

    return with_lookup_columns(docs, join_key, blocks_by_doc, build_output_columns)


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Hash each document's non-blank lines. ``version`` distinguishes texts that share an id."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE))).alias("hash"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("n_words"),
        )

    lines = F.filter(
        F.transform(split_lines(F.col("text")), to_line_struct),
        lambda line: line["n_words"] > 0,
    )
    sequences = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), lines.alias("lines")
    )
    return checkpointed(sequences.dropDuplicates(["doc_id", "version"]))


def _line_fingerprints(sequences: DataFrame, min_words: int) -> DataFrame:
    """Return ``hash``, ``n_words`` and ``place`` for each line and each short line's two runs.

    A run is the shortest span reaching ``min_words`` words, going forward or backward from a line.
    Every line of a sufficiently long block is covered by a run within that block.
    """

    def extend_run(run: Column, line: Column) -> Column:
        extended = F.struct(
            F.xxhash64(run["hash"], line["hash"]).alias("hash"),
            (run["n_words"] + line["n_words"]).alias("n_words"),
        )
        return F.when(run["n_words"] < min_words, extended).otherwise(run)

    def fingerprint_run(lines: Column, direction: int) -> Column:
        initial = F.struct(
            F.lit(direction).cast("long").alias("hash"), F.lit(0).alias("n_words")
        )
        return F.aggregate(lines, initial, extend_run)

    def build_fingerprints(line: Column, position: Column) -> Column:
        lookback = F.least(position + 1, F.lit(min_words))
        forward_lines = F.slice("lines", position + 1, min_words)
        backward_lines = F.reverse(F.slice("lines", position + 2 - lookback, lookback))
        runs = F.array(
            fingerprint_run(forward_lines, 1), fingerprint_run(backward_lines, -1)
        )
        complete_runs = F.filter(runs, lambda run: run["n_words"] >= min_words)
        single_line = F.array(line.dropFields("number"))
        return F.when(
            line["n_words"] < min_words, F.concat(single_line, complete_runs)
        ).otherwise(single_line)

    exploded = F.posexplode(F.transform("lines", build_fingerprints)).alias(
        "place", "marks"
    )
    return sequences.select("doc_id", "version", exploded).select(
        "doc_id", "version", "place", F.inline("marks")
    )


def _overlapping_pairs(
    sequences: DataFrame, min_words: int, rare_holders: int
) -> DataFrame:
    """Return candidate document pairs with the first and last shared line position on each side."""
    postings = checkpointed(
        _line_fingerprints(sequences, min_words)
        .groupBy("doc_id", "version", "hash", "n_words")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )
    occurrence = F.struct(
        F.col("doc_id").alias("earlier_id"),
        F.col("version").alias("earlier_version"),
        F.col("first_place").alias("earlier_first"),
        F.col("last_place").alias("earlier_last"),
    )
    shared_hashes = aggregate_by_key(
        postings,
        "hash",
        F.min(occurrence).alias("first"),
        F.count("*").alias("holders"),
        having="holders > 1",
    )
    return (
        postings.join(shared_hashes, "hash")
        .select("*", "first.*")
        .where("earlier_id < doc_id")
        .where((F.col("holders") <= rare_holders) | (F.col("n_words") >= min_words))
        .groupBy("doc_id", "version", *_EARLIER_DOC_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("first_place", "earlier_first")),
            *(F.max(name).alias(name) for name in ("last_place", "earlier_last")),
        )
    )


def _align_pairs(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_rows = []
        for doc_id, version, earlier_id, *sequences in zip(*batch.columns):
            old_hashes, new_hashes, line_numbers, word_counts = (
                lines.values.to_numpy().tolist() for lines in sequences
            )
            for block in _find_copied_blocks(
                new_hashes, old_hashes, dict(zip(new_hashes, word_counts)), min_words
            ):
                span = line_numbers[block[0]], line_numbers[block[-1]]
                block_rows.append(
                    (doc_id.as_py(), version.as_py(), *span, earlier_id.as_py())
                )
        if block_rows:
            yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, zip(*block_rows))))


def _find_copied_blocks(
    new_hashes: Sequence[int],
    old_hashes: Sequence[int],
    word_counts: Mapping[int, int],
    min_words: int,
) -> list[range]:
    """Return aligned blocks of at least ``min_words`` words, plus moved or repeated runs.

    Alignment preserves order and matches each line once, so those runs need a separate pass.
    """
    blocks = [
        block
        for block in common_blocks(new_hashes, old_hashes)
        if sum(word_counts[new_hashes[idx]] for idx in block) >= min_words
    ]
    shared = {line: word_counts[line] for line in old_hashes if line in word_counts}
    if sum(map(len, blocks)) < sum(line in shared for line in new_hashes):
        old_runs = {
            lines for _, lines in _iter_line_runs(old_hashes, shared, min_words)
        }
        blocks += [
            run
            for run, lines in _iter_line_runs(new_hashes, shared, min_words)
            if lines in old_runs
        ]
    merged = []
    for block in sorted(blocks, key=lambda block: block.start):
        previous = merged.pop() if merged and block.start < merged[-1].stop else block
        merged.append(range(previous.start, max(previous.stop, block.stop)))
    return merged


def _iter_line_runs(
    lines: Sequence[int], word_counts: Mapping[int, int], min_words: int
) -> Iterator[tuple[range, tuple[int, ...]]]:
    """Yield the index range and line hashes of each run whose lines are all in ``word_counts``."""
    for start, direction in product(range(len(lines)), (1, -1)):
        idx, total = start, 0
        while total < min_words and 0 <= idx < len(lines) and lines[idx] in word_counts:
            idx, total = idx + direction, total + word_counts[lines[idx]]
        if idx != start and total >= min_words:
            first, last = sorted((start, idx - direction))
            yield range(first, last + 1), tuple(lines[first : last + 1])
