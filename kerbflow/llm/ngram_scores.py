"""Stupid Backoff language model scoring (Brants et al., 2007), as a join against count tables.

1. Hash-partition the documents into blocks and explode each block's texts into hashed n-grams.
2. Group the n-grams by hash range and aggregate them into count tables.
3. Join the same n-grams to the count table for their range.
4. Shuffle the counts back to their block, apply backoff and sum the word scores per document.

Each block emits only distinct n-grams, so frequent ones cause no skew. The n-grams for each block
and range are packed into one row of sorted, delta-encoded hashes, which shuffles far less data
than one row per n-gram. No task holds more than one block or one range.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lookup_sorted,
    mix64,
    sizes_to_offsets,
    pack,
    unpack,
)
from kerbflow.llm.batches import (
    count_cells,
    select_id_and_text,
    estimate_num_partitions,
)
from kerbflow.llm.words import tokenize_alphanumeric

BLOCK_BYTES = 8 << 20
# With ten trillion distinct n-grams, one in 7,000 would have a hash collision.
_HASH_BITS = 56
_INT, _PACKED = pa.int32(), pa.binary()
_NGRAMS_SCHEMA = pa.schema(
    {"part": _INT, "origin": _INT, "hashes": _PACKED, "times": _PACKED}
)
_TABLES_SCHEMA = pa.schema({"table": _INT, "entries": _PACKED, "totals": _PACKED})
_COUNTS_SCHEMA = pa.schema({"asker": _INT, "place": _INT, "counts": _PACKED})
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, matched array<long>"


class BackoffConfig(NamedTuple):
    """Maximum n-gram order and the penalty factor applied at each backoff step."""

    order: int = 3
    backoff: float = 0.4


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score``, ``matched`` and ``perplexity`` for each row.

    Words are lowercased runs of letters and digits. A word's score is the count of the longest seen
    n-gram ending in it, divided by the count of that n-gram's context, and multiplied by
    ``backoff`` for each context word dropped. Unigrams score ``(count + 1) / (total words + 1)``,
    so no word scores 0. ``log_score`` is the sum of the natural logarithms, and ``matched[n]``
    counts the words whose longest seen n-gram has length n.

    Counts come from ``training`` if given. Otherwise they are leave-one-out counts over ``docs``,
    since a text that counted itself would never back off. Duplicate texts and rows still count
    toward each other. Null texts and texts without words score 0 with a null perplexity. Rows with
    a null id are scored normally. Other columns are not read.
    """
    scoring_texts = select_id_and_text(docs)
    training_texts = scoring_texts if training is None else select_id_and_text(training)
    n_blocks = estimate_num_partitions(scoring_texts, block_bytes)
    n_ranges = (
        n_blocks
        if training is None
        else max(n_blocks, estimate_num_partitions(training_texts, block_bytes))
    )
    total_words = int(
        count_cells(
            training_texts, lambda t: np.zeros_like(tokenize_alphanumeric(t).starts), 1
        )[0]
    )

    blocks = _repartition_by_block(scoring_texts, n_blocks)
    ngrams = _count_block_ngrams(blocks, model.order, n_ranges)
    if training is None:
        # An n-gram that occurs only once has a leave-one-out count of 0, so it can be pruned.
        tables = _build_count_tables(ngrams, min_count=2)
    else:
        tables = _build_count_tables(
            _count_block_ngrams(
                _repartition_by_block(training_texts, n_ranges), model.order, n_ranges
            ),
            1,
        )
    tables = tables.repartitionById(model.order * n_ranges, "table")
    counts = _lookup_ngram_counts(ngrams, tables).repartitionById(n_blocks, "asker")
    leave_one_out = training is None

    def score(texts: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(texts, block_counts, model, total_words, leave_one_out)

    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("asker"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _repartition_by_block(texts: DataFrame, n_blocks: int) -> DataFrame:
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    return texts.withColumn("block", block_id).repartitionById(n_blocks, "block")


def _ngram_hashes(words: Ragged, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of all n-grams, for each n from 1 to ``order``."""
    positions = np.arange(len(words.values)) - np.repeat(
        words.offsets[:-1], words.sizes
    )
    hashes = words.values
    for length in range(1, order + 1):
        if length > 1:
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + words.values)
        ends = np.flatnonzero(positions >= length - 1)
        yield ends, hashes[ends] >> (64 - _HASH_BITS)


def _pack_hashes(rising: np.ndarray) -> bytes:
    return pack(np.diff(rising, prepend=np.uint64(0)))


def _unpack_column(column: pa.ChunkedArray, rising: bool = False) -> Ragged:
    rows = [unpack(packed.as_py()) for packed in column]
    values = [np.cumsum(row) for row in rows] if rising else rows
    return Ragged(
        np.concatenate([np.zeros(0, np.uint64), *values]),
        sizes_to_offsets([*map(len, rows)]),
    )


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def _count_block_ngrams(blocks: DataFrame, order: int, n_ranges: int) -> DataFrame:
    """Count each n-gram per block. ``part`` identifies one hash range of one n-gram length."""
    range_width = (1 << _HASH_BITS) // n_ranges + 1

    def count_ngrams(texts: pa.Table) -> pa.Table:
        block_id, rows = texts["block"][0].as_py(), []
        words = tokenize_alphanumeric(texts["text"]).hashes()
        for context_len, (_, hashes) in enumerate(_ngram_hashes(words, order)):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            range_ids, starts = np.unique(
                unique_hashes // range_width, return_index=True
            )
            for range_id, start, end in zip(
                range_ids.tolist(), starts, [*starts[1:], len(unique_hashes)]
            ):
                packed = _pack_hashes(unique_hashes[start:end]), pack(counts[start:end])
                rows.append((context_len * n_ranges + range_id, block_id, *packed))
        return _to_arrow_table(rows, _NGRAMS_SCHEMA)

    ngrams = blocks.groupBy("block").applyInArrow(
        count_ngrams, from_arrow_schema(_NGRAMS_SCHEMA)
    )
    return ngrams.repartitionById(order * n_ranges, "part")


def _build_count_tables(ngrams: DataFrame, min_count: int) -> DataFrame:
    def sum_counts(partition: pa.Table) -> pa.Table:
        all_hashes = _unpack_column(partition["hashes"], rising=True).values
        hashes, inverse = np.unique(all_hashes, return_inverse=True)
        totals = np.zeros(len(hashes), np.uint64)
        np.add.at(totals, inverse, _unpack_column(partition["times"]).values)
        keep_mask = totals >= min_count
        row = (
            partition["part"][0].as_py(),
            _pack_hashes(hashes[keep_mask]),
            pack(totals[keep_mask]),
        )
        return _to_arrow_table([row], _TABLES_SCHEMA)

    return ngrams.groupBy("part").applyInArrow(
        sum_counts, from_arrow_schema(_TABLES_SCHEMA)
    )


def _lookup_ngram_counts(ngrams: DataFrame, tables: DataFrame) -> DataFrame:
    """Look up each n-gram's count, or 0 if missing, preserving the order within its block."""

    def lookup_counts(requests: pa.Table, table: pa.Table) -> pa.Table:
        hashes = _unpack_column(table["entries"], rising=True).values
        totals = _unpack_column(table["totals"]).values
        rows = []
        for row in requests.to_pylist():
            counts = lookup_sorted(hashes, totals, unpack(row["hashes"]).cumsum())
            rows.append((row["origin"], row["part"], pack(counts)))
        return _to_arrow_table(rows, _COUNTS_SCHEMA)

    cogrouped = ngrams.groupBy("part").cogroup(tables.groupBy("table"))
    return cogrouped.applyInArrow(lookup_counts, from_arrow_schema(_COUNTS_SCHEMA))


def _score_block(
    texts: pa.Table,
    block_counts: pa.Table,
    model: BackoffConfig,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    words = tokenize_alphanumeric(texts["text"]).hashes()
    doc_indices = words.owners()
    flat_counts = _unpack_column(block_counts.sort_by("place")["counts"]).values.view(
        np.int64
    )
    context_counts = (total_words - leave_one_out * words.sizes)[doc_indices]
    log_scores = np.zeros(len(doc_indices))
    match_lengths = np.zeros(len(doc_indices), np.int8)
    for context_len, (ends, hashes) in enumerate(_ngram_hashes(words, model.order)):
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends], flat_counts = (
            flat_counts[inverse],
            flat_counts[len(unique_hashes) :],
        )
        if leave_one_out:
            counts[ends] -= _occurrence_counts(
                doc_indices[ends] * len(unique_hashes) + inverse
            )
        seen = np.flatnonzero(counts > 0)
        if context_len:
            log_scores[ends] += math.log(model.backoff)
            log_scores[seen] = np.log(
                counts[seen] / np.maximum(context_counts[seen - 1], counts[seen])
            )
        else:
            log_scores = np.log((counts.clip(0) + 1) / (context_counts + 1))
        match_lengths[seen], context_counts = context_len + 1, counts
    n_bins = model.order + 1
    matched = np.bincount(
        doc_indices * n_bins + match_lengths, minlength=words.n_rows * n_bins
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_words": words.sizes,
            "log_score": np.bincount(doc_indices, log_scores, words.n_rows).astype(
                float
            ),
            "matched": Ragged(matched, np.arange(words.n_rows + 1) * n_bins).to_arrow(),
        }
    )


def _occurrence_counts(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
