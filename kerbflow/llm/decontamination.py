"""Benchmark decontamination using size-partitioned MinHash containment search.

A short test item has very low Jaccard similarity with a long document that contains it, so no
single signature length suits all documents. As in LSH Ensemble (Zhu et al., 2016), documents are
partitioned by shingle set size, and each partition's upper bound determines its signature length.
One permutation hashing (Li et al., 2012) keeps the cost at one hash per shingle for any length.

The item index is broadcast in blocks of bounded size, so document text is never shuffled.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import Ragged, concat_ranges, run_starts
from kerbflow.llm.batches import (
    broadcast,
    iter_chunks,
    select_id_and_text,
    estimate_num_partitions,
)
from kerbflow.llm.joins import unique_column_name
from kerbflow.llm.words import Words, tokenize_alphanumeric, shingle_sets
from kerbflow.operators.reuse import checkpointed

BLOCK_BYTES = 8 << 20


class ContainmentConfig(NamedTuple):
    """Shingle width, containment threshold and allowed false negative rate at that threshold."""

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-9


class _ItemIndex(NamedTuple):
    width: int
    item_ids: pa.Array
    sets: Ragged
    # Parallel arrays: sorted shingles, each one's item, and the next smaller shingle in that item.
    shingles: np.ndarray
    items: np.ndarray
    predecessors: np.ndarray
    bins_per_shingle: float


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs that meet the threshold.

    ``items`` must have ``item_id`` and ``text``. Text is tokenized into lowercase alphanumeric
    words, so punctuation and formatting are ignored. Containment is the exact fraction of the
    item's distinct shingles found in the document. An item shorter than the shingle width is
    treated as one shingle and matches any document that contains its words consecutively. Texts
    that are null or have no words never match. Null ids are reported as null, duplicate rows are
    reported once, and other columns are not read.
    """
    matched = _with_matches(
        select_id_and_text(docs), "matches", items, config, block_bytes
    )
    pairs = matched.select("doc_id", F.inline_outer("matches")).dropna(
        subset="containment"
    )
    return pairs.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``containment`` (0 if nothing matches).

    Each row is matched on its own text, regardless of id, as in ``find_contained_items``.
    Existing columns with these names are replaced.
    """
    matches_col = unique_column_name(docs, "matches")
    flags = {
        "contaminated": F.size(matches_col) > 0,
        "n_items": F.size(F.array_distinct(f"{matches_col}.item_id")).cast("long"),
        "containment": F.zeroifnull(F.array_max(f"{matches_col}.containment")),
    }
    return (
        _with_matches(docs, matches_col, items, config, BLOCK_BYTES)
        .withColumns(flags)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop rows whose text contains any item, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    return (
        _with_matches(docs, matches_col, items, config, BLOCK_BYTES)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame,
    matches_col: str,
    items: DataFrame,
    config: ContainmentConfig,
    block_bytes: int,
) -> DataFrame:
    """Add an array column of matched items. Checkpointing after a block frees its index."""
    items = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = checkpointed(items)
    num_blocks = estimate_num_partitions(items, block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        matches = _match_items(
            broadcast(docs.sparkSession, _build_indexes(block_items.toArrow(), config)),
            config,
        )
        if block:
            docs = checkpointed(docs)
            matches = F.concat(matches_col, matches)
        docs = docs.withColumn(matches_col, matches)
    return docs


def _match_items(indexes: Broadcast, config: ContainmentConfig) -> Column:
    @F.arrow_udf("array<struct<item_id: long, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_search_indexes(indexes.value, config, chunk["text"]) for chunk in chunks]
        )

    return search(F.col("text").cast("string"))


def _build_indexes(items: pa.Table, config: ContainmentConfig) -> list[_ItemIndex]:
    """Build one index for the full shingle width and one for each shorter item length."""
    widths = np.minimum(
        np.diff(tokenize_alphanumeric(items["text"]).offsets), config.shingle_words
    )
    index_widths = {config.shingle_words, *widths[widths > 0].tolist()}
    return [
        _build_index(items.filter(widths == width), width, config)
        for width in sorted(index_widths)
    ]


def _build_index(items: pa.Table, width: int, config: ContainmentConfig) -> _ItemIndex:
    item_sets = shingle_sets(tokenize_alphanumeric(items["text"]), width)
    non_empty = item_sets.sizes > 0
    predecessors = np.roll(item_sets.values, 1)
    row_starts = item_sets.offsets[:-1][non_empty]
    predecessors[row_starts] = ~item_sets.values[row_starts]
    order = np.argsort(item_sets.values)
    min_overlap = math.ceil(
        min(item_sets.sizes[non_empty], default=1) * config.min_percent / 100
    )
    return _ItemIndex(
        width,
        items["item_id"].combine_chunks(),
        item_sets,
        item_sets.values[order],
        item_sets.owners()[order],
        predecessors[order],
        bins_per_shingle(min_overlap, config.miss_chance),
    )


def bins_per_shingle(overlap: int, false_negative_rate: float) -> float:
    """Return the bins per shingle needed for one of ``overlap`` shingles to be a bin minimum.

    With b bins per shingle, a shingle shares its bin with a smaller hash with probability < 1 / 2b.
    """
    return 0.5 * false_negative_rate ** (-1 / max(overlap, 1))


def _find_candidate_pairs(index: _ItemIndex, doc_sets: Ragged) -> np.ndarray:
    """Return encoded (document, item) pairs whose signatures match in at least one bin."""
    partitions = np.ceil(np.log2(np.maximum(doc_sets.sizes, 1)))
    bin_bits = np.clip(partitions + math.ceil(math.log2(index.bins_per_shingle)), 1, 63)
    shifts = (64 - bin_bits).astype(np.uint64)
    bins = Ragged(
        doc_sets.values >> np.repeat(shifts, doc_sets.sizes), doc_sets.offsets
    )
    signatures = doc_sets.at(run_starts(bins))

    starts = np.searchsorted(index.shingles[:-1], signatures.values)
    hits = np.flatnonzero(index.shingles[starts] == signatures.values)
    counts = (
        np.searchsorted(index.shingles, signatures.values[hits], "right") - starts[hits]
    )
    entries = concat_ranges(starts[hits], counts)
    rows = np.repeat(np.searchsorted(signatures.offsets, hits, "right") - 1, counts)
    # Bins are nested, so one index serves every partition: a shingle is in its item's signature
    # whenever its predecessor falls in a different bin.
    is_bin_min = (index.shingles[entries] ^ index.predecessors[entries]) >> shifts[
        rows
    ] != 0
    return np.unique(
        rows[is_bin_min] * index.sets.n_rows + index.items[entries[is_bin_min]]
    )


def _search_indexes(
    indexes: list[_ItemIndex], config: ContainmentConfig, texts: pa.Array
) -> pa.Array:
    """Return the matched items for each text, across all shingle widths."""
    words = tokenize_alphanumeric(texts)
    verified = pa.concat_tables(
        _find_verified_matches(index, config, words) for index in indexes
    ).sort_by("row")
    offsets = np.searchsorted(
        verified["row"].to_numpy(), np.arange(len(texts) + 1)
    ).astype(np.int32)
    names = ["item_id", "containment"]
    matches = pa.StructArray.from_arrays(
        [verified[name].combine_chunks() for name in names], names
    )
    return pa.ListArray.from_arrays(offsets, matches)


def _find_verified_matches(
    index: _ItemIndex, config: ContainmentConfig, words: Words
) -> pa.Table:
    """Return the candidate pairs whose exact containment meets the threshold."""
    doc_sets = shingle_sets(words, index.width)
    pairs = (
        _find_candidate_pairs(index, doc_sets)
        if len(index.shingles)
        else np.zeros(0, np.int64)
    )
    rows, items = np.divmod(pairs, max(index.sets.n_rows, 1))
    overlap = np.zeros(len(pairs))
    for row, start, count in zip(
        *np.unique(rows, return_index=True, return_counts=True)
    ):
        item_sets = index.sets.take(items[start : start + count])
        doc_set = doc_sets.row(row)
        present = (
            doc_set[np.searchsorted(doc_set[:-1], item_sets.values)] == item_sets.values
        )
        overlap[start : start + count] = np.bincount(item_sets.owners(), present, count)
    sizes = index.sets.sizes[items]
    contained = 100 * overlap >= config.min_percent * sizes
    candidates = {
        "row": rows,
        "item_id": index.item_ids.take(items),
        "containment": overlap / sizes,
    }
    return pa.table(candidates).filter(contained)
