"""Near-duplicate detection using MinHash sketches, LSH banding and exact Jaccard verification.

Buckets are never expanded into all pairs or collected into a single task:

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Each bucket member is verified against a single pivot, the bucket's most central member.
3. For buckets that still span multiple components, an exact prefix filter on the members' rarest
   shingles generates the only pairs that could merge those components. These are also verified.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import select_id_and_text, map_chunks
from kerbflow.llm.components import connected_components
from kerbflow.llm.joins import (
    materialize_for_join,
    aggregate_by_key,
    unique_column_name,
    with_lookup_columns,
)
from kerbflow.llm.sketches import band_buckets, similarity_sketches
from kerbflow.llm.words import shingle_sets, tokenize_whitespace
from kerbflow.operators.reuse import checkpointed


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability about ``(1 - s**band_rows)**bands``.
    With the defaults, this false negative rate is 5e-7 at 80% similarity and 2e-16 at 90%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased, and represented as a set of 64-bit
    shingle hashes. A text shorter than one shingle counts as a single shingle. Documents are linked
    if their Jaccard similarity is at least ``min_percent``. ``component_id`` is the lowest id in a
    document's connected component, and the document with that id is marked ``kept``.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept and get a null component. Duplicate rows get the same result. Other columns are not read.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketched = checkpointed(
        map_chunks(texts, partial(_sketch_columns, likeness), schema)
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = aggregate_by_key(
        sketched.where(is_linkable),
        "digest",
        F.min("doc_id").alias("doc_id"),
        F.first("buckets").alias("buckets"),
    )
    components = _with_component_id(
        representatives, _find_components(representatives, texts, likeness)
    ).select("digest", "component_id")
    singletons = sketched.where(~is_linkable).withColumn(
        "component_id", F.col("doc_id")
    )
    labelled = (
        sketched.where(is_linkable).join(components, "digest").unionByName(singletons)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    If several rows share that id, the first in text order is kept. Rows with a null id are all kept.
    """
    duplicates = aggregate_by_key(
        group_near_duplicates(docs, likeness).dropna(),
        "doc_id",
        F.max("kept").alias("kept"),
        F.count("*").alias("copies"),
        having="NOT kept OR copies > 1",
    )
    status_col = unique_column_name(docs, "fate")
    flagged = with_lookup_columns(
        docs,
        F.col("doc_id"),
        duplicates.drop("copies"),
        lambda kept: {status_col: kept},
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        flagged.where(F.col(status_col))
        .withColumn(status_col, row_number)
        .where(F.col(status_col) == 1)
    )
    return (
        flagged.where(F.col(status_col).isNull())
        .drop(status_col)
        .union(deduplicated.drop(status_col))
    )


def _sketch_columns(likeness: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(
        tokenize_whitespace(chunk["text"]), likeness.shingle_words
    )
    sketches = similarity_sketches(doc_shingles, likeness.bands * likeness.band_rows)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": doc_shingles.sizes,
        "digest": [
            xxhash.xxh3_128_digest(doc_shingles.row(row))
            for row in range(doc_shingles.n_rows)
        ],
        "buckets": band_buckets(sketches, likeness.bands).to_arrow(),
    }


def _shingle_set_columns(likeness: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(
        tokenize_whitespace(chunk["text"]), likeness.shingle_words
    )
    return {
        "doc_id": chunk["doc_id"],
        "size": doc_shingles.sizes,
        "shingles": doc_shingles.to_arrow(),
    }


def _find_components(
    representatives: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find the connected components among documents with distinct shingle sets."""
    members = _shared_buckets(representatives)
    candidates = texts.join(
        materialize_for_join(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    schema = "doc_id long, size long, shingles array<long>"
    doc_shingles = checkpointed(
        map_chunks(candidates, partial(_shingle_set_columns, likeness), schema)
    )

    components = connected_components(
        _verify_pairs(_pivot_pairs(members), doc_shingles, likeness)
    )
    unresolved = _with_component_id(
        doc_shingles.join(
            _unresolved_members(members, components), "doc_id", "left_semi"
        ),
        components,
    )
    cross_edges = _verify_pairs(
        _cross_component_pairs(unresolved, likeness), doc_shingles, likeness
    )
    return connected_components(components.union(cross_edges))


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``company`` sums a member's bucket sizes."""
    memberships = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = aggregate_by_key(
        memberships, "bucket", F.count("*").alias("members"), having="members > 1"
    )
    centrality = F.sum("members").over(Window.partitionBy("doc_id"))
    return checkpointed(
        memberships.join(bucket_sizes, "bucket").withColumn("company", centrality)
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair members with their bucket's most central one, likely the original and closest to all."""
    pivot = F.max(F.struct("company", "doc_id"))["doc_id"]
    pairs = members.join(
        aggregate_by_key(members, "bucket", pivot.alias("other_id")), "bucket"
    )
    return pairs.select("doc_id", "other_id").where("doc_id != other_id").distinct()


def _verify_pairs(
    pairs: DataFrame, doc_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    other_shingles = doc_shingles.toDF("other_id", "other_size", "other_shingles")
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    return (
        pairs.join(doc_shingles, "doc_id")
        .join(other_shingles, "other_id")
        .where(likeness.is_reached(overlap, F.col("size"), F.col("other_size")))
        .select("doc_id", "other_id")
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span components. Two-member buckets are already verified."""
    large_buckets = checkpointed(
        _with_component_id(members.where("members > 2"), components)
    )
    return (
        large_buckets.join(_cross_component_keys(large_buckets, "bucket"), "bucket")
        .select("doc_id")
        .distinct()
    )


def _cross_component_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the keys that occur in more than one component."""
    spans_components = F.min("component_id") < F.max("component_id")
    return aggregate_by_key(
        df, key, spans_components.alias("spans"), *aggregates, having="spans"
    ).drop("spans")


def _cross_component_pairs(
    doc_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    With a set ordered rarest first, ``room`` counts its shingles from a given one onward. The
    overlap of two sets is at most either set's ``room`` at their rarest shared shingle. Only a
    set's few rarest shingles can meet the threshold, so widely quoted passages generate no pairs.
    """
    size, max_overlap = F.col("size"), F.col("room")
    exploded = doc_shingles.select(
        "doc_id", "component_id", "size", F.explode("shingles").alias("shingle")
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    prefixes = checkpointed(
        exploded.join(
            _cross_component_keys(exploded, "shingle", F.count("*").alias("holders")),
            "shingle",
        )
        .withColumn("room", F.row_number().over(by_frequency_desc).cast("long"))
        .where(likeness.is_reached(max_overlap, size, max_overlap))
        .drop("holders")
    )
    shingle_stats = _cross_component_keys(
        prefixes,
        "shingle",
        F.min("size").alias("least_size"),
        F.mode("component_id", deterministic=True).alias("main_id"),
    )
    postings = checkpointed(
        prefixes.join(shingle_stats, "shingle").where(
            likeness.is_reached(max_overlap, size, F.col("least_size"))
        )
    )
    # Keep each shingle's most frequent component on one side of the join to avoid pairs within it.
    other_postings = postings.select(
        "shingle", "doc_id", "component_id", "size", "room"
    ).toDF("shingle", "other_id", "other_component", "other_size", "other_room")
    return (
        postings.where("component_id != main_id")
        .join(other_postings, "shingle")
        .where("other_component = main_id OR other_component < component_id")
        .where(
            likeness.is_reached(
                F.least("room", "other_room"), size, F.col("other_size")
            )
        )
        .select(F.greatest("doc_id", "other_id"), F.least("doc_id", "other_id"))
        .toDF("doc_id", "other_id")
        .distinct()
    )
