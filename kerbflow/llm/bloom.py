"""Bloom filter cascades: exact membership within a known universe (Larisch et al., 2017).

The first filter stores the member keys. The second stores the first filter's false positives from
the universe, the third stores the members that are false positives in the second, and so on until
a filter has none. A key is a member if it passes an odd number of consecutive filters.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import mix64, sizes_to_offsets
from kerbflow.llm.batches import broadcast
from kerbflow.operators.reuse import checkpointed

MAX_CASCADE_BYTES = 256 << 20
# Each filter is sized for this many false positives per inserted key.
FALSE_POSITIVES_PER_KEY = 0.1
_FINGERPRINT_BYTES = 16
# Cascade size budget per member key, enough for a universe 10**9 times the size of the member set.
_MAX_BYTES_PER_KEY = 8


class CascadeLevel(NamedTuple):
    """A Bloom filter stored as 64-bit words. Its depth in the cascade seeds its hash functions."""

    depth: int
    probes: int
    words: np.ndarray


def fingerprint(key: Column) -> Column:
    """Return the 128-bit fingerprint of a string, used as its cascade key."""
    return F.substring(F.unhex(F.sha2(key, 256)), 1, _FINGERPRINT_BYTES)


def with_membership_flags(
    df: DataFrame,
    output_col: str,
    keys: Column,
    members_df: DataFrame,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add a boolean array column flagging which fingerprints in ``keys`` are in ``members_df``.

    The keys in ``df`` form the universe. A member set too large for a ``max_bytes`` cascade is
    hash-partitioned into shards, each with its own cascade and pass over ``df``. The result is
    checkpointed between passes so that no task loads more than one cascade.
    """
    universe_df = df.select(F.explode(keys).alias("key"))
    n_shards = max(math.ceil(members_df.count() * _MAX_BYTES_PER_KEY / max_bytes), 1)

    def build_shard_flags(shard: int) -> Column:
        def is_in_shard(key: Column) -> Column:
            return F.pmod(F.xxhash64(key), F.lit(n_shards)) == shard

        if n_shards == 1:
            return cascade_contains(
                build_cascade(members_df, universe_df, max_bytes), keys
            )
        shard_filter = is_in_shard(F.col("key"))
        cascade = build_cascade(
            members_df.where(shard_filter), universe_df.where(shard_filter), max_bytes
        )
        return F.zip_with(
            keys,
            cascade_contains(cascade, keys),
            lambda key, hit: hit & is_in_shard(key),
        )

    df = df.withColumn(output_col, build_shard_flags(0))
    for shard in range(1, n_shards):
        merged_flags = F.zip_with(
            output_col, build_shard_flags(shard), lambda acc, hit: acc | hit
        )
        df = checkpointed(df).withColumn(output_col, merged_flags)
    return df


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Broadcast:
    """Build and broadcast a cascade that separates member keys from the rest of the universe.

    Both inputs have a ``key`` column of fingerprints; duplicates are allowed. The cascade uses
    about ``1.44 * log2(10 * universe / members)`` bits per member, so it grows slowly with corpus
    size. Raises ``ValueError`` before collecting a level that would push it over ``max_bytes``.
    """
    spark = members_df.sparkSession
    include_df = checkpointed(members_df.select("key").distinct())
    exclude_df, levels = universe_df.select("key"), []
    n_include = include_df.count()
    n_exclude = exclude_df.count()
    while n_include:
        n_hashes = max(
            math.ceil(
                math.log2(max(n_exclude, 1) / (FALSE_POSITIVES_PER_KEY * n_include))
            ),
            1,
        )
        n_words = math.ceil(n_include * n_hashes / math.log(2) / 64)
        if 8 * n_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"the cascade exceeds {max_bytes} bytes; apply the list in parts"
            )
        levels.append(_build_level(include_df, len(levels), n_hashes, n_words))
        matched_df = exclude_df.where(
            cascade_contains(broadcast(spark, levels[-1:]), F.array("key"))[0]
        )
        include_df, exclude_df = (
            checkpointed(matched_df.distinct().subtract(include_df)),
            include_df,
        )
        n_include, n_exclude = include_df.count(), n_include
    return broadcast(spark, levels)


def cascade_contains(cascade: Broadcast, keys: Column) -> Column:
    """Test membership of each fingerprint in an array. All must be in the cascade's universe."""

    @F.arrow_udf("array<boolean>")
    def probe(key_arrays: pa.Array) -> pa.Array:
        flat_keys = key_arrays.flatten().cast(pa.binary(_FINGERPRINT_BYTES))
        offsets = sizes_to_offsets(key_arrays.value_lengths().to_numpy()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets,
            _count_levels_passed(cascade.value, _split_fingerprints(flat_keys)) % 2
            == 1,
        )

    return probe(keys)


def _split_fingerprints(keys: pa.FixedSizeBinaryArray) -> np.ndarray:
    hash_pairs = np.frombuffer(keys.buffers()[1] or b"", np.uint64).reshape(-1, 2)
    return hash_pairs[keys.offset : keys.offset + len(keys)]


def _bit_positions(
    keys: np.ndarray, depth: int, hash_index: int, n_words: int
) -> np.ndarray:
    """Return each key's bit position for one of a level's hash functions."""
    return mix64(mix64(keys[:, 0] + (depth << 32 | hash_index)) ^ keys[:, 1]) % (
        64 * n_words
    )


def _count_levels_passed(
    levels: Sequence[CascadeLevel], keys: np.ndarray
) -> np.ndarray:
    """Count the consecutive filters that each key passes, starting from the first."""
    depths = np.zeros(len(keys), int)
    candidates = np.arange(len(keys))
    for depth, n_hashes, words in levels:
        for hash_index in range(n_hashes):
            bits = _bit_positions(keys[candidates], depth, hash_index, len(words))
            candidates = candidates[words[bits >> 6] >> (bits & 63) & 1 == 1]
        depths[candidates] += 1
    return depths


def _build_level(
    keys_df: DataFrame, depth: int, n_hashes: int, n_words: int
) -> CascadeLevel:
    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_pairs = _split_fingerprints(
                batch["key"].cast(pa.binary(_FINGERPRINT_BYTES))
            )
            for hash_index in range(n_hashes):
                bits = _bit_positions(hash_pairs, depth, hash_index, n_words).view(
                    np.int64
                )
                yield pa.record_batch({"word": bits >> 6, "mask": 1 << (bits & 63)})

    masks_df = keys_df.mapInArrow(compute_bitmasks, "word long, mask long")
    word_masks = masks_df.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return CascadeLevel(depth, n_hashes, words.view(np.uint64))
