"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Assign each bit position a non-zero vector of `r + 1` bits. Each non-zero `v` defines a mask of the
positions whose vector has an odd inner product with `v`. Any `r` vectors are orthogonal to some
`v`, so two fingerprints within Hamming distance `r` match under at least one of the `2^(r+1) - 1`
masks. Comparing only within buckets of equal masked bits therefore has no false negatives.

Fingerprints are deduplicated first. Oversized buckets are split repeatedly on their unmasked bits
until all are within the size limit. Each bucket emits at most one edge per member rather than
every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_labels,
    build_star_edges,
)
from coursecast.llm.tables import salted_left_join, to_keyed_rows, row_key
from coursecast.llm.workers import map_values, to_utf8_bytes
from coursecast.operators.joins import LookupTable
from coursecast.operators.tables import union_all
from coursecast.runtime import checkpoint

MAX_RADIUS = 8

_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_BUCKET_KEY = ["mask", "bucket"]


@dataclass(frozen=True)
class SimHashConfig:
    """Parameters for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between linked fingerprints.
        seed: XXH64 seed used to hash shingles.
        bucket_size: Maximum number of fingerprints per LSH bucket. Does not affect results.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= MAX_RADIUS:
            raise ValueError(
                f"shingles need a word, and the radius ends at {MAX_RADIUS}"
            )
        if self.bucket_size < 1 << self.radius:
            raise ValueError("bucket_size must be at least 2 ** radius")

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash of `text` as a signed 64-bit integer.

        A bit is set if it is set in more than half of the shingle hashes. Lowercasing and
        whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words forms a
        single shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, n, None)
                for n in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(self.seed))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )


def covering_masks(radius: int, within: int = 0) -> list[int]:
    """Return signed 64-bit covering LSH masks that extend the parent mask `within`.

    Any set of `radius` bits outside `within` is excluded by at least one mask. Unit vectors are
    assigned to positions first so that every mask gains at least one bit.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda vector: (vector.bit_count() > 1, -vector)
    )
    free_bits = [bit for bit in range(64) if not within >> bit & 1]
    masks = []
    for v in vectors:
        odd_parity_bits = (
            b
            for n, b in enumerate(free_bits)
            if (vectors[n % len(vectors)] & v).bit_count() & 1
        )
        added_bits = sum(1 << bit for bit in odd_parity_bits)
        masks.append(within | (added_bits - (added_bits >> 63 << 64)))
    return masks


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (`node`, `parent`) edges connecting near-duplicate fingerprints.

    The edges form the same connected components as linking every pair within the radius.
    `fingerprints` must have a `fingerprint` column, which may contain duplicates.
    """
    bucket = F.col("fingerprint").bitwiseAND(F.col("mask"))

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn("bucket", bucket)

    initial_masks = F.lit(covering_masks(config.radius)).cast("array<long>")
    refined_masks = map_values(
        partial(covering_masks, config.radius), "array<long>", "mask"
    )
    bucketed = assign_buckets(
        checkpoint(fingerprints.select("fingerprint").distinct()), initial_masks
    )
    finalized_dfs = []
    while True:
        oversized = (
            bucketed.groupBy(*_BUCKET_KEY)
            .count()
            .where(F.col("count") > config.bucket_size)
        )
        oversized_lookup = LookupTable(
            oversized.withColumn("finer", refined_masks), _BUCKET_KEY, load="count"
        )
        if not oversized_lookup.size:
            break
        joined = oversized_lookup.attach(bucketed, "left")
        finalized_dfs.append(joined.where(F.isnull("finer")).drop("finer"))
        bucketed = checkpoint(assign_buckets(joined, F.col("finer")).distinct())

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_ids in _rebatch_by_bucket(batches):
            yield build_star_edges(
                values, _cluster_within_radius(values, bucket_ids, config.radius)
            )

    all_buckets = union_all([*finalized_dfs, bucketed]).select("fingerprint", "mask")
    sorted_df = all_buckets.repartition(bucket, "mask").sortWithinPartitions(
        bucket, "mask"
    )
    return sorted_df.mapInArrow(generate_edges, EDGE_SCHEMA)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries and yield (fingerprints, bucket ids).

    Each bucket is sorted in ascending order so that a group has the same root in all its buckets.
    """
    values = masks = np.empty(0, np.int64)
    for batch in filter(len, batches):
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        is_bucket_start = (masks[1:] != masks[:-1]) | (
            ((values[1:] ^ values[:-1]) & masks[1:]) != 0
        )
        bucket_ids = np.concatenate([[0], np.cumsum(is_bucket_start)])
        last_bucket_start = bucket_ids.searchsorted(bucket_ids[-1])
        candidates = np.flatnonzero(
            np.bincount(bucket_ids)[bucket_ids[:last_bucket_start]] > 1
        )
        yield values[
            candidates[np.lexsort((values[candidates], bucket_ids[candidates]))]
        ], bucket_ids[candidates]
        values = values[last_bucket_start:]
        masks = masks[last_bucket_start:]
    yield np.sort(values), np.zeros(len(values), np.int64)


def _cluster_within_radius(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return component labels, merging all same-bucket pairs within Hamming distance `radius`."""
    bits = fingerprints.view(np.uint64)
    bucket_ends = bucket_ids.searchsorted(bucket_ids, side="right")
    labels = indices = np.arange(len(fingerprints))
    offset = 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        labels = merge_labels(labels, matches, matches + offset)
        offset += 1
    return labels


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Compute and checkpoint the `key` and `fingerprint` of each row."""
    fingerprint = map_values(config.fingerprint, "long", to_utf8_bytes("text")).alias(
        "fingerprint"
    )
    return checkpoint(docs.select(row_key("doc_id", "text").alias("key"), fingerprint))


def _with_component_roots(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    roots = connected_components(link_fingerprints(fingerprints, config)).toDF(
        "fingerprint", "root"
    )
    joined = salted_left_join(fingerprints, roots, ["fingerprint"], spread_by="key")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _min_key_per_component(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("key").alias("first"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns `doc_id`, `fingerprint` (hex) and `component_id` (the smallest id in the connected
    component) for every input row, including duplicates.

    The full `text` is hashed. Null, empty and blank texts have fingerprint zero and are matched
    normally. `component_id` is null only if all ids in the group are null. Other columns are
    ignored, and empty input produces empty output.
    """
    components = checkpoint(
        _with_component_roots(_compute_fingerprints(docs, config), config)
    )
    return salted_left_join(
        components, _min_key_per_component(components), ["root"], spread_by="key"
    ).select(
        F.col("key.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest `doc_id`.

    Groups are defined as in `find_near_duplicate_groups`. All columns are preserved, and ties on
    `doc_id` are broken by a hash of the text.
    """
    fingerprints = _compute_fingerprints(docs, config)
    min_keys = _min_key_per_component(_with_component_roots(fingerprints, config))
    canonical_keys = checkpoint(min_keys.select(F.col("first").alias("key")))
    keyed_docs = to_keyed_rows(docs, row_key("doc_id", "text"))
    # dropDuplicates sorts every text twice, so check the narrow table for duplicate keys first.
    if not fingerprints.groupBy("key").count().where(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys.hint("shuffle_hash"), "key").select("row.*")
