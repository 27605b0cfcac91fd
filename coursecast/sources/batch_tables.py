"""Incremental Parquet tables with one directory per batch, for resumable jobs.

A directory is committed once Spark writes its `_SUCCESS` marker, and the latest committed attempt
at a batch is used. This makes writes crash-safe and idempotent without renames or deletes.

Rows are sorted by *slot*, a bucket ID derived from the learner or the day. A batch filters on the
slots it affects, and Parquet statistics let the reader skip all other files and pages.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursecast.operators.ranking import top_k_per_group
from coursecast.operators.tables import create_local_df
from coursecast.sources.folders import Folder

# Tiered compaction: every 16 batches merge into one directory, then every 16 of those, and so on.
PACK_SIZE = 16
# Bucket IDs are taken modulo this value, which bounds the number of distinct IDs.
NUM_BUCKETS = 1 << 16
MAX_BUCKET_RANGES = 64
ROWS_PER_PAGE = 2_000


def learner_bucket() -> Column:
    """Return the bucketing expression for tables that are looked up by learner."""
    return F.xxhash64("user_id")


def covering_ranges(
    buckets: Sequence[int], most: int = MAX_BUCKET_RANGES
) -> list[tuple[int, int]]:
    """Cover sorted bucket IDs with up to `most` inclusive ranges, split at the largest gaps."""
    gaps = [(buckets[i] - buckets[i - 1], i) for i in range(1, len(buckets))]
    bounds = sorted(i for gap, i in heapq.nlargest(most - 1, gaps) if gap > 1)
    return [
        (buckets[a], buckets[b - 1])
        for a, b in pairwise([0, *bounds, len(buckets)])
        if a < b
    ]


class BatchPart(NamedTuple):
    """A write attempt covering batches `first` to `last`, inclusive."""

    first: int
    last: int
    attempt: int

    @property
    def name(self) -> str:
        return f"{_batch_folder_name(self.first, self.last)}/attempt-{self.attempt}"


def _batch_folder_name(first: int, last: int) -> str:
    return f"batches-{first}-{last}"


def _candidate_batch_spans(end: int) -> list[int]:
    """Return the possible batch counts of a directory ending at batch `end - 1`, largest first."""
    spans = [1]
    while end and end % (spans[0] * PACK_SIZE) == 0:
        spans.insert(0, spans[0] * PACK_SIZE)
    return spans


def _parse_numeric_suffixes(names: Sequence[str], prefix: str) -> list[int]:
    """Return the numeric suffixes of the names starting with `prefix`, in descending order."""
    numbers = [int(name.split("-")[-1]) for name in names if name.startswith(prefix)]
    return sorted(numbers, reverse=True)


class AppendTable:
    """An append-only table. Batches are numbered from 0 and must come from a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, slot: Column | None = None
    ) -> None:
        self.spark = spark
        self.slot = F.pmod(F.lit(0) if slot is None else slot, F.lit(NUM_BUCKETS)).cast(
            "int"
        )
        self.folder = Folder(spark, path)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, batch_no bigint, slot int"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch `before`."""
        return self._combine(self._load(self._current_parts(before))).select(
            self.columns
        )

    def read_near(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read the buckets in `keys_df` prior to batch `before`. May include other buckets."""
        return self._combine(self._load_near(keys_df, before)).select(self.columns)

    def write(self, batch_no: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return its rows read back from storage."""
        self._pack(before=batch_no)
        metadata_cols = F.lit(batch_no).cast("long").alias("batch_no"), self.slot.alias(
            "slot"
        )
        part = self._store(
            batch_no, batch_no, rows.select(*self.columns, *metadata_cols)
        )
        return self._load([part]).select(self.columns)

    def _load_near(self, keys_df: DataFrame, before: int) -> DataFrame:
        parts = self._current_parts(before)
        buckets = (
            keys_df.select(self.slot).distinct().toArrow()[0].to_pylist()
            if parts
            else []
        )
        predicates = [
            f"slot BETWEEN {lo} AND {hi}" for lo, hi in covering_ranges(sorted(buckets))
        ]
        return self._load(parts).where(" OR ".join(predicates) or "false")

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows

    def _attempts(self, first: int, last: int) -> list[BatchPart]:
        """List all write attempts for a batch range, committed or not, latest first."""
        names = self.folder.names(_batch_folder_name(first, last))
        return [
            BatchPart(first, last, attempt)
            for attempt in _parse_numeric_suffixes(names, "attempt-")
        ]

    def _current_parts(self, before: int | None) -> list[BatchPart]:
        """Return the fewest committed parts that cover each batch once, newest first.

        Directory names are derived from the batch number, which avoids listing all earlier batches.
        """
        if before is None:
            before = (
                max(
                    _parse_numeric_suffixes(self.folder.names(), "batches-"), default=-1
                )
                + 1
            )
        committed_parts = []
        while before:
            last = before - 1
            attempts = (
                p
                for span in _candidate_batch_spans(before)
                for p in self._attempts(before - span, last)
            )
            part = next(
                (p for p in attempts if self.folder.has(f"{p.name}/_SUCCESS")), None
            )
            if part:
                committed_parts.append(part)
            before = part.first if part else last
        return committed_parts

    def _load(self, parts: Sequence[BatchPart]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self._stored_schema)
        paths = [f"{self.folder.path}/{part.name}" for part in parts]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _store(self, first: int, last: int, rows: DataFrame) -> BatchPart:
        previous_attempts = self._attempts(first, last)
        part = BatchPart(
            first, last, previous_attempts[0].attempt + 1 if previous_attempts else 0
        )
        (
            rows.sortWithinPartitions("slot")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            .parquet(f"{self.folder.path}/{part.name}")
        )
        return part

    def _pack(self, before: int) -> None:
        span = _candidate_batch_spans(before)[0]
        if span == 1:
            return
        parts = [
            part for part in self._current_parts(before) if part.first >= before - span
        ]
        if len(parts) > 1:
            compacted_df = self._combine(self._load(parts)).repartitionByRange("slot")
            self._store(before - span, before - 1, compacted_df)


class UpsertTable(AppendTable):
    """A merge-on-read table with the latest row per key. Batches write only inserts and updates."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema, slot=F.xxhash64(keys[0]))
        self.keys = list(keys)

    def read_keys(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read the given keys' latest rows prior to batch `before`, deduplicating only those."""
        versions_df = self._load_near(keys_df, before)
        matched_df = versions_df.join(keys_df.select(self.keys), self.keys, "left_semi")
        return self._combine(matched_df).select(self.columns)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return top_k_per_group(rows, self.keys, [F.desc("batch_no")], 1).drop("place")
