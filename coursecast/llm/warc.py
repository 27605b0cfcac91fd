"""WARC I/O: a writer that deduplicates payloads and a reader that splits files by byte range.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded
in a payload, so the reader validates the chain of record boundaries:

1. Each task emits every candidate record offset in its byte range, along with the offset at which
   the next record would start.
2. Pointer jumping from offset 0 of each file selects the reachable candidates. Jumps within a
   range are resolved locally in its task, so Spark only needs log2(ranges per file) joins.
3. Each range is read from its first validated record. Payloads are never shuffled.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.files import create_empty_dir, open_for_reading, writing
from coursecast.llm.tables import salted_left_join, row_key
from coursecast.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    read_record,
    serialize_record,
)
from coursecast.llm.workers import map_partitions, to_utf8_bytes
from coursecast.runtime import checkpoint, stash

RANGES_PER_TASK = 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"

_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_CANDIDATE_SCHEMA = "file string, offset long, successor long, exit long"
_RECORD_SCHEMA = "file string, offset long, fields map<string, string>, http_head string, payload binary"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 4,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages_df` (`page_id`, `url`, `html`) to an empty directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id`
    is written as a response and its duplicates as revisits. Smaller payloads are always responses.
    The page ID is stored in the `Page-ID` header. Each partition produces one file, uncompressed
    if `gzip_level` is None. Returns each `file` with its `records` count.

    A null `html` is written as an empty payload, and long payloads are not truncated. A null or
    empty `url` becomes `UNKNOWN_URL`; spaces and control characters in URLs are percent-encoded.
    A null ID is omitted from the record and sorts lowest. Duplicate rows produce duplicate records
    with the same record ID. Other columns are ignored, and empty input produces no files.
    """
    output_uri = create_empty_dir(pages_df.sparkSession, output_dir)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            file_name = f"pages-{partition_id:06d}{suffix}"
            record_count = 0
            with writing(output_uri, file_name) as stream:
                for _, *page in partition_rows:
                    stream.write(
                        serialize_record(
                            *_build_page_record(*page, warc_date), gzip_level
                        )
                    )
                    record_count += 1
            yield f"{output_uri}/{file_name}", record_count

    key_col = row_key("page_id", "url", "html").alias("key")
    keyed_df = pages_df.select(key_col, "url", to_utf8_bytes("html").alias("payload"))
    joined_df = keyed_df.join(
        _find_revisits(keyed_df, min_revisit_bytes), "key", "left"
    )
    output_df = joined_df.select(
        F.spark_partition_id(), "key", "url", "payload", "original"
    )
    return checkpoint(
        map_partitions(output_df, write_partition, "file string, records long")
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key` of each duplicate page, with the key and URL of its `original`.

    The result is materialized so that Spark knows its size when choosing a join strategy.
    """
    digest_col = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests_df = checkpoint(
        pages_df.where(F.length("payload") >= min_bytes).select(
            "key", "url", digest_col
        )
    )
    page_struct = F.struct((~F.col("key.unnamed")).alias("named"), "key", "url")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.max(page_struct).alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    joined_df = salted_left_join(
        digests_df.drop("url"), originals_df, ["digest"], spread_by="key"
    )
    revisits_df = joined_df.where(F.col("original.key") != F.col("key")).select(
        "key", "original"
    )
    return stash(revisits_df.distinct())


def _build_page_record(
    key: dict, url: str | None, payload: bytes, original: dict | None, warc_date: str
) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": key["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not original:
        return fields, http_head + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["key"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return fields | revisit_fields, http_head


def _record_id(key: dict) -> str:
    name = f"page/{key['id']}/{key['content']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or UNKNOWN_URL
    )


def read_warc(
    spark: SparkSession, path: str, *, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the WARC files at `path`, split into ranges of `range_bytes`.

    Files named `*.gz` must contain one gzip member per record; others are read as uncompressed.
    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, all header `fields`
    keyed by lowercase name, `http_head` (null unless the block is an HTTP message) and the raw
    `payload`.

    A corrupt or truncated record fails the read. If `strict` is False, the records preceding it in
    that file are returned instead. Empty files and directories produce no rows.
    """
    listing_df = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    files_df = checkpoint(
        listing_df.select("_metadata.file_path", "length").toDF("file", "size")
    )
    ranges_per_file = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = (
        files_df.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).fillna(1).first()
    )
    num_tasks = max(
        min(total_ranges, spark.sparkContext.defaultParallelism),
        total_ranges // RANGES_PER_TASK,
    )

    def read_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, file_size, offset in rows:
            end = min(file_size, (offset // range_bytes + 1) * range_bytes)
            yield from _read_records_in_range(file_path, file_size, offset, end, strict)

    candidates_df = checkpoint(find_record_candidates(files_df, range_bytes, num_tasks))
    entry_offsets_df = _find_range_entry_offsets(
        files_df, candidates_df, max_ranges
    ).join(files_df, "file")
    ranges_df = entry_offsets_df.select("file", "size", "offset").repartition(num_tasks)
    fields = F.col("fields")
    return map_partitions(ranges_df, read_ranges, _RECORD_SCHEMA).select(
        "file",
        "offset",
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        "fields",
        "http_head",
        "payload",
    )


def find_record_candidates(
    files_df: DataFrame, range_bytes: int, num_tasks: int
) -> DataFrame:
    """Find candidate records in `files_df` (`file`, `size`), including false positives.

    Returns `file`, `offset`, `successor` and `exit`: the first offset in the candidate's successor
    chain that is not a candidate in the same range.
    """

    def scan_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, file_size, start in rows:
            offset_pairs = _scan_candidate_offsets(
                file_path, file_size, start, start + range_bytes
            )
            offsets, successors = (
                np.array(list(offset_pairs), np.int64).reshape(-1, 2).T
            )
            exit_offsets = _compute_exit_offsets(offsets, successors)
            for candidate in zip(
                offsets.tolist(),
                successors.tolist(),
                exit_offsets.tolist(),
                strict=True,
            ):
                yield file_path, *candidate

    range_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges_df = files_df.select("file", "size", F.explode(range_starts)).repartition(
        num_tasks
    )
    return map_partitions(ranges_df, scan_ranges, _CANDIDATE_SCHEMA)


def _scan_candidate_offsets(
    file_path: str, file_size: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    is_gzipped = file_path.endswith(".gz")
    magic = GZIP_MAGIC if is_gzipped else PLAIN_MAGIC
    with open_for_reading(file_path) as stream:
        stream.seek(start)
        for match in re.finditer(
            re.escape(magic), stream.read(end - start + len(magic) - 1)
        ):
            offset = start + match.start()
            if record := read_record(
                stream, offset, file_size, is_gzipped, content=False
            ):
                yield offset, record.successor


def _compute_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Compute the exit offsets for one range by pointer jumping. `offsets` must be ascending."""
    next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def _find_range_entry_offsets(
    files_df: DataFrame, candidates_df: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the `file` and first `offset` in each range reachable from the start of the file."""
    join_keys = ["file", "offset"]
    reachable_df = files_df.select("file", F.lit(0).cast("long").alias("offset"))
    jump_targets_df = reachable_df.union(
        candidates_df.select("file", "exit")
    ).distinct()
    jumps_df = candidates_df.join(jump_targets_df, join_keys, "left_semi").select(
        *join_keys, "exit"
    )
    # After n iterations, a jump spans 2^n ranges and each file's first 2^n entry offsets are known.
    for _ in range((max_ranges - 1).bit_length()):
        jumps_df = checkpoint(jumps_df)
        reachable_df = checkpoint(
            reachable_df.union(
                jumps_df.join(reachable_df, join_keys).select("file", "exit")
            )
        )
        next_jumps_df = jumps_df.toDF("file", "exit", "beyond")
        jumps_df = jumps_df.join(next_jumps_df, ["file", "exit"]).select(
            *join_keys, F.col("beyond").alias("exit")
        )
    return reachable_df


def _read_records_in_range(
    file_path: str, file_size: int, offset: int, end: int, strict: bool
) -> Iterator[tuple]:
    with open_for_reading(file_path) as stream:
        while offset < end:
            record = read_record(stream, offset, file_size, file_path.endswith(".gz"))
            if record is None:
                if strict:
                    raise ValueError(
                        f"no whole WARC record at offset {offset} of {file_path}"
                    )
                return
            http_head, payload = None, record.block
            if (
                record.fields.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                raw_head, _, payload = payload.partition(BLANK_LINE)
                http_head = raw_head.decode("latin-1")
            yield file_path, offset, list(record.fields.items()), http_head, payload
            offset = record.successor


def list_payloads(records_df: DataFrame) -> DataFrame:
    """Return payload metadata for each response and revisit record from `read_warc`.

    Returns `page_id`, `payload_bytes`, `payload_digest` (hex SHA-1), `record_type` and
    `refers_to`, the page ID of the response a revisit references. Size and digest are computed
    from the response payload; they are null for a revisit whose response is not in `records_df`.
    """
    is_revisit = F.col("record_type") == "revisit"
    payload_metadata = F.struct(
        F.col("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    pages_df = checkpoint(
        records_df.where(F.col("record_type").isin("response", "revisit"))
        .withColumn("page_id", F.col("fields")["page-id"].try_cast("long"))
        .select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to",
            "offset",
            payload_metadata.alias("held"),
        )
    )
    responses_df = pages_df.where(~is_revisit)
    revisits_df = pages_df.where(is_revisit).drop("held")
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to"), "held"
    ).distinct()
    resolved_df = salted_left_join(
        revisits_df, originals_df, ["refers_to"], spread_by="offset"
    )
    return responses_df.unionByName(resolved_df).select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("held.page_id")).alias("refers_to"),
    )
