"""Ingest zipped CSV exports. Spark has no ZIP codec, so Python decompresses and Spark parses.

An archive is *usable* if it is a valid ZIP containing exactly one UTF-8 file whose header lists
the columns of an event or a submission log, in any order.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import is_event, is_submission
from coursecast.functions.csv_fields import is_digits, split_fields, unquote
from coursecast.operators.logs import is_complete
from coursecast.schema import (
    EVENT,
    EVENT_SCHEMA,
    LOG_COLUMNS,
    SPLIT,
    SUBMISSION,
    SUBMISSION_SCHEMA,
)

USABLE = "usable"
UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"

# IDs must fit in 64 bits, and a timestamp with more than ten digits would be in milliseconds.
MAX_DIGITS = {"user_id": 18, "step_id": 18, "timestamp": 10}

ORIGIN_SCHEMA = "archive_id bigint, line_no bigint, split_name string"
INGESTED_SCHEMAS = {
    "events": f"{ORIGIN_SCHEMA}, {EVENT_SCHEMA}",
    "submissions": f"{ORIGIN_SCHEMA}, {SUBMISSION_SCHEMA}",
    "quarantine": f"{ORIGIN_SCHEMA}, reason string, line string",
}

LARGE_ARCHIVE_BYTES = 256 * 1024
BLOCK_BYTES = 256 * 1024
BATCH_BYTES = 8 * 1024 * 1024
BLOCK_SCHEMA = "archive_id bigint, split_name string, header string, first_line bigint, text string"
BLOCK_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
# Exceptions that `zipfile` and its codecs raise on corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_files(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read ZIP files from a directory or glob pattern into the `log_archives` schema."""
    return (
        spark.read.format("binaryFile")
        .load(str(path))
        .select(
            F.xxhash64("path").alias("archive_id"),
            F.col("path").alias("file_name"),
            F.lit(split).alias(SPLIT),
            F.col("content").alias("zip_bytes"),
        )
    )


def _iter_text_blocks(zip_bytes: bytes) -> Iterator[tuple[str, int, str]]:
    """Yield one or more line-aligned blocks as (header, first line number, text) tuples."""
    with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
        (member,) = [entry for entry in archive.infolist() if not entry.is_dir()]
        with io.BufferedReader(archive.open(member)) as file:
            header, line_no = file.readline().decode("utf-8-sig"), 2
            while True:
                block = file.read(BLOCK_BYTES) + file.readline()
                yield header, line_no, block.decode()
                line_no += block.count(b"\n")
                if not file.peek():
                    return


def _read_validated_blocks(zip_bytes: bytes) -> Iterable[tuple]:
    """Return an archive's blocks, or one empty block with a null header if it is unreadable.

    Corruption may only be detected by the final checksum, so multi-block files are read twice.
    """
    try:
        blocks = _iter_text_blocks(zip_bytes)
        first_block = next(blocks)
        num_remaining = sum(1 for _ in blocks)
    except CORRUPT_ARCHIVE_ERRORS:
        return [(None, None, "")]
    return _iter_text_blocks(zip_bytes) if num_remaining else [first_block]


def _decompress_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress archives into Arrow batches of text blocks, using bounded memory."""
    rows, buffered_size = [], 0
    for batch in batches:
        for archive_id, split, zip_bytes in zip(
            *batch.to_pydict().values(), strict=True
        ):
            for block in _read_validated_blocks(zip_bytes):
                rows.append((archive_id, split, *block))
                buffered_size += len(block[-1])
                if buffered_size >= BATCH_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_size = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(",")]
    return pa.record_batch(
        list(map(pa.array, zip(*rows, strict=True), BLOCK_TYPES)), names=names
    )


def _split_into_blocks(archives: DataFrame) -> DataFrame:
    """Decompress all archives into line-aligned text blocks.

    Each archive must be decompressed by a single task, but parsing is far more expensive. Blocks
    from large archives are repartitioned to parallelize parsing; small archives are not shuffled.
    """
    archives = archives.select("archive_id", SPLIT, "zip_bytes")
    is_large = F.octet_length("zip_bytes") >= LARGE_ARCHIVE_BYTES
    large_df = archives.where(is_large).mapInArrow(_decompress_archives, BLOCK_SCHEMA)
    small_df = archives.where(~is_large.eqNullSafe(True)).mapInArrow(
        _decompress_archives, BLOCK_SCHEMA
    )
    return small_df.union(large_df.repartition("archive_id", "first_line"))


def _with_header_layout(blocks: DataFrame) -> DataFrame:
    """Parse each block's header and add `status`, `source`, `width` and `at_<column>` positions."""
    header = F.regexp_replace("header", r"\r?\n\z", "")
    header_df = blocks.withColumn("names", F.transform(split_fields(header), unquote))

    def get_position(name: str) -> Column:
        return F.nullif(F.array_position("names", name), F.lit(0)).cast("int")

    positions = {f"at_{column}": get_position(column) for column in MAX_DIGITS}
    positions["at_action"] = F.coalesce(
        get_position("action"), get_position("submission_status")
    )
    is_usable = sum(positions.values()).isNotNull()
    source = F.when(get_position("action").isNotNull(), EVENT).otherwise(SUBMISSION)
    status = (
        F.when(is_usable, USABLE)
        .when(header.isNull(), UNREADABLE)
        .otherwise(BAD_HEADER)
    )
    layout = {
        "status": status,
        "source": F.when(is_usable, source),
        "width": F.size("names"),
    }
    return header_df.withColumns(layout | positions)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse archives into one row per record, with typed values or a rejection `reason`.

    An unusable archive produces one row with its `status` as the reason. Unusable archives and
    blank lines produce rows with a null `line_no`, so every archive appears in the output.
    """
    blocks = _with_header_layout(_split_into_blocks(archives))
    is_usable = F.col("status") == USABLE
    # Splitting on a literal character is several times faster than splitting on a regex.
    block_lines = F.when(
        is_usable, F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n")
    )
    lines = blocks.select("*", F.posexplode_outer(block_lines).alias("offset", "line"))
    # Use generators (explode, inline) so fields are split and unquoted once, not once per check.
    lines = lines.withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
    fields = [
        unquote(F.try_element_at("fields", f"at_{name}")).alias(name)
        for name in LOG_COLUMNS
    ]
    lines = lines.select("*", F.inline(F.array(F.struct(*fields))))

    is_record = F.col("line") != ""
    reason = F.when(~is_usable, F.col("status")).when(~is_record, None)
    reason = reason.when(F.size("fields") != F.col("width"), "field_count")
    for name, max_digits in MAX_DIGITS.items():
        reason = reason.when(~is_digits(F.col(name), max_digits), f"bad_{name}")

    is_valid = F.col("reason").isNull()
    values = {
        name: F.when(is_valid & (F.col(name) != ""), F.col(name))
        for name in LOG_COLUMNS
    }
    return lines.withColumn("reason", reason).select(
        "archive_id",
        F.when(is_record, F.col("first_line") + F.col("offset")).alias("line_no"),
        SPLIT,
        "source",
        *[values[name].try_cast("long").alias(name) for name in MAX_DIGITS],
        values["action"].alias("action"),
        "status",
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def _is_loaded() -> Column:
    return F.col("line_no").isNotNull() & F.col("reason").isNull()


def loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records. Empty fields are null; unknown actions and duplicates are kept."""
    return parsed_df.where(_is_loaded()).select(
        "archive_id", "line_no", SPLIT, "source", *LOG_COLUMNS
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected records (with their raw text) and unusable archives, each with a `reason`."""
    rejected_df = parsed_df.where(F.col("reason").isNotNull())
    return rejected_df.select("archive_id", "line_no", SPLIT, "reason", "line")


def build_ingested_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Build the events, submissions and quarantine tables defined in `INGESTED_SCHEMAS`."""
    records = loaded_records(parsed_df)
    submissions = records.where(is_submission()).withColumnRenamed(
        "action", "submission_status"
    )
    return {
        "events": records.where(is_event()).drop("source"),
        "submissions": submissions.drop("source"),
        "quarantine": get_quarantined_records(parsed_df),
    }


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Return each archive's status and its counts of loaded, rejected and incomplete records."""
    return parsed_df.groupBy("archive_id", "status", "source").agg(
        F.count_if(_is_loaded()).alias("loaded_records"),
        F.count_if(F.col("line_no").isNotNull() & ~_is_loaded()).alias(
            "rejected_records"
        ),
        F.count_if(_is_loaded() & ~is_complete()).alias("incomplete_records"),
    )
