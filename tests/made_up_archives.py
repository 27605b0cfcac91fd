"""Synthetic ZIP exports for tests, many deliberately corrupted, and a reference parser."""

import csv
import io
import re
import zipfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "step_id,timestamp,user_id,action\n"


def make_zip(content, *extra_members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr("export/log.csv", content)
        for name in extra_members:
            archive.writestr(name, "")
    return buffer.getvalue()


MALFORMED_LINES = [
    "1,2,3",
    "1,2,3,viewed,5",
    HEADER.strip(),
    "",
    " ",
    "1, 2,3,viewed",
    "-1,2,3,viewed",
    "1.5,2,3,viewed",
    "1,2,١٢,viewed",
    "1,1500000000000,3,viewed",
    f"1,2,{'9' * 19},viewed",
    '"' + "#" * 50_000,
]
LONG_FILE = HEADER + "".join(f"{i % 9},{i},{i % 5},viéwed\n" for i in range(20_000))
VALID_ARCHIVE = make_zip(HEADER + "1,2,3,viewed\n", compression=zipfile.ZIP_STORED)

EDGE_CASE_ARCHIVES = [
    VALID_ARCHIVE,
    make_zip(
        HEADER
        + "\n".join([*MALFORMED_LINES, f"007,9999999999,{'9' * 18}, passed ", ",,,"])
    ),
    make_zip(
        '\ufeff"user_id","n","submission_status","step_id","timestamp"\r\n"4","","correct","5","6"'
    ),
    make_zip(
        HEADER
        + '1,2,3,"a,""b"""\r\n\r\n"1","",3,""\r\n1,2,3,a\u2028b\n1,2,3,back\\slash\n'
    ),
    make_zip(
        "submission_status,action,step_id,timestamp,user_id\nwrong,viewed,1,2,3\n"
    ),
    make_zip(HEADER + "1,2,3,viewed\n1,2,3,viewed\n", "export/"),
    make_zip(LONG_FILE),
    make_zip(HEADER.strip()),
    make_zip(""),
    make_zip("step_id,timestamp,action\n1,2,viewed\n"),
    make_zip("step_id,timestamp,user_id, action\n1,2,3,viewed\n"),
    make_zip(LONG_FILE.encode() + b"1,2,3,\xff\n"),
    make_zip(HEADER, "notes.txt"),
    VALID_ARCHIVE.replace(b"viewed", b"passed"),
    VALID_ARCHIVE[:-30],
    HEADER.encode(),
    b"",
]


def make_archive_table(contents, first_id=0):
    ids = range(first_id, first_id + len(contents))
    return pa.table(
        {
            "archive_id": list(ids),
            "file_name": [f"export_{archive_id}.zip" for archive_id in ids],
            "split_name": [
                "score" if archive_id % 4 == 3 else "train" for archive_id in ids
            ],
            "zip_bytes": pa.array(contents, pa.binary()),
        }
    )


def _parse_archive(zip_bytes):
    """Return the status, source and parsed records by line number (None if malformed)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        (name,) = [name for name in archive.namelist() if not name.endswith("/")]
        lines = archive.read(name).decode("utf-8-sig").replace("\r\n", "\n").split("\n")
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return "unreadable", None, {}
    header, *records = [next(csv.reader([line])) for line in lines]
    action_column = "action" if "action" in header else "submission_status"
    required_columns = ["user_id", "step_id", "timestamp", action_column]
    if not set(required_columns) <= set(header):
        return "bad_header", None, {}

    def parse_record(fields):
        if len(fields) != len(header):
            return None
        *numeric_fields, action = (
            fields[header.index(column)] for column in required_columns
        )
        if not re.fullmatch(
            "[0-9]{0,18};[0-9]{0,18};[0-9]{0,10}", ";".join(numeric_fields)
        ):
            return None
        return (
            *[int(field) if field else None for field in numeric_fields],
            action or None,
        )

    source = "event" if action_column == "action" else "submission"
    return (
        "usable",
        source,
        {
            line_no: parse_record(fields)
            for line_no, fields in enumerate(records, 2)
            if fields
        },
    )


def reference_load_archives(data_dir):
    """Parse the archives in `data_dir` line by line and return the load report and loaded records."""
    report, loaded_records = [], []
    for archive in pq.read_table(f"{data_dir}/log_archives.parquet").to_pylist():
        status, source, records = _parse_archive(archive["zip_bytes"])
        valid_records = {
            line_no: values for line_no, values in records.items() if values
        }
        counts = (
            len(valid_records),
            len(records) - len(valid_records),
            sum(None in row for row in valid_records.values()),
        )
        archive_id, split = archive["archive_id"], archive["split_name"]
        report.append((archive_id, status, source, *counts))
        loaded_records += [
            (archive_id, line_no, split, source, *values)
            for line_no, values in valid_records.items()
        ]
    return report, loaded_records
