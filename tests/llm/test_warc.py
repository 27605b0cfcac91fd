import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from coursecast.llm import warc
from coursecast.llm.warc_records import serialize_record
from coursecast.operators.tables import create_local_df
from tests.llm.made_up import make_df_with_conflicting_columns, prose
from tests.support import sort_records, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(record_id, block, gzip_level=None):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    pages = [(n, f"https://example.org/{n}", large_html) for n in range(40)]
    pages += [
        (None, None, large_html),
        (50, "a b\r\nWARC-Type: revisit", small_html),
        (51, "", small_html),
    ]
    pages += [(52, "u", None), (53, "u", ""), (54, "u", prose(1, 200_000))]
    pages += [(55, "u", resource("<inner>", b"\r\n\r\n").decode()), pages[3], pages[39]]
    output_dir = f"{tmp_path}/with space"
    files_df = warc.write_warc(
        make_df_with_conflicting_columns(spark, pages, PAGE_SCHEMA), output_dir
    )
    records_df = warc.read_warc(spark, output_dir, range_bytes=200_000)

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 39
        type_and_ref = ("revisit", 39) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert rows(warc.list_payloads(records_df)) == sort_records(
        make_expected_row(*page) for page in pages
    )
    assert {("a%20b%0D%0AWARC-Type:%20revisit",), (warc.UNKNOWN_URL,)} < set(
        rows(records_df, "url")
    )
    assert sum(row.records for row in files_df.collect()) == len(pages)
    for file in (tmp_path / "with space").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_discards_record_candidates_nested_in_payloads(spark, tmp_path):
    # Build archives whose payloads are also archives. Gzip level 0 stores the inner members verbatim.
    expected = []
    for file_name, gzip_level in (("plain.warc", None), ("members.warc.gz", 0)):
        nested = [
            resource("<fake>", b"x" * 30, gzip_level) * (n % 7) for n in range(20)
        ]
        # With its terminator removed, the last nested record ends at the same offset as the outer one.
        blocks = [
            *nested,
            resource("<fake>", b"y")[:-4],
            b"WARC/1.1\r\nContent-Length: 9\r\n\r\n",
        ]
        serialized = [
            resource(f"<{n}>", block, gzip_level) for n, block in enumerate(blocks)
        ]
        (tmp_path / file_name).write_bytes(b"".join(serialized))
        expected += [(f"<{n}>", block) for n, block in enumerate(blocks)]

    file_sizes = [(file.as_uri(), file.stat().st_size) for file in tmp_path.iterdir()]
    candidates_df = warc.find_record_candidates(
        create_local_df(spark, file_sizes, "file string, size long"), 311, 2
    )
    assert candidates_df.count() > 3 * len(expected)
    for range_bytes in (311, 1 << 20):
        records_df = warc.read_warc(spark, str(tmp_path), range_bytes=range_bytes)
        assert rows(records_df, "record_id", "payload") == sort_records(expected)


def test_truncated_record_raises_in_strict_mode_and_stops_read_otherwise(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    serialized = [
        resource("<0>", b"a"),
        resource("<1>", b"b" * 50)[:-20],
        resource("<2>", b"c"),
    ]
    (tmp_path / "cut.warc").write_bytes(b"".join(serialized))
    assert rows(warc.read_warc(spark, str(tmp_path), strict=False), "record_id") == [
        ("<0>",)
    ]
    with pytest.raises(PySparkException, match="no whole WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_warc(
        make_df_with_conflicting_columns(spark, [], PAGE_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert warc.list_payloads(warc.read_warc(spark, str(tmp_path))).isEmpty()


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        warc.write_warc(
            make_df_with_conflicting_columns(spark, [], PAGE_SCHEMA), str(tmp_path)
        )
