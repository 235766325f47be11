"""WARC round-trip tests, including nested archives and byte ranges much smaller than a record."""

import gzip
import os
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException

from gapsight.llm import queries
from gapsight.llm.warc_format import serialize_record
from gapsight.llm.warc_reader import read_warc
from gapsight.llm.warc_writer import extract_page_id, write_warc
from tests.llm.support import make_pages_df
from tests.support import sort_rows, collect_sorted


def make_warc_record(record_id, block, compress=False):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress
    )


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, compress
):
    large_body = "é" * 500
    small_body = "x" * 999
    random_body = os.urandom(100_000).hex()
    nested_warc = (make_warc_record("<inner>", b"text") * 3).decode()
    rows = [
        (1, "u", large_body),
        (3, "u", large_body),
        (2, "u", large_body),
        (2, "u", large_body),
        (None, "u", large_body),
    ]
    rows += [
        (4, "u", small_body),
        (5, "u", small_body),
        (6, None, None),
        (-7, "a b\r\nX: é", ""),
    ]
    rows += [(8, "u" * 20_000, nested_warc), (9, "u", random_body)]
    output_dir = str(tmp_path / "an archive")
    written_df = write_warc(make_pages_df(spark, rows), output_dir, compress=compress)
    assert sum(count for _, count in collect_sorted(written_df)) == len(rows)

    id_columns = extract_page_id("record_id"), extract_page_id("refers_to")
    records_df = read_warc(spark, output_dir, 30_000).select(
        *id_columns, "record_type", "url", "payload"
    )
    assert collect_sorted(records_df) == sort_rows(
        [
            *((page_id, 3, "revisit", "u", b"") for page_id in (1, 2, 2, None)),
            *(
                (page_id, None, "response", "u", small_body.encode())
                for page_id in (4, 5)
            ),
            (3, None, "response", "u", large_body.encode()),
            (6, None, "response", None, b""),
            (-7, None, "response", "a%20b%0D%0AX:%20é", b""),
            (8, None, "response", "u" * 20_000, nested_warc.encode()),
            (9, None, "response", "u", random_body.encode()),
        ]
    )


def test_record_conforms_to_warc_spec(spark, tmp_path):
    warc_date = datetime(2024, 3, 1, tzinfo=UTC)
    write_warc(
        make_pages_df(spark, [(1, "http://a.example/", "hi")]),
        str(tmp_path / "out"),
        warc_date,
    )
    (file,) = tmp_path.glob("out/*.warc.gz")
    assert gzip.decompress(file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:gapsight:page:1>",
        "WARC-Date: 2024-03-01T00:00:00Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-Payload-Digest: sha1:c22b5f9178342609428d6f51b2c5af4c0bde6a42",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "hi",
        "",
        "",
    ]


@pytest.mark.parametrize("range_bytes", [97, 10_000])
def test_nested_records_are_not_read_as_top_level_records(spark, tmp_path, range_bytes):
    # The last nested record ends at the same offset as the outer record, so following the
    # nested records leads to a valid top-level record boundary.
    aligned_payload = (make_warc_record("<inner>", b"text") * 3)[:-4]
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("<1>", aligned_payload)
        + make_warc_record("<2>", b"WARC/1.1\r\n")
    )
    gzip_members = make_warc_record("<inner>", b"text", compress=True) * 3
    uncompressed_member = gzip.compress(
        make_warc_record("<3>", gzip_members), compresslevel=0
    )
    (tmp_path / "b.warc.gz").write_bytes(
        uncompressed_member + make_warc_record("<4>", b"", compress=True)
    )
    (tmp_path / "empty.warc").touch()

    actual = collect_sorted(
        read_warc(spark, str(tmp_path), range_bytes), "record_id", "payload"
    )
    assert actual == [
        ("<1>", aligned_payload),
        ("<2>", b"WARC/1.1\r\n"),
        ("<3>", gzip_members),
        ("<4>", b""),
    ]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: b"junk" + data]
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, damage):
    # The archive is corrupted on purpose.
    (tmp_path / "a.warc").write_bytes(
        damage(make_warc_record("<1>", b"one") + make_warc_record("<2>", b"two"))
    )
    with pytest.raises(PythonException, match="no well-formed record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_dir_is_rejected(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert write_warc(make_pages_df(spark, []), output_dir).isEmpty()
    assert read_warc(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), output_dir)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = sort_rows(conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    assert collect_sorted(queries.warc_round_trip(spark, sample_dir)) == expected
