"""Exact round-trip tests for WARC files and the content-addressed archive. All records and pages are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from karvan.errors import TableNotFoundError
from karvan.llm import content_archive, queries
from karvan.llm.content_archive import ContentArchive
from karvan.llm.warc import (
    archive_pages,
    header_field,
    build_page_inventory,
    read_warc,
    write_warc,
)
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS_SCHEMA = "head binary, payload binary"


def record(
    block: bytes, content_type: bytes = b"application/http;msgtype=response"
) -> bytes:
    return (
        b"WARC/1.0\r\ncontent-type:  %b\r\nX-Odd: \xe9\r\n\tfolded\r\nCONTENT-LENGTH: %d\r\n\r\n%b\r\n\r\n"
        % (
            content_type,
            len(block),
            block,
        )
    )


def round_trip(pages, output_dir, **options):
    write_warc(
        archive_pages(pages, f"{output_dir}/archive", **options).records(),
        f"{output_dir}/warc",
    )
    return build_page_inventory(read_warc(pages.sparkSession, f"{output_dir}/warc"))


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    image = random.Random(0).randbytes(300_000)
    nested = record(b"HTTP/1.1 200 OK\r\n\r\ninner") * 2
    payloads = [
        image,
        image,
        nested,
        b"",
        b"ends in a line break\r\n",
        b"\r\r\n\r\r\n\r\n\r",
    ]
    records = [
        record(b"HTTP/1.1 200 OK\r\nAge: %d\r\n\r\n%b" % pair)
        for pair in enumerate(payloads)
    ]
    records += [
        record(image, b"image/png"),
        record(b"HTTP/1.0 304\nServer: old\n\n"),
        record(b"", b"text/plain"),
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(records))
    (crawl_dir / "stream.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (crawl_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    ContentArchive.from_records(read_warc(spark, str(crawl_dir)), f"{tmp_path}/archive")
    archive = ContentArchive(spark.newSession(), f"{tmp_path}/archive")
    restored = sorted(archive.records().collect())
    assert [row.head + row.payload + b"\r\n\r\n" for row in restored] == records * 3
    assert sorted(row.payload for row in archive.payloads().collect()) == sorted(
        set(payloads)
    )

    write_warc(
        archive.records("file LIKE '%plain.warc'").coalesce(1).sort("position"),
        f"{tmp_path}/out",
        "none",
    )
    assert b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("out/part-*"))
    ) == b"".join(records)


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    valid = record(b"fine", b"text/plain")
    (tmp_path / "a.warc").write_bytes(
        b"junk\nmore\n" + valid + valid.replace(b": 4", b": 2") + valid + valid[:-9]
    )
    result = read_warc(spark, str(tmp_path)).select("position", "payload")
    assert_rows(result, enumerate([None, b"fine", None, b"fine", None]))


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_duplicate_pages_become_revisits_of_first_occurrence(
    frame, tmp_path, min_revisit_bytes
):
    pages = list(
        zip(
            range(20, -4, -3),
            [
                "éé",
                None,
                "éé",
                "",
                "abc",
                "abc",
                "x" * 3_000_000,
                "\r\n\r\nWARC/1.1\r\n",
            ],
        )
    )
    pages_df = frame(
        PAGES_SCHEMA,
        [(page_id, f"http://a.example/{page_id}", html) for page_id, html in pages],
    )
    inventory = round_trip(pages_df, tmp_path, min_revisit_bytes=min_revisit_bytes)
    assert_rows(
        inventory,
        [(*row, True) for row in plain.page_records(pages, min_revisit_bytes)],
    )


def test_page_records_conform_to_warc_spec(frame, tmp_path):
    pages = frame(
        PAGES_SCHEMA,
        [(1, "http://a.example/x y\r\nWARC-Type: forged", "é"), (2, None, "é")],
    )
    archive = archive_pages(
        pages, str(tmp_path), captured_at=datetime(2025, 6, 5, 7, 8, 9, tzinfo=UTC)
    )
    response, revisit = sorted(archive.records().collect())
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert response.head.endswith(
        b"Content-Length: %d\r\n\r\n%b" % (len(http_headers) + 2, http_headers)
    )
    assert revisit.head.endswith(
        b"Content-Length: %d\r\n\r\n%b" % (len(http_headers), http_headers)
    )
    assert (response.payload, revisit.payload) == ("é".encode(), None)

    record_id = re.search(
        r"WARC-Record-ID: (<urn:uuid:[0-9a-f-]{36}>)\r\n", response.head.decode()
    )[1]
    fields = map(
        header_field, ["WARC-Type", "warc-date", "WARC-Target-URI", "WARC-Refers-To"]
    )
    expected = [
        (
            "response",
            "2025-06-05T07:08:09Z",
            "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
            None,
        ),
        ("revisit", "2025-06-05T07:08:09Z", "about:blank", record_id),
    ]
    assert_rows(archive.heads().select(*fields), expected)


def test_detects_corrupt_or_missing_payloads(frame, tmp_path):
    records = frame(
        "head binary, payload binary",
        [(b"a", b"kept"), (b"b", b"altered"), (b"c", b"lost"), (b"d", None)],
    )
    archive = ContentArchive.from_records(records, str(tmp_path))
    for file in tmp_path.glob("payloads/*.parquet"):
        table = pq.read_table(file)
        rows = [
            row | {"payload": row["payload"].replace(b"altered", b"Altered")}
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(
                [row for row in rows if row["payload"] != b"lost"], table.schema
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert_rows(archive.damaged_records().select("head"), [(b"b",), (b"c",)])
    with pytest.raises(Exception, match="lost or altered"):
        archive.records().collect()
    with pytest.raises(TableNotFoundError):
        ContentArchive(records.sparkSession, f"{tmp_path}/heads")


def test_restore_avoids_payload_shuffle_and_handles_skew(shuffling_spark, tmp_path):
    payload_expr = "binary(if(id % 3 = 0, 'not found', string(id))) AS payload"
    records = shuffling_spark.range(30_000).selectExpr(
        "id", "binary('head') AS head", payload_expr
    )
    archive = ContentArchive.from_records(records, str(tmp_path))
    restored = archive.records()
    assert restored.select(records.columns).exceptAll(records).count() == 0
    partition_sizes = [
        row[1]
        for row in restored.groupBy(F.spark_partition_id())
        .agg(F.count("payload"))
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_000
    assert (
        archive.records("id % 3 > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_incremental_crawls_store_only_new_payloads_and_restore_without_payload_shuffle(
    frame, shuffling_spark, tmp_path
):
    first_crawl = [(b"a", b"old"), (b"b", None)]
    second_crawl = [
        (b"c", b"old", 2),
        (b"d", b"new", 2),
        (b"d", b"new", 2),
        (None, b"", 2),
        (b"e", None, 2),
    ]
    initial_archive = ContentArchive.from_records(
        frame(RECORDS_SCHEMA, first_crawl), str(tmp_path)
    )
    initial_archive.add_crawl(
        "second",
        shuffling_spark.createDataFrame(second_crawl, f"{RECORDS_SCHEMA}, crawl int"),
    )
    for name, rows in (
        ("empty", []),
        ("third", [(b"f", b"new")]),
        ("third", [(b"f", b"new")]),
    ):
        initial_archive.add_crawl(name, frame(RECORDS_SCHEMA, rows))

    archive = ContentArchive(shuffling_spark, str(tmp_path))
    restored = archive.records().select("head", "payload", "crawl")
    assert_rows(
        restored,
        [*((*row, None) for row in first_crawl), *second_crawl, (b"f", b"new", None)],
    )
    assert_rows(archive.payloads().select("payload"), [(b"old",), (b"new",), (b"",)])
    assert (
        restored._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows(initial_archive.records().select("head", "payload"), first_crawl)


def test_crawl_with_commit_conflict_is_not_visible_until_retried(
    frame, tmp_path, monkeypatch
):
    def write_with_concurrent_commit(*args):
        monkeypatch.undo()
        content_archive._write(*args)
        archive.add_crawl("fast", frame(RECORDS_SCHEMA, [(b"fast", b"shared")]))

    archive = ContentArchive.from_records(frame(RECORDS_SCHEMA), str(tmp_path))
    slow_crawl = frame(RECORDS_SCHEMA, [(b"slow", b"shared")])
    monkeypatch.setattr(content_archive, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        archive.add_crawl("slow", slow_crawl)
    assert ContentArchive(slow_crawl.sparkSession, str(tmp_path)).records().count() == 1
    restored = archive.add_crawl("slow", slow_crawl).records()
    assert_rows(
        restored.select("head", "payload"), [(b"fast", b"shared"), (b"slow", b"shared")]
    )


def test_handles_edge_case_rows_and_empty_table(frame, tmp_path):
    rows = [
        (None, None, None),
        (3, None, ""),
        (3, None, ""),
        (5, "a", "own"),
        (None, "b", "alone"),
    ]
    pages = frame(PAGES_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("payload", "digest", "head", "own", "row")}
    )
    inventory = round_trip(pages, tmp_path / "odd").drop("payload_digest", "verified")
    responses = [(3, 0), (3, 0), (5, 3), (None, 5)]
    assert_rows(
        inventory,
        [(None, 0, "revisit", 3), *((*row, "response", None) for row in responses)],
    )
    assert round_trip(frame(PAGES_SCHEMA), tmp_path / "empty").count() == 0


def test_archived_pages_query_matches_reference(spark, data_dir):
    pages = ParquetFolder(spark, data_dir)["pages"].select("page_id", "html").collect()
    assert_rows(
        queries.archived_pages(spark, data_dir),
        [(*row, True) for row in plain.page_records(pages)],
    )
