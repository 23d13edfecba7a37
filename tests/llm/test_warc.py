"""Round-trip tests for the WARC archive, using synthetic pages."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daymark.llm import warc, warc_files
from tests.builders import records
from tests.llm.corpus import with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.test/1", LARGE),
    (1, "http://a.test/1", LARGE),
    (2, "http://a.test/\r\n\r\nWARC-Type: revisit", SMALL),
    (3, None, SMALL),
    (4, "http://a.test/4", None),
    (5, "http://a.test/5", "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\0" * 20_000),
    (6, "http://a.test/6", LARGE),
    (None, "http://a.test/7", LARGE),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def made(spark):
    return warc.build_page_records(make_pages_df(spark, PAGES))


@pytest.fixture(scope="module")
def archive(made, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    warc.store(made, archive_dir)
    return archive_dir


def test_records_round_trip_exactly_and_payloads_are_deduplicated(spark, made, archive):
    assert records(warc.load(spark, archive), "record") == records(
        made.select(warc.serialize_record())
    )
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, archive):
    field_names = [
        "Page-ID",
        "WARC-Type",
        "Refers-To-Page-ID",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Payload-Digest",
    ]
    rows = records(
        warc.load(spark, archive).select(
            *(warc.extract_field(F.col("record"), name) for name in field_names)
        )
    )
    responses = [(str(page_id), "response", None) for page_id in range(2, 7)]
    assert [row[:3] for row in rows] == [
        (None, "response", None),
        *[("1", "revisit", "6")] * 2,
        *responses,
    ]
    assert rows[1][4:] == (
        rows[-1][3],
        f"sha1:{hashlib.sha1(LARGE.encode()).hexdigest()}",
    )


def test_load_handles_skewed_payload_join(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, f"http://a.test/{n}", "gone" if n else "home") for n in range(900)]
    )
    warc.store(warc.build_page_records(pages_df), str(tmp_path))
    assert records(warc.load(spark, str(tmp_path)).groupBy("payload").count()) == [
        (b"gone", 899),
        (b"home", 1),
    ]


@pytest.mark.parametrize(
    "damage", ["concat(payload, X'00')", "IF(uses > 1, NULL, payload)"]
)
def test_load_raises_on_corrupt_or_missing_payload(spark, archive, tmp_path, damage):
    spark.read.parquet(f"{archive}/records").write.parquet(f"{tmp_path}/records")
    # Simulate corrupt or missing payloads.
    corrupt_df = (
        spark.read.parquet(f"{archive}/payloads")
        .withColumn("payload", F.expr(damage))
        .dropna()
    )
    corrupt_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="payload damaged or missing"):
        warc.load(spark, str(tmp_path)).collect()


def test_records_round_trip_through_warc_files(spark, archive, tmp_path):
    loaded_df = warc.load(spark, archive)
    output_dir = f"{tmp_path}/with space"
    assert warc_files.write_files(loaded_df, output_dir, file_bytes=900).count() > 1
    reloaded_df = warc_files.read_files(spark, output_dir)
    assert records(reloaded_df.select("header", warc.serialize_record())) == records(
        loaded_df, "header", "record"
    )
    assert all(
        gzip.open(file).read(8) == b"WARC/1.1" for file in Path(output_dir).glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        warc_files.write_files(loaded_df, output_dir)


def test_read_files_preserves_external_headers_and_raises_on_truncation(
    spark, tmp_path
):
    header = (
        b"WARC/1.0\r\nwarc-type:  warcinfo\r\nX-Odd: \xff\r\ncontent-length: 3\r\n\r\n"
    )
    record = header + b"\xfe\r\n" + warc.RECORD_END
    (tmp_path / "whole.warc").write_bytes(record * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-3])
    warc.store(
        warc_files.read_files(spark, f"{tmp_path}/whole.warc"), f"{tmp_path}/archive"
    )
    assert records(warc.load(spark, f"{tmp_path}/archive"), "record") == [(record,)] * 2
    with pytest.raises(Exception, match="not as long as it says"):
        warc_files.read_files(spark, f"{tmp_path}/cut.warc").collect()
