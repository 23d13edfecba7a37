"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from daymark import Warehouse
from daymark.queries import streams_sql
from daymark.schemas import KEY, MEASURES, RETURNS
from daymark.sources import charts
from daymark.sources.files import Folder
from daymark.streaming import responses, samples
from daymark.streaming.runner import TriggerConfig
from tests.builders import (
    make_arrow_table,
    asset,
    at,
    chart,
    day,
    list_files_recursively,
    make_df,
    ms,
    queued,
    records,
    response,
    stored,
    make_warehouse,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopping


class LandingSimulator:
    """Simulate files arriving one at a time in a warehouse table's landing directory."""

    def __init__(self, spark, data_dir, base_dir: Path, table: str):
        self.table = table
        self.folder = base_dir / "landing"
        self.files = 0
        self.folder.mkdir()
        self.source = Path(data_dir) / f"{table}.parquet"
        source_warehouse = Warehouse.at(spark, data_dir, **{table: str(self.folder)})
        self.warehouse = source_warehouse.clone(str(base_dir / "live"))

    def land(self, rows):
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        pq.write_table(
            make_arrow_table(self.table, rows) if isinstance(rows, list) else rows, path
        )
        os.utime(path, (self.files, self.files))

    def run(self, stream):
        stream(self.warehouse, TriggerConfig(files_per_batch=1)).awaitTermination()

    def replay(
        self, stream, sort_columns: list[str] | None, failure_point: tuple[str, str]
    ):
        """Stream four files, failing once between a write and its commit; compact, then restart."""
        rows = pq.read_table(self.source)
        shuffled = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
        rows = (
            shuffled.sort_by([(name, "ascending") for name in sort_columns])
            if sort_columns
            else shuffled
        )
        first_batch, *remaining_batches = (
            rows.take(indices) for indices in np.array_split(np.arange(len(rows)), 4)
        )
        self.land(first_batch)
        self.run(stream)
        for batch in remaining_batches:
            self.land(batch)
        with stopping(*failure_point, after=True):
            self.run(stream)
        samples.compact(self.warehouse)
        self.run(stream)
        return self.warehouse


@pytest.fixture
def payloads(spark, awkward_dir, tmp_path):
    return LandingSimulator(spark, awkward_dir, tmp_path, "chart_payloads")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return LandingSimulator(spark, awkward_dir, tmp_path, "price_samples")


def sample(number, event_time, price, received=None):
    timestamps = {
        "timestamp_ms": ms(event_time),
        "received_at": at(received or event_time),
    }
    return {"sample_id": number, "id": "a", "price": price, **timestamps}


def test_daily_ingest(payloads, awkward_dir, spark):
    sort_columns = ["fetched_at", "payload_id"]
    warehouse = payloads.replay(
        responses.daily_ingest, sort_columns, ("append", "daily_markets")
    )
    expected = run_sql(streams_sql.STREAM_DAILY_INGEST, awkward_dir)
    assert_same_rows(warehouse.daily.read_own().drop("row_id"), expected)

    single_batch = Warehouse.at(spark, awkward_dir).branch()
    responses.daily_ingest(single_batch).awaitTermination()
    assert records(warehouse.queue.read(), *KEY) == records(
        single_batch.queue.read(), *KEY
    )


def test_key_is_queued_only_on_second_pass_failure_and_dequeued_on_late_success(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "given", universe=[asset("a"), asset("never mentioned")]
    )
    payloads = LandingSimulator(spark, input_dir, tmp_path, "chart_payloads")
    payload_rows = [
        response("a", "daily", "2026-01-15 00:10", error="made-up timeout"),
        response("a", "daily", "2026-01-15 00:40", error="made-up timeout", pass_no=2),
        response("a", "daily", "2026-01-15 03:00", chart({"2026-01-15": 5})),
    ]
    queue_states = []
    for row in payload_rows:
        payloads.land([row])
        payloads.run(responses.daily_ingest)
        queue_states.append(
            records(payloads.warehouse.queue.read(missing_ok=True), "id")
        )
    assert queue_states == [[], [("a",)], []]
    assert records(payloads.warehouse.daily.read(), "current_price") == [(5,)]


def test_late_fill(payloads, awkward_dir, spark):
    sort_columns = ["fetched_at", "payload_id"]
    warehouse = payloads.replay(
        responses.late_fill, sort_columns, ("append", "daily_markets")
    )

    def get_expected_rows(outcome, *columns):
        query = f"SELECT {', '.join(columns)} FROM ({streams_sql.STREAM_LATE_FILL})"
        return run_sql(f"{query} WHERE outcome = '{outcome}'", awkward_dir)

    filled_df = (
        warehouse.table(responses.DAILY_WITH_LINEAGE)
        .read_own()
        .select(*KEY, "payload_id", *MEASURES)
    )
    assert_same_rows(filled_df, get_expected_rows("filled", *filled_df.columns))
    assert_same_rows(
        warehouse.queue.read().select(*KEY), get_expected_rows("queued", *KEY)
    )

    single_batch = Warehouse.at(spark, awkward_dir).branch()
    responses.late_fill(single_batch).awaitTermination()
    assert_same_rows(
        *(w.daily.read_own().drop("row_id") for w in (warehouse, single_batch))
    )


@pytest.mark.parametrize("first_job", ["daily", "retry"])
def test_late_fill_restates_returns_of_dependent_streamed_row(
    spark, tmp_path, first_job
):
    queue_rows = [queued("a", "2026-01-09"), queued("a", "2026-01-10")]
    existing_rows = [stored("a", "2026-01-03", 55.0), stored("a", "2026-01-16", 1.0)]
    input_dir = write_tables(
        tmp_path / "given",
        universe=[asset("a")],
        daily_markets=existing_rows,
        retry_queue=queue_rows,
    )
    payloads = LandingSimulator(spark, input_dir, tmp_path, "chart_payloads")
    payloads.land(
        [response("a", first_job, "2026-01-10 06:00", chart({"2026-01-10": 110}))]
    )
    payloads.run(responses.ingest_and_fill)
    payloads.land(
        [response("a", "retry", "2026-01-15 06:00", chart({"2026-01-09": 100}))]
    )
    with stopping("append", "daily_markets", after=True):
        payloads.run(responses.ingest_and_fill)
    payloads.run(responses.ingest_and_fill)
    assert records(payloads.warehouse.daily.read(), "current_price", *RETURNS[:2]) == [
        (1, None, None),
        (55, None, None),
        (100, None, None),
        (110, pytest.approx(10), 100),
    ]
    assert payloads.warehouse.queue.read().isEmpty()


def test_file_listings_and_rows_written_per_batch_are_constant(spark, tmp_path):
    queue_rows = [queued(f"a{number}", "2026-01-09") for number in range(50)]
    warehouse = make_warehouse(
        spark, tmp_path, daily_markets=[], retry_queue=queue_rows
    )
    listing_counts = []
    rows_written = []
    body = chart({"2026-01-09": 1})
    for number in range(6):
        files_before = list_files_recursively(tmp_path)
        batch = make_df(
            spark,
            "chart_payloads",
            [response(f"a{number}", "retry", "2026-01-15", body)],
        )
        with mock.patch.object(
            Folder, "_at", autospec=True, side_effect=Folder._at
        ) as folder_spy:
            responses.fill(warehouse, batch)
        new_files = [
            path
            for path in list_files_recursively(tmp_path) - files_before
            if path.suffix == ".parquet"
        ]
        listing_counts.append(folder_spy.call_count)
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
    assert rows_written == [2] * 6 and len(set(listing_counts[1:])) == 1
    assert warehouse.queue.read().count() == 44


def test_responses_for_stored_or_untracked_keys_are_not_parsed(spark, tmp_path):
    tables = {
        "universe": [asset("a"), asset("b")],
        "daily_markets": [stored("b", "2026-01-15", 1.0)],
    }
    payload_rows = [
        response(asset_id, "daily", "2026-01-15", chart({"2026-01-15": 5}))
        for asset_id in "abc"
    ]
    with mock.patch.object(charts, "decode", side_effect=charts.decode) as decode_spy:
        responses.ingest(
            make_warehouse(spark, tmp_path, **tables),
            make_df(spark, "chart_payloads", payload_rows),
        )
    assert records(decode_spy.call_args.args[0], "id") == [("a",)]


def test_single_stream_queues_a_date_and_fills_it_later(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "given", universe=[asset("a"), asset("b")], daily_markets=[]
    )
    payloads = LandingSimulator(spark, input_dir, tmp_path, "chart_payloads")
    failed = response(
        "a", "daily", "2026-01-15 00:40", error="made-up timeout", pass_no=2
    )
    payloads.land(
        [failed, response("b", "daily", "2026-01-15 00:10", chart({"2026-01-15": 4}))]
    )
    payloads.land(
        [response("a", "retry", "2026-03-01 06:00", chart({"2026-01-15": 5}))]
    )
    payloads.run(responses.ingest_and_fill)
    assert records(payloads.warehouse.daily.read(), "id", "current_price") == [
        ("a", 5),
        ("b", 4),
    ]
    assert payloads.warehouse.queue.read().isEmpty()


def test_open_failures(payloads, awkward_dir):
    warehouse = payloads.replay(
        responses.open_failures, None, ("append", "open_failures")
    )
    expected = run_sql(streams_sql.STREAM_QUEUE_STATE, awkward_dir)
    assert_same_rows(warehouse.table(responses.OPEN_FAILURES).read(), expected)


def test_fetch_health(payloads, awkward_dir):
    warehouse = payloads.replay(
        responses.fetch_health, None, ("append", "fetch_health")
    )
    expected = run_sql(streams_sql.STREAM_FETCH_HEALTH, awkward_dir)
    assert_same_rows(warehouse.table(responses.FETCH_HEALTH).read(), expected)


def test_sample_dedup_handles_full_feed_redelivery(feed, awkward_dir):
    warehouse = feed.replay(samples.deduplicate, ["sample_id"], ("append", "samples"))
    feed.land(pq.read_table(feed.source))
    feed.run(samples.deduplicate)
    expected = run_sql(streams_sql.STREAM_SAMPLE_DEDUP, awkward_dir)
    assert_same_rows(warehouse.table(samples.SAMPLES).read(), expected)


def test_midnight_snapshots_handle_out_of_order_files(feed, awkward_dir):
    failure_point = ("append", "midnight_snapshots")
    warehouse = feed.replay(samples.midnight_snapshots, None, failure_point)
    expected = run_sql(streams_sql.STREAM_MIDNIGHT_SNAPSHOT, awkward_dir)
    assert_same_rows(samples.read_snapshots(warehouse), expected)


def test_window_closes_on_ingestion_time_not_future_event_time(feed):
    for row in [
        sample(1, "2026-01-01 03:00", 1.0),
        sample(2, "2030-01-01 00:00", 2.0, received="2026-01-01 04:00"),
        sample(3, "2026-01-01 13:00", 3.0),
        sample(4, "2026-01-01 02:00", 4.0, received="2026-01-01 13:00"),
        sample(5, "2026-01-01 01:00", 5.0, received="2026-01-01 13:00"),
        sample(6, "2026-01-01 00:00", 6.0, received="2026-01-01 13:00:00.000001"),
    ]:
        feed.land([row])
    feed.run(samples.midnight_snapshots)
    assert records(samples.read_snapshots(feed.warehouse), "price") == [
        (2,),
        (3,),
        (5,),
    ]
    closed_snapshots = samples.read_snapshots(
        feed.warehouse, closed_by=at("2026-01-01 13:01")
    )
    assert records(closed_snapshots, "date", "price") == [(day("2026-01-01"), 5)]


def test_live_prices(feed, awkward_dir):
    warehouse = feed.replay(samples.live_prices, None, ("append", "live_prices"))
    expected = run_sql(streams_sql.STREAM_DAILY_RETURNS, awkward_dir)
    assert_same_rows(samples.read_live_prices(warehouse), expected)


def test_sample_closer_to_midnight_updates_only_its_date_and_dependent_returns(feed):
    feed.land([sample(n, f"2026-01-0{n} 05:00", 100.0) for n in (1, 2, 3)])
    feed.land([sample(4, "2026-01-01 00:01", 80.0), sample(5, "2026-01-03 06:00", 1.0)])
    feed.run(samples.live_prices)
    current_returns = records(
        samples.read_live_prices(feed.warehouse), "date", RETURNS[0]
    )
    assert [change for _, change in current_returns] == [None, 25, 0]
    assert feed.warehouse.table(samples.LIVE_PRICES).read().count() == 5


@pytest.mark.parametrize(
    ("stream", "layout"),
    [
        (samples.deduplicate, samples.SAMPLES),
        (samples.midnight_snapshots, samples.SNAPSHOTS),
        (samples.live_prices, samples.LIVE_PRICES),
    ],
)
def test_streams_tolerate_microsecond_and_nanosecond_timestamps(feed, stream, layout):
    timestamps = [ms("2026-01-01") * factor for factor in (1, 10**3, 10**6)]
    for _ in range(2):
        feed.land(
            [
                sample(n, "2026-01-01", 1.0) | {"timestamp_ms": t}
                for n, t in enumerate(timestamps)
            ]
        )
    feed.run(stream)
    assert records(feed.warehouse.table(layout).read(), "timestamp_ms") == [
        (t,) for t in timestamps
    ]
