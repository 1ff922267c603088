"""Tests that each streaming job's output matches its reference SQL, regardless of batching or restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.operators.changes import is_change_type
from quotelake.plans import bronze, ingest, silver
from quotelake.queries import ingestion_sql, layers_sql, streams_sql
from quotelake.queries.dates import LAST_FEED_DAY
from quotelake.schemas import (
    BAR_CHANGES_SCHEMA,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    QUOTES_SCHEMA,
)
from quotelake.sources import payloads
from quotelake.sources.inputs import (
    INPUT_SCHEMAS,
    ExternalTable,
    Inputs,
    empty,
    stream_files,
)
from quotelake.sources.lake import Lake
from quotelake.streaming import archive, gold, responses, ticks
from quotelake.streaming.runner import process_available_batches
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    connect_duckdb,
    collect_sorted_rows,
)


def synced(layer, name, snapshot_name):
    def job(lake, stream, inputs):
        upstream = ExternalTable(inputs.read(snapshot_name), stream)
        replica = layer.replica(lake, name)
        if replica.sync(upstream) == "full":
            assert replica.sync(upstream) == "incremental"
        return replica.table

    return job


def averages(lake, stream, inputs):
    history = silver.replica(lake, "history")
    upstream = ExternalTable(inputs.read("daily_bars"), stream)
    return gold.sync_averages(
        lake.table("gold", "live_averages"), history, upstream, LAST_FEED_DAY
    )


def alerts(lake, stream, inputs):
    return ticks.raise_alerts(
        lake, stream, silver.conform_history(inputs.read("daily_bars"))
    )


def live_quotes(lake, stream, inputs):
    return responses.upsert_latest_quotes(lake, stream, inputs.read("watchlist"))


def archived(lake, stream, _inputs):
    return archive.archive_changes(lake, "history", stream)


def adapt_stream_only_job(job):
    return lambda lake, stream, _inputs: job(lake, stream)


JOBS = {
    "bronze_quotes": (
        "quote_changes",
        synced(bronze, "quotes", "stored_quotes"),
        layers_sql.SYNCED_BRONZE_QUOTES,
    ),
    "bronze_history": (
        "bar_changes",
        synced(bronze, "history", "daily_bars"),
        layers_sql.SYNCED_BRONZE_HISTORY,
    ),
    "silver_quotes": (
        "quote_changes",
        synced(silver, "quotes", "stored_quotes"),
        layers_sql.SYNCED_SILVER_QUOTES,
    ),
    "averages": ("bar_changes", averages, streams_sql.AVERAGES_AFTER_FEED),
    "archive": ("bar_changes", archived, streams_sql.BAR_CHANGE_ARCHIVE),
    "ticks": (
        "quote_changes",
        adapt_stream_only_job(ticks.collect_ticks),
        streams_sql.TICK_HISTORY,
    ),
    "candles": (
        "quote_changes",
        adapt_stream_only_job(ticks.build_candles),
        streams_sql.QUOTE_CANDLES,
    ),
    "sliding_averages": (
        "quote_changes",
        adapt_stream_only_job(ticks.slide_averages),
        streams_sql.SLIDING_AVERAGES,
    ),
    "alerts": ("quote_changes", alerts, streams_sql.VARIATION_ALERTS),
    "moves": (
        "quote_changes",
        adapt_stream_only_job(ticks.report_moves),
        streams_sql.PRICE_MOVES,
    ),
    "live_quotes": (
        "api_responses",
        live_quotes,
        streams_sql.LATEST_QUOTES_BY_MARKET_TIME,
    ),
    "outages": (
        "api_responses",
        adapt_stream_only_job(responses.track_outages),
        streams_sql.FETCH_OUTAGES,
    ),
}


def simulate_uncommitted_batch(lake: Lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the table write and the batch commit."""
    [commits_dir] = Path(lake.root).rglob("commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_disturbed(inputs: Inputs, name: str, folder: Path):
    """Run a job on out-of-order, duplicated and late input, retrying one batch.

    The input arrives in three overlapping files, the last two with modification times backdated by years.
    """
    source, job, _sql = JOBS[name]
    rows = pq.read_table(f"{inputs.path}/{source}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    lake = Lake(inputs.spark, str(folder / "lake"), symbol_buckets=2)
    landing_dir = folder / "landing"
    landing_dir.mkdir()

    def write_part(part: int) -> Path:
        pq.write_table(
            rows.take(shuffled_indices[part::3] + shuffled_indices[:40]),
            landing_dir / f"{part}.parquet",
        )
        return landing_dir / f"{part}.parquet"

    def run_job():
        return job(
            lake,
            stream_files(
                inputs.spark, str(landing_dir), INPUT_SCHEMAS[source], files_per_batch=1
            ),
            inputs,
        )

    write_part(0)
    run_job()
    simulate_uncommitted_batch(lake)
    for part in (1, 2):
        os.utime(write_part(part), (1e9, 1e9))
    return run_job().read().toArrow()


@pytest.fixture(scope="module")
def final_tables(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small tables."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "final_tables" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        inputs = Inputs(spark, odd_dir)
        return {
            name: pool.submit(
                run_disturbed, inputs, name, tmp_path_factory.mktemp(name)
            )
            for name in names
        }


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_despite_reordering_late_data_duplicates_and_restarts(
    final_tables, odd_dir, name
):
    expected = connect_duckdb(odd_dir).sql(JOBS[name][2]).to_arrow_table()
    assert_tables_equal(
        final_tables[name].result().select(expected.column_names), expected
    )


def test_archive_respects_starting_version_and_partitions_by_commit_date(
    spark, lake, odd_dir
):
    table = archive.archive_changes(
        lake,
        "history",
        Inputs(spark, odd_dir).stream("bar_changes"),
        starting_version=2,
    )
    assert_matches_sql(
        table.read(),
        f"{streams_sql.BAR_CHANGE_ARCHIVE} AND {COMMIT_VERSION} >= 2",
        odd_dir,
    )
    partition_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert partition_dirs == {
        f"commit_date={row.commit_date}" for row in table.read().collect()
    }


def test_retried_batch_creates_no_version_and_quarantines_null_dates_once(
    spark, lake, odd_dir
):
    replica = bronze.replica(lake, "history")
    upstream = Inputs(spark, odd_dir).upstream("history")
    replica.sync(upstream)
    replica.sync(upstream)
    version = replica.table.version()
    simulate_uncommitted_batch(lake)
    replica.sync(upstream)
    assert replica.table.version() == version
    null_dates_sql = "SELECT DISTINCT * FROM bar_changes WHERE trade_date IS NULL"
    assert_matches_sql(replica.quarantine.read(), null_dates_sql, odd_dir)


def test_change_feed_reconciles_old_and_new_replica_snapshots(spark, lake, odd_dir):
    upstream = Inputs(spark, odd_dir).upstream("history")
    before_df = bronze.sync(lake, "history", upstream).read()
    table = bronze.sync(lake, "history", upstream)
    added_df = (
        table.changes()
        .filter(is_change_type(INSERT, POSTIMAGE))
        .select(before_df.columns)
    )
    removed_df = (
        table.changes()
        .filter(is_change_type(DELETE, PREIMAGE))
        .select(before_df.columns)
    )
    assert not added_df.isEmpty() and not removed_df.isEmpty()
    assert_tables_equal(
        before_df.union(added_df).toArrow(), table.read().union(removed_df).toArrow()
    )


def test_replica_of_captured_feed_has_latest_quote_per_symbol(spark, lake, odd_dir):
    inputs = Inputs(spark, odd_dir)
    ingest.capture_quote_changes(
        lake,
        payloads.classify_responses(
            inputs.read("api_responses"), inputs.read("watchlist")
        ),
    )
    feed = lake.feed("quote_changes")
    commits = collect_sorted_rows(
        feed.read().select(COMMIT_TIMESTAMP, "response_id", COMMIT_VERSION).distinct()
    )
    versions = [version for *_sort_keys, version in commits]
    assert versions == sorted(set(versions))

    upstream = ExternalTable(empty(spark, QUOTES_SCHEMA), feed.stream())
    bronze.full_load(lake, "quotes", upstream)
    assert_matches_sql(
        bronze.sync(lake, "quotes", upstream).read(),
        ingestion_sql.LAST_QUOTE_PER_SYMBOL,
        odd_dir,
    )


def test_aggregates_reject_rewritten_ticks_and_rebuild_after_drop(spark, lake, odd_dir):
    stream = Inputs(spark, odd_dir).stream("quote_changes")
    candles_table = ticks.build_candles(lake, stream)
    ticks_table = lake.table("silver", "ticks")
    ticks_table.rewrite(ticks_table.read())
    simulate_uncommitted_batch(lake)
    with pytest.raises(RuntimeError, match="was rewritten"):
        ticks.build_candles(lake, stream)
    candles_table.drop()
    rebuilt_df = ticks.build_candles(lake, stream).read().drop("opened_at", "closed_at")
    assert_matches_sql(rebuilt_df, streams_sql.QUOTE_CANDLES, odd_dir)


def test_changing_candle_interval_is_rejected(spark, lake, odd_dir):
    stream = Inputs(spark, odd_dir).stream("quote_changes")
    ticks.build_candles(lake, stream, minutes=15)
    simulate_uncommitted_batch(lake)
    with pytest.raises(ValueError, match="grouped by 15 minutes"):
        ticks.build_candles(lake, stream, minutes=60)


def test_failed_batch_raises_and_is_retried_but_committed_batch_is_skipped(
    spark, tmp_path, odd_dir
):
    stream = stream_files(spark, f"{odd_dir}/bar_changes.parquet", BAR_CHANGES_SCHEMA)
    batch_counts = []
    with pytest.raises(ZeroDivisionError):
        process_available_batches(
            stream, str(tmp_path), lambda batch_df: batch_df.count() / 0
        )
    for _run in range(2):
        process_available_batches(
            stream,
            str(tmp_path),
            lambda batch_df: batch_counts.append(batch_df.count()),
        )
    assert batch_counts == [Inputs(spark, odd_dir).read("bar_changes").count()]
