"""Integration tests for the bronze, silver and gold jobs running against a single lake."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, when

from quotelake.plans import bronze, gold, maintenance, silver
from quotelake.plans.refresh import refresh
from quotelake.plans.user_sql import run_query
from quotelake.plans.user_tables import UserTable, sort_by_dependencies
from quotelake.queries.dates import LAST_FETCH_DAY
from quotelake.queries.ingestion import split_response_batches
from quotelake.queries.ingestion_sql import FETCHED_BARS, CLASSIFIED_RESPONSES
from quotelake.queries.layers_sql import GOLD_FROM_RESPONSES
from quotelake.schemas import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    QUOTES_SCHEMA,
    WATCHLIST_SCHEMA,
)
from quotelake.sources.inputs import Inputs
from quotelake.sources.tables import Table
from tests.support import (
    HISTORY_SCHEMA,
    assert_matches_sql,
    at,
    create_df,
    collect_sorted_rows,
)

MORNING = at("2024-10-01 01:00")
EVENING = at("2024-10-01 19:00")
STORED_QUOTES = [
    ("A", 1.0, MORNING),
    ("A", 2.0, EVENING),
    ("B", None, MORNING),
    ("C", 3.0, MORNING),
    ("C", 3.0, MORNING),
]


def quotes(spark, rows):
    return create_df(
        spark,
        QUOTES_SCHEMA,
        [
            (symbol, None, "BRL", price, None, quoted_at)
            for symbol, price, quoted_at in rows
        ],
    )


@pytest.fixture
def source(spark, lake):
    table = lake.table("source", "quotes")
    table.replace(quotes(spark, STORED_QUOTES))
    return table


def sync_and_collect_silver_prices(lake):
    bronze.sync(lake, "quotes")
    return collect_sorted_rows(
        silver.sync(lake, "quotes").read().select("symbol", "price")
    )


def test_refresh_quarantines_rejected_rows_and_is_idempotent(spark, lake, odd_dir):
    inputs = Inputs(spark, odd_dir)

    def refresh_and_snapshot():
        refresh(
            lake, inputs.read("api_responses"), inputs.read("watchlist"), LAST_FETCH_DAY
        )
        return {
            table_id: (collect_sorted_rows(table.read()), table.changes().count())
            for table_id, table in lake.tables().items()
        }

    first_snapshot = refresh_and_snapshot()
    assert len(first_snapshot) == 10
    assert refresh_and_snapshot() == first_snapshot
    rejected_sql = f"""SELECT DISTINCT r.*, outcome AS reason
        FROM api_responses r JOIN {CLASSIFIED_RESPONSES} USING (response_id) WHERE outcome <> 'accepted'"""
    assert_matches_sql(
        lake.table("quarantine", "responses").read(), rejected_sql, odd_dir
    )
    undated_df = (
        lake.table("quarantine", "undated_bars").read().select("response_id", "bar_no")
    )
    assert_matches_sql(
        undated_df,
        f"SELECT response_id, bar_no FROM {FETCHED_BARS} WHERE trade_date IS NULL",
        odd_dir,
    )


def test_refresh_recovers_from_cache_and_shuffle_loss_before_every_write(
    spark, lake, odd_dir, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    original_write_files = Table._write_files
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_write_files(*args)

    # Run steps sequentially so the simulated data loss occurs at the same points in every run.
    monkeypatch.setattr(
        "quotelake.session.ThreadPoolExecutor",
        lambda _max_workers: ThreadPoolExecutor(1),
    )
    monkeypatch.setattr(Table, "_write_files", write_after_executor_loss)
    for batch_df in split_response_batches(inputs.read("api_responses")):
        refresh(lake, batch_df, inputs.read("watchlist"), LAST_FETCH_DAY)
    variation_sql = (
        f"SELECT * EXCLUDE (avg_90d, avg_30d, avg_7d) FROM ({GOLD_FROM_RESPONSES})"
    )
    assert_matches_sql(lake.table("gold", "variation").read(), variation_sql, odd_dir)


def test_failed_step_skips_downstream_layers(spark, lake, odd_dir, monkeypatch):
    inputs = Inputs(spark, odd_dir)
    original_sync = bronze.sync

    def fail_for_history(lake, name):
        if name == "history":
            raise OSError("lost the file system")
        original_sync(lake, name)

    monkeypatch.setattr(bronze, "sync", fail_for_history)
    with pytest.raises(OSError):
        refresh(lake, inputs.read("api_responses"), inputs.read("watchlist"))
    assert {
        table_id
        for table_id in lake.tables()
        if table_id[0] in ("bronze", "silver", "gold")
    } == {("bronze", "quotes")}


def test_maintenance_changes_propagate_downstream(spark, lake, source):
    assert sync_and_collect_silver_prices(lake) == [row[:2] for row in STORED_QUOTES]

    maintenance.purge_unwatched(
        source,
        create_df(spark, WATCHLIST_SCHEMA, [("A", None, None), ("B", None, None)]),
    )
    assert (
        collect_sorted_rows(source.changes().select("symbol", CHANGE_TYPE))
        == [("C", DELETE)] * 2
    )
    maintenance.correct_rows(source, col("symbol") == "B", {"price": 50})
    assert sync_and_collect_silver_prices(lake) == [("A", 1.0), ("A", 2.0), ("B", 50.0)]

    maintenance.deduplicate_quotes(lake.table("bronze", "quotes"))
    assert sync_and_collect_silver_prices(lake) == [("A", 2.0), ("B", 50.0)]


def test_correct_rows_is_noop_without_match_and_rejects_key_updates(source):
    original_rows = collect_sorted_rows(source.read())
    assert (
        collect_sorted_rows(
            maintenance.correct_rows(source, col("symbol") == "a", {"price": 50}).read()
        )
        == original_rows
    )
    with pytest.raises(ValueError, match="key"):
        maintenance.correct_rows(source, lit(True), {"symbol": "Z"})


def test_replicas_reload_when_upstream_is_replaced(spark, lake, source):
    sync_and_collect_silver_prices(lake)
    source.replace(quotes(spark, [("Z", 9.0, MORNING)]))
    assert sync_and_collect_silver_prices(lake) == [("Z", 9.0)]


def test_silver_reloads_when_timezone_changes(lake, source):
    sync_and_collect_silver_prices(lake)
    quote_times_df = (
        silver.sync(lake, "quotes", zone="America/Sao_Paulo")
        .read()
        .select("quote_time")
        .distinct()
    )
    assert collect_sorted_rows(quote_times_df) == [("16:00:00",), ("22:00:00",)]


def test_incremental_sync_inserts_and_deletes_rows_in_filtered_silver_table(
    lake, source
):
    query = "SELECT symbol AS ticker, price * 2 AS twice FROM bronze_quotes WHERE price > 2; "
    replica = silver.build_query_replica(lake, "dear", query, "quotes", ["ticker"])
    replica.sync(bronze.sync(lake, "quotes"))
    assert collect_sorted_rows(replica.table.read()) == [("C", 6.0), ("C", 6.0)]
    maintenance.correct_rows(
        source, col("symbol") != "A", {"price": when(col("price").isNull(), 5)}
    )
    assert replica.sync(bronze.sync(lake, "quotes")) == "incremental"
    assert collect_sorted_rows(replica.table.read()) == [("B", 10.0)]


def test_silver_query_must_preserve_key(lake, source):
    with pytest.raises(ValueError, match="must return"):
        silver.build_query_replica(
            lake, "keyless", "SELECT price FROM bronze_quotes", "quotes"
        ).sync(source)
    replica = silver.build_query_replica(
        lake, "lowered", "SELECT lower(symbol) AS symbol FROM bronze_quotes", "quotes"
    )
    replica.sync(source)
    maintenance.correct_rows(source, lit(True), {"price": 7})
    with pytest.raises(SparkRuntimeException, match="not given"):
        replica.sync(source)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT symbol, price / avg(price) OVER () AS relative FROM bronze_quotes",
        "SELECT symbol, price FROM bronze_quotes WHERE price = (SELECT max(price) FROM bronze_quotes)",
        "SELECT symbol, price FROM bronze_quotes LIMIT 1",
        "SELECT symbol, price FROM bronze_quotes OFFSET 1",
        "SELECT symbol FROM bronze_quotes WHERE symbol IN (SELECT symbol FROM bronze_quotes WHERE price > 1)",
        "SELECT symbol FROM bronze_quotes TABLESAMPLE (50 PERCENT)",
        "SELECT symbol FROM bronze_quotes WHERE rand() < 0.5",
        "SELECT symbol FROM bronze_quotes WHERE quoted_at < current_date()",
        "SELECT string(id) AS symbol FROM range(3)",
    ],
)
def test_silver_query_must_be_row_wise(lake, source, query):
    with pytest.raises(ValueError, match="each row on its own"):
        silver.build_query_replica(lake, "mixed", query, "quotes").sync(source)
    assert not lake.table("silver", "mixed").exists()


def test_silver_query_can_select_only_key_columns(lake, source):
    replica = silver.build_query_replica(
        lake,
        "unpriced",
        "SELECT symbol FROM bronze_quotes WHERE price IS NULL",
        "quotes",
    )
    replica.sync(source)
    maintenance.correct_rows(source, col("symbol") == "A", {"price": None})
    replica.sync(source)
    assert collect_sorted_rows(replica.table.read()) == [("A",), ("B",)]


def test_user_sql_supports_braces_comments_and_parameters_without_leaking_views(spark):
    query = "SELECT id + :step AS n FROM numbers WHERE string(id) RLIKE '^[0-9]{2}$' -- two digits"
    assert collect_sorted_rows(
        run_query(query, {"numbers": spark.range(11)}, {"step": 5})
    ) == [(15,)]
    assert spark.catalog.listTables() == []


def test_gold_publish_defaults_as_of_to_today_and_replaces_results(spark, lake):
    today = gold.utc_today()
    lake.table("silver", "history").replace(
        create_df(spark, HISTORY_SCHEMA, [("A", today - timedelta(20), 4.0)])
    )
    assert collect_sorted_rows(gold.publish(lake, "averages").read()) == [
        ("A", 4.0, 4.0, None)
    ]
    assert collect_sorted_rows(
        gold.publish(lake, "averages", today + timedelta(20)).read()
    ) == [("A", 4.0, None, None)]


def test_gold_reads_history_once_and_records_only_changed_rows(spark, lake):
    as_of, tables_read = MORNING.date(), []

    def publish_and_collect_changes(closes, prices):
        tables = {
            "history": create_df(
                spark,
                HISTORY_SCHEMA,
                [(symbol, as_of, close) for symbol, close in closes.items()],
            ),
            "quotes": create_df(spark, "symbol string, price double", prices),
        }
        starting_version = lake.table("gold", "variation").version().number + 1
        gold.publish_all(
            lake, as_of, lambda name: tables_read.append(name) or tables[name]
        )
        changes_df = lake.table("gold", "variation").changes(starting_version)
        return collect_sorted_rows(
            changes_df.select("symbol", "pct_vs_7d", CHANGE_TYPE)
        )

    prices = [("A", 2.0), ("B", 2.0), ("B", 2.0), ("C", math.nan), ("D", 2.0)]
    assert [
        change_type
        for *_row, change_type in publish_and_collect_changes(
            dict.fromkeys("ABCD", 1.0), prices
        )
    ] == [INSERT] * 5
    assert tables_read.count("history") == 1
    assert publish_and_collect_changes(dict.fromkeys("ABCD", 1.0), prices) == []
    assert publish_and_collect_changes(
        {"A": 4.0, "B": 1.0, "C": 1.0}, [*prices[:2], prices[3]]
    ) == [
        ("A", -50.0, POSTIMAGE),
        ("A", 100.0, PREIMAGE),
        *[("B", 100.0, change_type) for change_type in (DELETE, DELETE, INSERT)],
        ("D", 100.0, DELETE),
    ]


@pytest.mark.parametrize("name", ["dividends", "quotes"])
def test_full_load_uses_source_schema(spark, lake, name):
    for source_df in (
        quotes(spark, STORED_QUOTES),
        quotes(spark, STORED_QUOTES).selectExpr("array(price) AS `pay.out`", "symbol"),
    ):
        lake.table("source", name).replace(source_df)
        loaded_df = bronze.full_load(lake, name).read()
        assert loaded_df.dtypes == source_df.dtypes and collect_sorted_rows(
            loaded_df
        ) == collect_sorted_rows(source_df)
    lake.table("source", name).drop()
    with pytest.raises(FileNotFoundError):
        bronze.full_load(lake, name)
    assert lake.table("bronze", name).read().count() == len(STORED_QUOTES)


def test_user_tables_are_sorted_in_dependency_order():
    upstream = UserTable(
        "gold", "base", "SELECT 'gold_top' FROM silver_quotes -- feeds gold_top"
    )
    downstream = UserTable("gold", "top", "SELECT * FROM Gold_Base")
    assert sort_by_dependencies([downstream, upstream]) == [upstream, downstream]
    with pytest.raises(ValueError):
        sort_by_dependencies(
            [downstream, UserTable("gold", "base", "SELECT * FROM gold_top")]
        )
    with pytest.raises(ValueError, match="must read"):
        UserTable("silver", "lost", "SELECT * FROM silver_quotes")


@pytest.mark.parametrize("job", [bronze.sync, silver.sync, gold.publish])
def test_rejects_unknown_table(lake, job):
    with pytest.raises(ValueError, match="unknown"):
        job(lake, "dividends")
