"""End-to-end tests for the command-line interface."""

import shlex
from pathlib import Path

import pytest

from quotelake import queries
from quotelake.cli import main
from quotelake.queries import layers_sql, quality_sql, streams_sql
from tests.support import assert_matches_sql, collect_sorted_rows

EXAMPLES_DIR = Path(queries.__file__).parent / "examples"


@pytest.fixture
def run(spark, lake):
    return lambda command: main([*shlex.split(command), "--lake", lake.root], spark)


def test_refresh_update_and_query(run, lake, odd_dir, capsys):
    input_args = f"--responses {odd_dir}/api_responses.parquet --watchlist {odd_dir}/watchlist.parquet"
    run(f"refresh {input_args} --as-of 2024-11-07")
    averages_sql = f"SELECT symbol, avg_90d, avg_30d, avg_7d FROM ({layers_sql.GOLD_FROM_RESPONSES})"
    assert_matches_sql(lake.table("gold", "averages").read(), averages_sql, odd_dir)

    run("""update quotes --where "symbol = 'AAA3'" --set price 4321""")
    for command in (
        "bronze quotes",
        "silver quotes",
        "gold variation --as-of 2024-11-07",
    ):
        run(command)
    run("""sql "SELECT current_price FROM gold_variation WHERE symbol = 'AAA3'" """)
    assert "4321.0" in capsys.readouterr().out

    custom_table_args = f"--table gold liquidity {EXAMPLES_DIR}/liquidity.sql --table silver traded_value {EXAMPLES_DIR}/traded_value.sql"
    run(f"propagate --as-of 2024-11-07 {custom_table_args}")
    assert (
        lake.table("gold", "liquidity")
        .read()
        .filter("symbol = 'AAA3'")
        .first()
        .current_price
        == 4321
    )


def test_builds_custom_tables_from_external_upstream(run, lake, odd_dir, tmp_path):
    run(f"bronze quotes --upstream {odd_dir}")
    run("deduplicate --layer bronze")
    run(f"purge quotes --layer bronze --watchlist {odd_dir}/watchlist.parquet")
    run(
        f"silver priced --source quotes --keys ticker --query {EXAMPLES_DIR / 'priced_quotes.sql'}"
    )
    (tmp_path / "count.sql").write_text("SELECT count(*) AS tickers FROM silver_priced")
    run(f"gold coverage --query {tmp_path / 'count.sql'}")
    priced_count = lake.table("bronze", "quotes").read().filter("price > 0").count()
    assert (
        collect_sorted_rows(lake.table("gold", "coverage").read()) == [(priced_count,)]
        and priced_count > 0
    )
    run("drop coverage --layer gold")
    assert set(lake.tables()) == {("bronze", "quotes"), ("silver", "priced")}


def test_restated_bars_propagate_to_bronze(run, lake, odd_dir):
    input_args = f"--responses {odd_dir}/api_responses.parquet --watchlist {odd_dir}/watchlist.parquet"
    run(f"ingest {input_args}")
    run("bronze history")
    original_rows = collect_sorted_rows(lake.table("bronze", "history").read())
    run(f"restate {input_args}")
    run("bronze history")
    restated_rows = collect_sorted_rows(lake.table("source", "history").read())
    assert (
        collect_sorted_rows(lake.table("bronze", "history").read())
        == restated_rows
        != original_rows
    )


def test_runs_stream_by_name(run, lake, odd_dir):
    run(f"stream fetch_outages --inputs {odd_dir}")
    assert_matches_sql(
        lake.table("gold", "fetch_outages").read(), streams_sql.FETCH_OUTAGES, odd_dir
    )


def test_lists_and_runs_builtin_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "history_gaps" in capsys.readouterr().out
    main(
        [
            "run",
            "history_gaps",
            "--inputs",
            odd_dir,
            "--output",
            str(tmp_path / "gaps"),
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), quality_sql.HISTORY_GAPS, odd_dir
    )
