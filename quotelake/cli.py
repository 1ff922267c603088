"""Keep a lake of market quotes up to date, repair it and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quotelake import schemas
from quotelake.functions.times import UTC
from quotelake.plans import bronze, gold, ingest, maintenance, silver
from quotelake.plans.refresh import propagate, refresh
from quotelake.plans.user_tables import UserTable
from quotelake.queries import catalog
from quotelake.session import build_session
from quotelake.sources import payloads
from quotelake.sources.inputs import ExternalTable, Inputs
from quotelake.sources.lake import LAYERS, Lake
from quotelake.streaming import archive, responses, ticks
from quotelake.streaming.gold import sync_averages

STREAMS: dict[str, Callable[[Lake, Inputs], object]] = {
    "quotes_archive": lambda lake, inputs: archive.archive_changes(
        lake, "quotes", inputs.stream("quote_changes")
    ),
    "history_archive": lambda lake, inputs: archive.archive_changes(
        lake, "history", inputs.stream("bar_changes")
    ),
    "live_quotes": lambda lake, inputs: responses.upsert_latest_quotes(
        lake, inputs.stream("api_responses"), inputs.read("watchlist")
    ),
    "live_averages": lambda lake, inputs: sync_averages(
        lake.table("gold", "live_averages"),
        silver.replica(lake, "history"),
        inputs.upstream("history"),
        gold.utc_today(),
    ),
    "fetch_outages": lambda lake, inputs: responses.track_outages(
        lake, inputs.stream("api_responses")
    ),
    "ticks": lambda lake, inputs: ticks.collect_ticks(
        lake, inputs.stream("quote_changes")
    ),
    "candles": lambda lake, inputs: ticks.build_candles(
        lake, inputs.stream("quote_changes")
    ),
    "sliding_averages": lambda lake, inputs: ticks.slide_averages(
        lake, inputs.stream("quote_changes")
    ),
    "price_moves": lambda lake, inputs: ticks.report_moves(
        lake, inputs.stream("quote_changes")
    ),
    "variation_alerts": lambda lake, inputs: ticks.raise_alerts(
        lake, inputs.stream("quote_changes"), lake.table("silver", "history").read()
    ),
}

_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--symbol-buckets": {
        "type": int,
        "help": "buckets of new tables (default: one for every 128 shuffle partitions)",
    },
    "--table": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("LAYER NAME FILE", "KEY"),
        "help": "a silver or gold table of your own to keep current, with its key columns if it renames them",
    },
    "--responses": {
        "required": True,
        "help": "Parquet file or folder of API responses",
    },
    "--watchlist": {
        "required": True,
        "help": "Parquet file or folder of the watched symbols",
    },
    "--inputs": {"required": True, "help": "folder of input tables"},
    "--upstream": {
        "help": "follow the table and feed in this folder of inputs instead of the layer below"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day that the averages count back from (default: today)",
    },
    "--zone": {
        "default": UTC,
        "help": "time zone of dates and times of day (default: UTC)",
    },
    "--full": {"action": "store_true", "help": "load in full even if the table exists"},
    "--query": {"type": Path, "help": "SQL file that defines a table of your own"},
    "--source": {
        "choices": sorted(bronze.TABLES),
        "help": "the bronze table that the SQL file reads",
    },
    "--keys": {
        "nargs": "+",
        "help": "the SQL file's names for the key columns, if it renames them",
    },
    "--layer": {
        "choices": LAYERS,
        "default": "source",
        "help": "layer of the table (default: source)",
    },
    "--where": {"required": True, "help": "SQL condition on a row"},
    "--set": {
        "required": True,
        "nargs": 2,
        "action": "append",
        "metavar": ("COLUMN", "SQL"),
        "help": "an assignment",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Any failure is raised, so a scheduler sees a non-zero exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _silver and bool(args.query) != bool(args.source):
        parser.error("silver: --query and --source go together")
    if args.run in (_refresh, _propagate) and any(
        len(table) < 3 for table in args.table
    ):
        parser.error("--table takes a layer, a name and a SQL file")
    if args.run is _list:
        _list()
        return
    logging.basicConfig()
    logging.getLogger("quotelake").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for argument in (
            (*arguments, "--symbol-buckets") if "--lake" in arguments else arguments
        ):
            command.add_argument(argument, **_OPTIONS.get(argument, {}))
        return command

    add(
        _refresh, "--lake", "--responses", "--watchlist", "--as-of", "--zone", "--table"
    )
    add(_propagate, "--lake", "--as-of", "--zone", "--table")
    add(_ingest, "--lake", "--responses", "--watchlist", "--zone")
    add(_bronze, "table", "--lake", "--upstream", "--full")
    add(
        _silver,
        "table",
        "--lake",
        "--upstream",
        "--full",
        "--zone",
        "--query",
        "--source",
        "--keys",
    )
    add(_gold, "table", "--lake", "--as-of", "--query")
    add(_stream, "--lake", "--inputs").add_argument("table", choices=STREAMS)
    add(_restate, "--lake", "--responses", "--watchlist", "--zone")
    add(_update, "table", "--lake", "--layer", "--where", "--set")
    add(_deduplicate, "--lake", "--layer")
    add(_purge, "table", "--lake", "--layer", "--watchlist")
    add(_drop, "table", "--lake", "--layer")
    add(_sql, "statement", "--lake", "--as-of", "--output")
    add(_run, "--inputs", "--output").add_argument(
        "query", choices=catalog(), metavar="query"
    )
    add(_list)
    return parser


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry a delivery of API responses through all layers."""
    delivery = _read_responses(spark, args), _read_watchlist(spark, args)
    refresh(
        _open_lake(spark, args),
        *delivery,
        args.as_of,
        args.zone,
        user_tables=_load_user_tables(args),
    )


def _propagate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry what has changed in the source tables, such as repairs, through to gold."""
    propagate(_open_lake(spark, args), args.as_of, args.zone, _load_user_tables(args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery of API responses into the source tables."""
    ingest.ingest(
        _open_lake(spark, args),
        _read_responses(spark, args),
        _read_watchlist(spark, args),
        zone=args.zone,
    )


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync bronze quotes or history, or load any source table in full."""
    job = bronze.full_load if args.full else bronze.sync
    job(
        _open_lake(spark, args),
        args.table,
        _get_upstream_table(spark, args, args.table),
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or sync a silver table."""
    lake = _open_lake(spark, args)
    source = args.source or args.table
    if args.query:
        replica = silver.build_query_replica(
            lake, args.table, args.query.read_text(encoding="utf-8"), source, args.keys
        )
    else:
        replica = silver.replica(lake, args.table, args.zone)
    job = replica.load if args.full else replica.sync
    job(_get_upstream_table(spark, args, source) or lake.table("bronze", source))


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a gold table."""
    lake = _open_lake(spark, args)
    if args.query:
        gold.publish_query(
            lake, args.table, args.query.read_text(encoding="utf-8"), args.as_of
        )
    else:
        gold.publish(lake, args.table, args.as_of)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streamed table up to date with the input files that have landed since its last run."""
    STREAMS[args.table](_open_lake(spark, args), Inputs(spark, args.inputs))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the source history with the last fetched version of each bar."""
    triaged = payloads.classify_responses(
        _read_responses(spark, args), _read_watchlist(spark, args)
    )
    ingest.restate_history(_open_lake(spark, args), triaged, args.zone)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set columns of a table where a condition holds."""
    assignments = {column: expr(value) for column, value in args.set}
    maintenance.correct_rows(
        _open_lake(spark, args).table(args.layer, args.table),
        expr(args.where),
        assignments,
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep only the newest quote of each symbol in the source or bronze layer."""
    maintenance.deduplicate_quotes(_open_lake(spark, args).table(args.layer, "quotes"))


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete a table's rows for symbols that are off the watch list."""
    maintenance.purge_unwatched(
        _open_lake(spark, args).table(args.layer, args.table),
        _read_watchlist(spark, args),
    )


def _drop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mark a table as gone, so that its next run starts afresh."""
    _open_lake(spark, args).table(args.layer, args.table).drop()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the lake, naming its tables <layer>_<table>."""
    _write_or_show(
        gold.query_lake(_open_lake(spark, args), args.statement, args.as_of), args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(catalog()[args.query](spark, args.inputs), args)


def _list() -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(query)}" for name, query in catalog().items()
        )
    )


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.symbol_buckets)


def _load_user_tables(args: argparse.Namespace) -> list[UserTable]:
    return [
        UserTable.from_file(layer, name, Path(file), keys)
        for layer, name, file, *keys in args.table
    ]


def _read_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(args.responses)


def _read_watchlist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.WATCHLIST_SCHEMA).parquet(args.watchlist)


def _get_upstream_table(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> ExternalTable | None:
    return Inputs(spark, args.upstream).upstream(table) if args.upstream else None


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
