"""Synthetic document generators and shared assertions."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_tables_equal, create_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "né", "ra", "so", "tü", "ve", "wa", "zi"]

# Names the operators use for intermediate columns, plus names that need special handling such as quoting.
_CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "cell",
    "docs",
    "doc_key",
    "found",
    "offset",
    "start",
    "basket",
    "scan",
    "a.b c",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate one sentence of synthetic words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in result.collect()}


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*_CONFLICTING_COLUMN_NAMES, *extra_columns)
        ],
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert {
        row[name] for row in result.collect() for name in _CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def assert_scalable_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    assert_tables_equal(result.toArrow(), connection.sql(sql).to_arrow_table())
