"""Validate and run the SQL queries behind user-defined tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from quotelake.schemas import APPLIED_COLUMN
from quotelake.sources.inputs import empty

# Logical plan nodes that process each row independently or only alias their input.
_ROW_WISE_PLAN_NODES = {
    "Project",
    "Filter",
    "SubqueryAlias",
    "View",
    "WithCTE",
    "CTERelationDef",
    "CTERelationRef",
}


def run_query(
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single ``SELECT`` that references ``tables`` by name and ``parameters`` as ``:name``.

    Table names are scoped to this query, so jobs that share a session cannot see or replace each other's tables.
    """
    if not tables:
        raise ValueError("there is no table to query")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(
        f"WITH {ctes}\nSELECT * FROM (\n{escaped_query}\n)",
        args=dict(parameters or {}),
        **tables,
    )


@dataclass(frozen=True)
class RowQuery:
    """Replica transform whose SQL query, ``definition``, maps each row of ``table`` to at most one output row.

    The query must return the values of ``source_keys`` unchanged, in columns named ``keys``. The same query runs on
    change batches: feed positions are joined back by key, and rows it filters out are deleted from the replica.
    """

    definition: str
    table: str
    source_keys: Sequence[str]
    keys: Sequence[str]

    def rows(self, upstream_df: DataFrame) -> DataFrame:
        """Validate that the query can be applied incrementally, then run it on the full table."""
        empty_df = empty(upstream_df.sparkSession, upstream_df.schema)
        dry_run_df = run_query(self.definition, {self.table: empty_df})
        if len(self.keys) != len(self.source_keys) or not set(self.keys) <= set(
            dry_run_df.columns
        ):
            raise ValueError(
                f"the query must return {list(self.source_keys)} as {list(self.keys)}"
            )
        if unsupported_op := _find_unsupported_operation(dry_run_df, empty_df):
            raise ValueError(
                f"the query must treat each row on its own and alike in every run, but it has {unsupported_op}"
            )
        return run_query(self.definition, {self.table: upstream_df})

    def feed(self, changes: DataFrame) -> DataFrame:
        """Return the change stream unmodified, since the query would drop the change metadata."""
        return changes

    def latest(self, changes: DataFrame) -> DataFrame:
        """Apply the query to a batch containing the latest change per key."""
        transformed_df = run_query(
            self.definition,
            {
                self.table: changes.filter(~col(APPLIED_COLUMN)["deleted"]).drop(
                    APPLIED_COLUMN
                )
            },
        )
        positions = changes.select(*self.source_keys, APPLIED_COLUMN).toDF(
            *self.keys, APPLIED_COLUMN
        )
        joined_df = positions.join(
            transformed_df.withColumn("_kept", lit(True)), list(self.keys), "full_outer"
        )
        applied_col = when(
            col(APPLIED_COLUMN).isNull(),
            raise_error("the query returned a key that it was not given"),
        )
        applied_col = applied_col.otherwise(
            col(APPLIED_COLUMN).withField("deleted", col("_kept").isNull())
        )
        return joined_df.select(
            *transformed_df.columns, applied_col.alias(APPLIED_COLUMN)
        )


def _find_unsupported_operation(
    result_df: DataFrame, source_df: DataFrame
) -> str | None:
    """Describe the first operation that is not a deterministic projection or filter of ``source_df``, if any."""
    plan, source_plan = (
        df._jdf.queryExecution().analyzed() for df in (result_df, source_df)
    )
    patterns = (
        result_df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    )
    stack = [plan]
    while stack:
        node = stack.pop()
        if not node.sameResult(source_plan):
            if node.nodeName() not in _ROW_WISE_PLAN_NODES:
                return f"a step {node.nodeName()}"
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    if plan.containsPattern(patterns.PLAN_EXPRESSION()):
        return "a subquery"
    if plan.containsPattern(patterns.CURRENT_LIKE()) or not plan.deterministic():
        return "a random or time-dependent value"
    return None
