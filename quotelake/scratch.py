"""Materialization and caching of intermediate results, resilient to executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset. It then has a temporary folder, and keeps its settings.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='quotelake-')}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate lineage and give Spark size statistics."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed over all rows during the write."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        label,
    )
    return df, observation.get


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    Set ``eager`` if several jobs will read the rows concurrently; otherwise each would compute them separately.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
