"""Run a streaming query over all available data, then stop."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_location: str,
    batch_handler: Callable[[DataFrame], None],
) -> None:
    """Call ``batch_handler`` on each available micro-batch, block until the query ends, and propagate any failure.

    Progress is saved to ``checkpoint_location`` after each micro-batch. An interrupted batch is replayed, so
    ``batch_handler`` must be idempotent.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            batch_handler(batch_df)
        except Exception as exc:
            errors.append(exc)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark preserves only the text of a Python exception, so re-raise the original for callers to handle.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
