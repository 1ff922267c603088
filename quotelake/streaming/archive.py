"""Archive a change feed to a durable table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelake.functions.times import to_local_date
from quotelake.schemas import CHANGE_ID, COMMIT_TIMESTAMP, COMMIT_VERSION
from quotelake.sources.lake import Lake
from quotelake.sources.sinks import append_unseen
from quotelake.sources.tables import Table
from quotelake.streaming.runner import process_available_batches


def archive_changes(
    lake: Lake, table_name: str, changes_df: DataFrame, starting_version: int = 0
) -> Table:
    """Archive deduplicated ``quotes`` or ``history`` changes from ``starting_version``, partitioned by commit date."""
    archive_table = lake.table("bronze", f"{table_name}_archive")
    archive_df = changes_df.filter(col(COMMIT_VERSION) >= starting_version).withColumn(
        "commit_date", to_local_date(COMMIT_TIMESTAMP)
    )
    process_available_batches(
        archive_df,
        archive_table.progress(),
        lambda batch_df: append_unseen(archive_table, batch_df, [CHANGE_ID]),
    )
    return archive_table
