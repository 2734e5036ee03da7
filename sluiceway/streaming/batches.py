"""Write a stream to tables with ``foreachBatch``.

Rows can arrive arbitrarily late, so no watermark could safely evict state. The streaming queries
are therefore stateless: each micro-batch is reduced and merged into a table under its batch ID. A
batch replayed after a restart is detected by its ID and skipped, which makes writes idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sluiceway.workspace import own_scratch


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    ``trigger_interval`` is a duration such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. The checkpoint is stored under ``path`` alongside the tables because
    their batch IDs must stay in sync.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
