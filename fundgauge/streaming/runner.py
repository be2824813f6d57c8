"""Run a streaming query over all available data, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundgauge.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
) -> None:
    """Call ``batch_handler`` on each unprocessed micro-batch of the stream called ``name``.

    Checkpoints are stored alongside the tables. On restart Spark replays the unfinished batch with
    the same rows and the same tag, so a commit that uses the tag is applied exactly once. The tag
    includes the query ID, because batch IDs reset with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.output_dir}/stream_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
