"""Runner for streaming queries that commit each micro-batch to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseload.storage import scratch
from caseload.storage.files import Location
from caseload.storage.warehouse import Snapshot, Warehouse

# Applies a micro-batch to a snapshot, using a scratch directory that lasts until the commit.
BatchHandler = Callable[[Snapshot, DataFrame, Location], None]


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch of `stream_df` in one commit, resuming from the checkpoint `name`.

    The stream stops once caught up, unless `every` sets a trigger interval such as `5 minutes`.
    Spark replays the last batch after a crash, so `apply_batch` must be idempotent.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        snapshot = warehouse.snapshot()
        with scratch.working_folder(warehouse.spark, "batch") as scratch_dir:
            apply_batch(snapshot, batch, scratch_dir)
        snapshot.commit()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.root / "streams" / name).path)
        .foreachBatch(commit_batch)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
