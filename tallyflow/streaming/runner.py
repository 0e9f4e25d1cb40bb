"""Run a streaming query over everything available, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, checkpoint: str, output_mode: str,
                  on_batch: Callable[[DataFrame, int], None], name: str | None = None) -> None:
    """Process every file present now, micro-batch by micro-batch.

    Progress, state and the source's processed-file log live in
    ``checkpoint``; running again with the same checkpoint resumes after the
    last committed micro-batch. ``on_batch(batch_df, batch_id)`` must be
    idempotent for a given ``batch_id``.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_snapshot(result: DataFrame, checkpoint: str, sink="console", name: str | None = None,
                   processing_time: str | None = None):
    """Start a long-running query that restates the whole ``result`` table
    after each micro-batch (complete mode) and return it.

    ``sink`` is a format name (``console``, ``memory``, ...) or a function
    ``(batch_df, batch_id)`` given to ``foreachBatch``.
    """
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format(sink)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
