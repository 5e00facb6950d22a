"""Manage the streaming query lifecycle: triggers, stop conditions and shutdown."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gleaner.sources.merge_table import MergeTable

BATCH_INTERVAL = "5 seconds"
TIMED_RUN_SECONDS = 20


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and stop condition for a streaming query.

    Batches start every ``interval``, or back to back if it is None. The query stops after
    ``seconds``, which may be infinite, or when its input is exhausted if ``seconds`` is None.
    With ``until_idle``, batches run back to back until either condition is met.
    """

    interval: str | None = BATCH_INTERVAL
    seconds: float | None = None
    until_idle: bool = False

    @classmethod
    def timed(
        cls, seconds: float = TIMED_RUN_SECONDS, until_idle: bool = False
    ) -> "Schedule":
        """Create a schedule that runs for ``seconds``, then lets the in-flight batch finish."""
        return cls(seconds=seconds, until_idle=until_idle)


UNTIL_EXHAUSTED = Schedule()
# All input is already available, so there is no need to wait between batches.
BACKFILL = Schedule(interval=None)


def run_stream(
    writer: DataStreamWriter, output: str, schedule: Schedule = UNTIL_EXHAUSTED
) -> bool:
    """Run a streaming query on ``schedule``, resuming from the checkpoint under ``output``.

    A job's checkpoint is stored next to its tables because they are only valid together. Returns
    whether the query stopped because its input was exhausted.
    """
    use_available_now = schedule == BACKFILL or schedule.until_idle
    if use_available_now:
        writer = writer.trigger(availableNow=True)
    elif schedule.interval:
        writer = writer.trigger(processingTime=schedule.interval)
    query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        if schedule.seconds is None and not use_available_now:
            query.processAllAvailable()
        elif schedule.seconds in (None, math.inf):
            query.awaitTermination()
        elif not query.awaitTermination(schedule.seconds):
            _await_current_batch(query)
            return False
        return True
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output: str,
    schedule: Schedule,
) -> bool:
    """Like ``run_stream``, but pass each batch's new or updated rows and its ID to ``handler``.

    After a crash Spark replays the last batch with the same ID, so ``handler`` must be
    idempotent. Merging into a ``MergeTable`` by batch ID satisfies this.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return run_stream(writer, output, schedule)


def merge_stateful(table: MergeTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a stateful query's batch, executing it even if already merged so state is committed."""
    if not table.merge(batch, batch_id):
        batch.write.format("noop").mode("append").save()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse across multiple outputs, and unpersist it on exit."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch. Interrupting is safe, but the next run would reprocess it."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while query.status["isTriggerActive"] and get_last_batch_id() == initial_batch_id:
        if query.awaitTermination(0.02):
            return
