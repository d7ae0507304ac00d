"""Run a stream over all available input, stop, and report the outcome."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


@dataclass
class RunResult:
    """Outcome of one run: ``ok`` or ``failed`` (with what its callback raised).

    A failed run leaves its micro-batch uncommitted in the checkpoint, so the
    next run on the same checkpoint replays it under the same batch id.
    """

    status: str
    query_id: str
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.status == "ok"


def drain(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
) -> RunResult:
    """Run ``process_batch`` over every micro-batch available now, then stop.

    Progress is kept in ``checkpoint``; a failure is reported in the result,
    not raised, so a caller can repair the input and run again.
    """
    raised: list[Exception] = []

    def observed(batch: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch, batch_id)
        except Exception as e:
            raised.append(e)
            raise

    writer = stream.writeStream.foreachBatch(observed).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
        return RunResult("ok", str(query.id))
    except StreamingQueryException as e:
        cause = raised[-1] if raised else e
        return RunResult("failed", str(query.id), f"{type(cause).__name__}: {cause}")


def current_query_id(batch: DataFrame) -> str:
    """The id of the streaming query running this micro-batch; stable across
    restarts on one checkpoint, new with a new checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
