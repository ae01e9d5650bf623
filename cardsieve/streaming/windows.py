"""A reorder buffer that lets batch operators run on a stream.

A rule with a bounded lookback and lookahead needs no state of its own. It only needs complete time
windows, with a margin on either side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.clock import SECONDS_PER_DAY, epoch_seconds
from cardsieve.functions.columns import ColumnOrName
from cardsieve.sources.folders import Folder
from cardsieve.sources.tables import create_empty_df

DUE_COL = "_due"
EVENT_TIME_COL = "_event_time"

# Spark's watermark starts at the Unix epoch. Shift event time so that even year 1 falls after it.
EVENT_TIME_OFFSET_S = 2_000 * 365 * SECONDS_PER_DAY
_ID_BLOCK_BITS = 12


class Flow(NamedTuple):
    """A streaming DataFrame and the transformation applied to each of its micro-batches.

    Attributes:
        prepare: Hook for flows that read a micro-batch more than once. Takes the cached batch, runs
            one action over all of it, and returns the input to ``finish``, or None if it is empty.
        recall: Called instead of ``prepare`` to add state from earlier batches. Also takes a
            directory in the checkpoint and a load ID that is stable across retries.
    """

    stream: DataFrame
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch
    prepare: Callable[..., DataFrame | None] | None = None
    recall: Callable[[DataFrame, Folder, str], DataFrame | None] | None = None

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Flow:
        """Return a copy of this flow that also applies ``transform`` to each micro-batch."""
        return self._replace(finish=lambda batch: transform(self.finish(batch)))

    def result_schema(self) -> StructType:
        """Return the output schema."""
        return self.finish(
            create_empty_df(self.stream.sparkSession, self.stream.schema)
        ).schema


def unless_empty(batch: DataFrame) -> DataFrame | None:
    """Return ``batch``, or None if it is empty. Serves as a minimal ``Flow.prepare`` hook."""
    return batch if batch.count() else None


def with_event_time(
    df: DataFrame, watermark_delay_s: int, time_col: ColumnOrName = "ts"
) -> DataFrame:
    """Add ``EVENT_TIME_COL``, derived from ``time_col``, and set a watermark on it.

    Heartbeats (rows with a null ID) only serve to advance the watermark.
    """
    shifted_ts = F.timestamp_seconds(epoch_seconds(time_col) + EVENT_TIME_OFFSET_S)
    return df.withColumn(EVENT_TIME_COL, shifted_ts).withWatermark(
        EVENT_TIME_COL, f"{watermark_delay_s} seconds"
    )


def window_start_s() -> Column:
    """Return the start of the event-time ``window`` in epoch seconds, with the offset removed."""
    return epoch_seconds("window.start") - EVENT_TIME_OFFSET_S


class WindowSpan(NamedTuple):
    """A tumbling window with margins before and after, each a multiple of the window duration."""

    window_s: int
    before_s: int = 0
    after_s: int = 0

    @classmethod
    def covering(cls, window_s: int, before_s: int = 0, after_s: int = 0) -> WindowSpan:
        """Return the shortest span with at least the given margins."""
        return cls(
            window_s,
            *(
                math.ceil(margin_s / window_s) * window_s
                for margin_s in (before_s, after_s)
            ),
        )

    def grouping(self) -> Column:
        """Return the sliding ``window`` key that assigns a row to every span containing it."""
        window_args = (sum(self), self.window_s, EVENT_TIME_OFFSET_S % self.window_s)
        return F.window(
            EVENT_TIME_COL, *(f"{seconds} seconds" for seconds in window_args)
        )

    def is_in_window_at(self, time_col: str, offset_s: int) -> Column:
        """Check whether ``time_col`` is in the window starting ``offset_s`` into the row's span."""
        start_s = window_start_s() + offset_s
        return (epoch_seconds(time_col) - start_s).between(0, self.window_s - 1)


def emit_complete_windows(
    payments: DataFrame, span: WindowSpan, *extra_columns: Column
) -> Flow:
    """Emit each payment with ``DUE_COL`` set exactly once, together with the rest of its span.

    The micro-batch in which a row is due contains its whole tumbling window and the margins. Only
    rows that are not due can be duplicated. A row is evicted from state with the last window that
    needs it.

    Rows are buffered in blocks of 4,096 consecutive IDs, which bounds the size of a state row
    regardless of volume or skew. Feeds assign IDs in arrival order, so a block fills within a batch
    or two and is not rewritten.

    The flow's ``prepare`` also accepts a precomputed ``due_range``, and then runs no action.

    Args:
        extra_columns: Additional output columns, which may reference the emitting ``window``.
    """
    fields = payments.drop(EVENT_TIME_COL).columns
    buffered_rows = F.collect_set(
        F.when(F.col("txn_id").isNotNull(), F.struct(*fields))
    )
    windowed_df = (
        payments.groupBy(span.grouping(), F.shiftright("txn_id", _ID_BLOCK_BITS))
        .agg(buffered_rows.alias("rows"))
        .select("window", F.inline("rows"))
        .select(
            *fields,
            span.is_in_window_at("ts", span.before_s).alias(DUE_COL),
            *extra_columns,
        )
    )
    return Flow(windowed_df, prepare=_drop_inner_margins)


def due_range() -> tuple[Column, Column]:
    """Return aggregates for the min and max epoch second of the rows with ``DUE_COL`` set."""
    due_epoch_s = F.when(F.col(DUE_COL), epoch_seconds("ts"))
    return F.min(due_epoch_s), F.max(due_epoch_s)


def _drop_inner_margins(
    batch: DataFrame, due: Sequence[int | None] = ()
) -> DataFrame | None:
    """Drop the margin rows inside the due range, or return None if no row is due.

    Windows that close in the same batch are consecutive, so margins between them are redundant.
    """
    first_due_s, last_due_s = due or batch.agg(*due_range()).collect()[0]
    if first_due_s is None:
        return None
    return batch.filter(
        F.col(DUE_COL)
        | F.col("txn_id").isNull()
        | ~epoch_seconds("ts").between(first_due_s, last_due_s)
    )
