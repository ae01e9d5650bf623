"""Legs between consecutive payments on a stream, and streaming impossible-travel detection.

Payments in closed windows are paired as in batch mode: in the JVM, with skewed users split into
slices. The only state needed is each user's last location. It is stored in a table in the
checkpoint, which each micro-batch joins once and upserts with one row per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds
from cardsieve.functions.columns import holds
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, Timeline
from cardsieve.operators.travel import (
    LEG_COLUMNS,
    exceeds_speed_limit,
    measure_legs,
    origins,
)
from cardsieve.rules import DEFAULT_THRESHOLDS, TRAVEL, Thresholds
from cardsieve.schema import ALERT_COLUMNS, TRANSACTION_COLUMNS
from cardsieve.session import cached
from cardsieve.sources.folders import Folder
from cardsieve.sources.tables import AppendTable, KeyedTable, create_empty_df
from cardsieve.streaming.user_state import read_user_state
from cardsieve.streaming.windows import (
    DUE_COL,
    Flow,
    WindowSpan,
    emit_complete_windows,
    due_range,
)

# Flags a payment in the first window of its span. No later span contains it, so it is evicted.
_LEAVING = "_leaving"
_LOCATION_STATE_SCHEMA = "user_id BIGINT, latitude DOUBLE, longitude DOUBLE, second BIGINT, from_store BOOLEAN"


class LastLocationProcessor:
    """Tracks each user's last known location across micro-batches."""

    def __init__(self, query_checkpoint: Folder) -> None:
        spark = query_checkpoint.spark
        self.known = KeyedTable(
            spark,
            (query_checkpoint / "locations").path,
            _LOCATION_STATE_SCHEMA,
            "user_id",
        )
        self._origins = AppendTable(
            spark, (query_checkpoint / "origins").path, _LOCATION_STATE_SCHEMA
        )

    def start_from(self, saved_locations: DataFrame | None) -> None:
        """Seed the state from ``saved_locations``, unless an earlier batch has initialised it."""
        if self.known.versions():
            return
        if saved_locations is None:
            locations = create_empty_df(self.known.spark, self.known.schema)
        else:
            locations = saved_locations.withColumns(
                {"second": epoch_seconds("ts"), "from_store": F.lit(True)}
            )
        self.known.upsert(locations.to(self.known.schema).dropDuplicates(["user_id"]))

    def before(self, visits: DataFrame, load_id: str) -> DataFrame:
        """Return the previous location of each user in ``visits``.

        ``visits`` is the output of ``aggregate_user_visits``. The result is stored under
        ``load_id``, so a retry reads the same locations.
        """
        first_payment_times = visits.select("user_id", "first_second")
        locations = self.known.read().join(first_payment_times.hint("merge"), "user_id")
        # Only a saved location can be newer than the user's next payment; it is not a valid origin.
        self._origins.append(
            locations.filter(F.col("second") <= F.col("first_second")), load_id
        )
        return _with_timestamp(self._origins.read(load_id))

    def move(self, visits: DataFrame) -> None:
        """Upsert the latest locations from ``visits``, which must have one row per user."""
        updates = visits.filter(F.col("second").isNotNull())
        self.known.upsert(updates.withColumn("from_store", F.lit(False)))


def aggregate_user_visits(
    payments: DataFrame, span: WindowSpan | None = None, settled: Column | bool = True
) -> DataFrame:
    """Aggregate payments to one row per user, or per user and ``span``.

    ``first_second`` is the time of the earliest payment. The location and ``second`` come from the
    latest payment that matches ``settled``, and are null if none does.
    """
    epoch_s = epoch_seconds("ts")
    location = F.struct(epoch_s.alias("second"), "txn_id", "latitude", "longitude")
    latest_location = F.max(F.when(F.lit(settled), location))
    return (
        payments.groupBy("user_id", *([span.grouping()["start"]] if span else []))
        .agg(F.min(epoch_s).alias("first_second"), latest_location.alias("last"))
        .select(
            "user_id", "first_second", "last.latitude", "last.longitude", "last.second"
        )
    )


def windows_with_origins(
    payments: DataFrame, span: WindowSpan, saved_locations: DataFrame | None = None
) -> Flow:
    """Extend ``emit_complete_windows`` with a row for each user's previous location.

    The added rows have a null ``txn_id``.

    Args:
        saved_locations: Each user's initial ``latitude``, ``longitude`` and ``ts``. Read on the
            first start only; after that the last locations come from the checkpoint.
    """
    flag_columns = span.is_in_window_at("ts", 0).alias(_LEAVING), F.lit(False).alias(
        "from_store"
    )
    window_flow = emit_complete_windows(payments, span, *flag_columns)

    def with_origins(
        batch: DataFrame, query_checkpoint: Folder, load_id: str
    ) -> DataFrame | None:
        processor = LastLocationProcessor(query_checkpoint)
        epoch_s = epoch_seconds("ts")
        is_evicted = F.col(_LEAVING)
        processor.start_from(saved_locations)
        batch_stats = batch.agg(
            F.count("*"), F.max(F.when(is_evicted, epoch_s)), *due_range()
        )
        ((row_count, last_evicted_s, *due_bounds),) = batch_stats.collect()
        if not row_count:
            return None
        # Up to last_evicted_s, any row not flagged as evicted is a duplicate of one that is.
        is_duplicate = ~is_evicted & holds(epoch_s <= F.lit(last_evicted_s))
        with cached(
            aggregate_user_visits(batch.filter(~is_duplicate), settled=is_evicted)
        ) as visits:
            previous_locations = processor.before(visits, load_id)
            processor.move(visits)
        combined_df = batch.drop(_LEAVING).unionByName(
            previous_locations, allowMissingColumns=True
        )
        return window_flow.prepare(combined_df, due_bounds)

    return window_flow._replace(recall=with_origins)


def _with_timestamp(locations: DataFrame) -> DataFrame:
    return locations.withColumn("ts", F.timestamp_seconds("second")).drop("second")


def sample_payments(batch: DataFrame) -> Sample:
    """Sample the payments in a ``windows_with_origins`` micro-batch, excluding origin rows."""
    return Sample.of(batch.filter(F.col("txn_id").isNotNull()))


def compute_batch_legs(batch: DataFrame, sample: Sample | None = None) -> DataFrame:
    """Return one row per payment in a ``windows_with_origins`` micro-batch, with its travel leg.

    ``from_store`` indicates whether the leg starts at a saved location.
    """
    timeline = Timeline.of(batch, "user_id", sample or sample_payments(batch))
    origin_columns = {
        **origins(timeline),
        "from_store": holds(F.lag("from_store").over(timeline.in_order)),
    }
    paired_df = timeline.once(
        timeline.spread(batch).withColumns(origin_columns), F.col("txn_id").isNotNull()
    )
    legs = measure_legs(paired_df.filter(IS_OWN_ROW_COL))
    return legs.select(*TRANSACTION_COLUMNS, DUE_COL, *LEG_COLUMNS, "from_store")


def detect_live_impossible_travel(
    payments: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    saved_locations: DataFrame | None = None,
) -> Flow:
    """Return a flow of travel alerts with ``speed_kmh`` and ``from_store`` columns.

    ``from_store`` is true if the origin was a saved location. A saved location that is newer than
    the user's first payment raises no alert.
    """

    def build_alerts(batch: DataFrame) -> DataFrame:
        high_speed_legs = compute_batch_legs(batch).filter(
            exceeds_speed_limit(thresholds)
        )
        return TRAVEL.tag(high_speed_legs).select(
            *ALERT_COLUMNS, "speed_kmh", "from_store"
        )

    return windows_with_origins(
        payments, WindowSpan(thresholds.window_s), saved_locations
    ).then(build_alerts)


def read_checkpointed_locations(
    spark: SparkSession, query_checkpoint: str
) -> DataFrame:
    """Read each user's last location from the checkpoint of a query that runs the travel rule.

    The result covers fully processed windows only, and can be passed to another job as
    ``saved_locations``.
    """
    table = LastLocationProcessor(Folder(spark, query_checkpoint)).known
    # Checkpoints written by earlier releases keep the locations in the state store.
    locations = (
        table.read() if table.versions() else read_user_state(spark, query_checkpoint)
    )
    return _with_timestamp(locations).drop("from_store")
