"""Travel legs between a user's consecutive transactions, and the impossible-travel rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds
from cardsieve.functions.columns import built_once, holds
from cardsieve.functions.geo import distance_km, point, speed_kmh
from cardsieve.operators.sample import Sample
from cardsieve.operators.timeline import IS_OWN_ROW_COL, Timeline
from cardsieve.rules import DEFAULT_THRESHOLDS, TRAVEL, Thresholds
from cardsieve.schema import ALERT_COLUMNS

LOCATION_COLUMNS = ("txn_id", "latitude", "longitude", "ts")
ORIGIN_COLUMNS = tuple(f"prev_{name}" for name in LOCATION_COLUMNS)
LEG_COLUMNS = ("distance_km", "gap_s", "speed_kmh")


def origins(user_timeline: Timeline) -> dict[str, Column]:
    """Return ``ORIGIN_COLUMNS`` expressions for the user's previous transaction on any card."""
    return {
        f"prev_{name}": F.lag(name).over(user_timeline.in_order)
        for name in LOCATION_COLUMNS
    }


@built_once
def _distance_and_gap(start: str, end: str) -> tuple[Column, Column]:
    return distance_km(point(start), point(end)), epoch_seconds(
        f"{end}ts"
    ) - epoch_seconds(f"{start}ts")


def measure_legs(rows: DataFrame) -> DataFrame:
    """Add ``distance_km``, ``gap_s`` and ``speed_kmh`` from the origin in the ``prev_`` columns."""
    leg_km, gap_s = _distance_and_gap("prev_", "")
    legs = rows.withColumns({"distance_km": leg_km, "gap_s": gap_s})
    return legs.withColumn("speed_kmh", speed_kmh(F.col("distance_km"), F.col("gap_s")))


def exceeds_speed_limit(thresholds: Thresholds) -> Column:
    """Return whether a leg exceeds the speed threshold; false if its time gap is negative."""
    return holds((F.col("gap_s") >= 0) & (F.col("speed_kmh") > thresholds.max_kmh))


def with_legs(
    txns: DataFrame, sample: Sample | None = None, clock: str = "ts"
) -> DataFrame:
    """Add the user's previous transaction, ordered by ``clock``, and the leg metrics from it.

    The added columns are null for a user's first transaction. ``sample`` must only contain
    transactions from ``txns``, because they are used as leg origins.
    """
    user_timeline = Timeline.of(txns, "user_id", sample, clock)
    with_origins = user_timeline.once(
        user_timeline.spread(txns).withColumns(origins(user_timeline))
    )
    return measure_legs(
        with_origins.filter(IS_OWN_ROW_COL).select(*txns.columns, *ORIGIN_COLUMNS)
    )


def compute_movement_legs(txns: DataFrame) -> DataFrame:
    """Compute the distance, time gap and speed between each user's consecutive transactions."""
    legs = with_legs(txns).filter(F.col("prev_txn_id").isNotNull())
    return legs.select("txn_id", "prev_txn_id", "user_id", *LEG_COLUMNS)


def find_high_speed_legs(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    sample: Sample | None = None,
    clock: str = "ts",
) -> DataFrame:
    """Return the rows of ``with_legs`` that exceed the speed threshold."""
    return with_legs(txns, sample, clock).filter(exceeds_speed_limit(thresholds))


def detect_impossible_travel(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return an alert, including ``speed_kmh``, for the later transaction of each high-speed leg.

    Every transaction becomes the origin of the next leg, whether or not it is flagged.
    """
    return TRAVEL.tag(find_high_speed_legs(txns, thresholds)).select(
        *ALERT_COLUMNS, "speed_kmh"
    )


def detect_position_spikes(
    txns: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect isolated location outliers.

    A spike's inbound and outbound legs both exceed the speed threshold, but the direct leg that
    skips it does not. Each spike raises two travel alerts, the second on a legitimate transaction.
    """
    leg = F.struct(*LOCATION_COLUMNS, *ORIGIN_COLUMNS, "distance_km")
    is_inbound = F.col("stop") == F.col("txn_id")
    # A transaction is an endpoint of at most two legs, so grouping by its ID pairs them.
    return (
        find_high_speed_legs(txns, thresholds)
        .withColumn("stop", F.explode(F.array("txn_id", "prev_txn_id")))
        .groupBy("stop", "user_id")
        .agg(
            F.max(F.when(is_inbound, leg)).alias("away"),
            F.max(F.when(~is_inbound, leg)).alias("back"),
        )
        .filter(
            speed_kmh(*_distance_and_gap("away.prev_", "back.")) <= thresholds.max_kmh
        )
        .select(
            "away.txn_id",
            "user_id",
            "away.prev_txn_id",
            F.col("back.txn_id").alias("next_txn_id"),
            "away.distance_km",
        )
    )
