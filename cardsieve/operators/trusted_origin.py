"""An impossible-travel rule that never uses a flagged transaction as the next leg's origin.

Each result depends on earlier ones, so a user's history must be processed in order. To keep a hot
user from bottlenecking a single task, the history is split into slices that are evaluated in
parallel, each assuming that its first transaction is trusted. These assumptions are then validated
against the preceding slices, and the few inconsistent slices are re-evaluated from the correct
origin. A run of flagged transactions spanning many slices is resolved in one pass, and no task
reads more than one slice of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import epoch_seconds
from cardsieve.functions.geo import EARTH_RADIUS_KM, distance_km, point, speed_kmh
from cardsieve.operators.sample import Sample
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.operators.timeline import (
    SLICE_COL,
    Timeline,
    window_before_current_row,
    window_through_current_row,
)
from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.session import materialize_as_parquet

SLICE_ROWS = 100_000

_LOCATION_COLUMNS = ("second", "txn_id", "latitude", "longitude")
_INPUT_COLUMNS = ("user_id", "slice", "is_seed", *_LOCATION_COLUMNS)
_EVALUATED_SCHEMA = (
    "user_id BIGINT, slice BIGINT, is_seed BOOLEAN, second BIGINT, txn_id BIGINT, "
    "latitude DOUBLE, longitude DOUBLE, origin_txn_id BIGINT, speed_kmh DOUBLE"
)


def _evaluate_rows(pdf: pd.DataFrame, max_kmh: float) -> pd.DataFrame:
    """Add the origin and speed to sorted rows. The first row of each slice is its own origin."""
    epoch_s = pdf["second"].to_numpy()
    latitude, longitude = np.radians(pdf[["latitude", "longitude"]].to_numpy().T)
    cos_lat = np.cos(latitude)

    def compute_speed_kmh(start: np.ndarray | int, end: np.ndarray) -> np.ndarray:
        sin_half_dlat = np.sin((latitude[end] - latitude[start]) / 2)
        sin_half_dlon = np.sin((longitude[end] - longitude[start]) / 2)
        half_chord = np.sqrt(
            np.minimum(
                sin_half_dlat**2 + cos_lat[start] * cos_lat[end] * sin_half_dlon**2, 1
            )
        )
        leg_km = 2 * EARTH_RADIUS_KM * np.arcsin(half_chord)
        return leg_km * 3600 / np.maximum(epoch_s[end] - epoch_s[start], 1)

    row_indices = np.arange(len(pdf))
    is_slice_start = ~pdf.duplicated(["user_id", "slice"]).to_numpy()
    slice_ends = np.append(row_indices[is_slice_start], len(pdf))[
        np.cumsum(is_slice_start)
    ]
    origin_indices = np.where(is_slice_start, row_indices, row_indices - 1)
    speeds = compute_speed_kmh(origin_indices, row_indices)

    # The previous row is the correct origin unless it is flagged, so only rescan flagged runs.
    next_idx = 0
    for flagged_idx in row_indices[speeds > max_kmh]:
        if flagged_idx < next_idx:
            continue
        trusted_idx = flagged_idx - 1
        next_idx = flagged_idx + 1
        chunk_size = 8
        while next_idx < slice_ends[flagged_idx] and speeds[next_idx - 1] > max_kmh:
            chunk = row_indices[
                next_idx : min(next_idx + chunk_size, slice_ends[flagged_idx])
            ]
            chunk_speeds = compute_speed_kmh(trusted_idx, chunk)
            reachable_offsets = np.flatnonzero(chunk_speeds <= max_kmh)
            num_resolved = (
                reachable_offsets[0] + 1 if reachable_offsets.size else chunk.size
            )
            origin_indices[chunk[:num_resolved]], speeds[chunk[:num_resolved]] = (
                trusted_idx,
                chunk_speeds[:num_resolved],
            )
            next_idx = next_idx + num_resolved
            chunk_size = 2 * chunk_size
    return pdf.assign(
        origin_txn_id=pdf["txn_id"].to_numpy()[origin_indices], speed_kmh=speeds
    )


def _evaluate_batches(
    batches: Iterable[pd.DataFrame], max_kmh: float
) -> Iterator[pd.DataFrame]:
    """Evaluate a task's batches in order, keeping only the last trusted row as state."""
    last_trusted: list[pd.DataFrame] = []
    for batch in batches:
        evaluated = _evaluate_rows(
            pd.concat([*last_trusted, batch], ignore_index=True), max_kmh
        )
        yield evaluated.tail(len(batch))
        last_trusted = [
            evaluated.loc[evaluated["speed_kmh"] <= max_kmh, list(_INPUT_COLUMNS)].tail(
                1
            )
        ]


def _scan(df: DataFrame, max_kmh: float) -> DataFrame:
    """Deduplicate and evaluate each slice independently.

    A seed row provides the slice's initial origin and is excluded from the output.
    """
    slice_window = Window.partitionBy("user_id", "slice").orderBy("second", "txn_id")
    return (
        df.withColumn(
            "_is_copy", F.lag("txn_id").over(slice_window).eqNullSafe(F.col("txn_id"))
        )
        .where(~F.col("_is_copy"))
        .select(*_INPUT_COLUMNS)
        .sortWithinPartitions("user_id", "slice", "second", "txn_id")
        .mapInPandas(partial(_evaluate_batches, max_kmh=max_kmh), _EVALUATED_SCHEMA)
        .where(~F.col("is_seed"))
    )


def _prepend_seed_rows(df: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the rows of the given slices, plus a seed row for each slice that has a ``seed``."""
    seeds = slices.dropna(subset="seed").withColumn("is_seed", F.lit(True))
    slice_txns = df.join(slices, ["user_id", "slice"], "left_semi").select(
        *_INPUT_COLUMNS
    )
    return slice_txns.unionByName(seeds.select("user_id", "slice", "is_seed", "seed.*"))


def _summarize_slices(df: DataFrame, max_kmh: float) -> DataFrame:
    """Evaluate each slice and reduce it to one summary row.

    ``head`` is the first evaluated row; ``foothold`` and ``exit`` are the first and last trusted
    rows.
    """
    trusted_location = F.when(
        F.col("speed_kmh") <= max_kmh, F.struct(*_LOCATION_COLUMNS)
    )
    return (
        _scan(df, max_kmh)
        .groupBy("user_id", "slice")
        .agg(
            F.min(F.struct(*_LOCATION_COLUMNS, "origin_txn_id", "speed_kmh")).alias(
                "head"
            ),
            F.min(trusted_location).alias("foothold"),
            F.max(trusted_location).alias("exit"),
        )
    )


def _speed(start: str, end: str) -> Column:
    gap_s = F.col(f"{end}.second") - F.col(f"{start}.second")
    return speed_kmh(distance_km(point(f"{start}."), point(f"{end}.")), gap_s)


def _find_inconsistent_slices(summaries: DataFrame, max_kmh: float) -> DataFrame:
    """Return the slices that need re-evaluation, each with an updated ``seed``.

    A slice is inconsistent if its first result does not follow from its ``entry``, the last trusted
    row before it. The entry of a user's first inconsistent slice is known to be correct. Later
    slices whose first trusted transaction is unreachable from that entry are treated as part of the
    same flagged run and get the same seed.
    """
    user_window = Window.partitionBy("user_id").orderBy("slice")
    is_inconsistent = (F.col("head.origin_txn_id") != F.col("entry.txn_id")) & (
        F.greatest("head.speed_kmh", _speed("entry", "head")) > max_kmh
    )
    confirmed_origin = F.first(
        F.when(is_inconsistent, F.col("entry")), ignorenulls=True
    )
    is_in_flagged_run = F.col("foothold").isNotNull() & (
        _speed("certain", "foothold") > max_kmh
    )
    seed = F.when(is_in_flagged_run, F.col("certain")).when(
        is_inconsistent, F.col("entry")
    )
    return (
        summaries.withColumn(
            "entry",
            F.last("exit", ignorenulls=True).over(
                window_before_current_row(user_window)
            ),
        )
        .withColumn(
            "certain", confirmed_origin.over(window_through_current_row(user_window))
        )
        .select("user_id", "slice", seed.alias("seed"))
        .dropna(subset="seed")
    )


def _evaluate_in_slices(df: DataFrame, max_kmh: float) -> DataFrame:
    """Recompute inconsistent slice summaries until they converge, then produce per-row results."""
    join_keys = ["user_id", "slice"]
    df = materialize_as_parquet(df.select(*_INPUT_COLUMNS))
    summaries = _summarize_slices(df, max_kmh)
    null_seed = F.lit(None).cast(summaries.schema["exit"].dataType)
    summaries = materialize_as_parquet(summaries.withColumn("seed", null_seed))
    while not (
        inconsistent := prepare_for_skewed_join(
            _find_inconsistent_slices(summaries, max_kmh)
        )
    ).isEmpty():
        recomputed = _summarize_slices(
            _prepend_seed_rows(df, inconsistent), max_kmh
        ).join(inconsistent, join_keys)
        summaries = materialize_as_parquet(
            summaries.join(inconsistent, join_keys, "left_anti").unionByName(recomputed)
        )
    return _scan(_prepend_seed_rows(df, summaries), max_kmh)


def detect_trusted_origin_travel(
    txns: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Detect impossible travel relative to each user's last trusted transaction.

    Returns the flagged transactions with their origin and speed. A user's first transaction is
    trusted, as is every later one that is not flagged.

    Args:
        slice_rows: Users with more transactions than this are evaluated in slices of at least this
            size. It does not affect the result.
    """
    user_timeline = Timeline.of(txns, "user_id", Sample.of(txns, slice_rows))
    slice_index = F.col(SLICE_COL).cast("bigint")
    columns = {
        "slice": slice_index,
        "is_seed": F.lit(False),
        "second": epoch_seconds("ts"),
    }
    sliced = user_timeline.with_slice(txns).withColumns(columns)
    evaluated = _scan(sliced.where(~user_timeline.is_cut()), thresholds.max_kmh)
    if user_timeline.cuts:
        hot_user_txns = sliced.where(user_timeline.is_cut())
        evaluated = evaluated.unionByName(
            _evaluate_in_slices(hot_user_txns, thresholds.max_kmh)
        )
    flagged = evaluated.where(F.col("speed_kmh") > thresholds.max_kmh)
    return flagged.select("txn_id", "user_id", "origin_txn_id", "speed_kmh")
