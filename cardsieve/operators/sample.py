"""Bounded random sampling that operators use to detect data skew.

The sample only affects partitioning. Results never depend on which rows are sampled.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.operators.cuts import SliceBoundary

MIN_SLICE_ROWS_CONF = "spark.cardsieve.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 8_000
TASK_ROWS_CONF = "spark.cardsieve.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_SAMPLE_ROWS = 400_000

_SLICES_PER_PARTITION = 8
_SAMPLED_PER_SLICE = 8


def _collect_bounded_sample(
    txns: DataFrame, fraction: float, num_buckets: int
) -> list[Row]:
    """Collect one row per random bucket, bounding the sample size without counting the input."""
    numeric_cols = {
        name: F.unix_micros(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in txns.dtypes
        if dtype in ("int", "bigint", "timestamp")
    }
    sample_aggs = (
        F.max_by(column, "_luck").alias(name) for name, column in numeric_cols.items()
    )
    return (
        txns.sample(fraction, seed=1)
        .withColumn("_luck", F.rand(seed=2**32))
        .groupBy(F.floor(F.col("_luck") * min(num_buckets, MAX_SAMPLE_ROWS)))
        .agg(*sample_aggs, F.count("*").alias("_entrants"))
        .collect()
    )


@dataclass(frozen=True)
class Sample:
    """A sample of transactions used to choose slice boundaries.

    Attributes:
        rows: IDs and timestamps (in microseconds) of the sampled rows.
        per_slice: Number of sampled rows that represent one slice.
        tasks: Number of tasks needed to sort the table, or None if it is small enough to let Spark
            decide. Spark sizes tasks by compressed bytes and caps their number at the shuffle
            partition count.
    """

    rows: list[Row]
    per_slice: int
    tasks: int | None = None

    @classmethod
    def of(cls, txns: DataFrame, min_slice_rows: int | None = None) -> Sample:
        """Sample at most ``MAX_SAMPLE_ROWS`` rows, regardless of the size of ``txns``.

        The target slice size is about an eighth of a shuffle partition, but at least
        ``min_slice_rows``, which defaults to ``spark.cardsieve.minSliceRows``. This takes one scan.
        If that size exceeds ``spark.cardsieve.taskRows``, the target row count per sort task, a
        second scan resamples for slices of that row count.
        """
        conf = txns.sparkSession.conf
        if min_slice_rows is None:
            min_slice_rows = int(
                conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
            )
        if min_slice_rows < 1:
            raise ValueError(f"a slice needs at least one row, not {min_slice_rows}")
        samples_per_slice = min(_SAMPLED_PER_SLICE, min_slice_rows)
        rows_per_task = int(conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
        if rows_per_task < 1:
            raise ValueError(f"a task needs at least one row, not {rows_per_task}")
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        fraction = samples_per_slice / min_slice_rows
        num_slices = num_partitions * _SLICES_PER_PARTITION
        rows = _collect_bounded_sample(txns, fraction, num_slices * samples_per_slice)
        num_tasks = math.ceil(
            sum(row["_entrants"] for row in rows) / fraction / rows_per_task
        )
        if num_tasks > num_slices:
            rows = _collect_bounded_sample(
                txns, fraction, num_tasks * samples_per_slice
            )
        num_cores = txns.sparkSession.sparkContext.defaultParallelism
        if num_tasks <= min(num_cores, num_partitions):
            return cls(rows, samples_per_slice)
        return cls(
            rows, samples_per_slice, math.ceil(num_tasks / num_cores) * num_cores
        )

    @classmethod
    def empty(cls) -> Sample:
        """Return an empty sample, which leaves every key in a single slice."""
        return cls([], 1)

    def cuts(self, key: str, time_col: str) -> list[SliceBoundary]:
        """Return sorted slice boundaries for keys whose history exceeds one slice."""
        candidates = sorted(
            {SliceBoundary(row[key], row[time_col], row["txn_id"]) for row in self.rows}
        )
        return [
            boundary
            for _, key_candidates in groupby(
                candidates, key=lambda boundary: boundary.key
            )
            for boundary in islice(key_candidates, self.per_slice, None, self.per_slice)
        ]

    def floods(self) -> list[int]:
        """Return the IDs of transactions with enough duplicates to fill a slice."""
        txn_counts = Counter(row["txn_id"] for row in self.rows)
        return [
            txn_id for txn_id, count in txn_counts.items() if count > self.per_slice
        ]
