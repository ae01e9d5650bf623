"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.session import using_settings, new_work_dir
from cardsieve.sources.folders import Folder

MAX_BROADCAST_VALUES = 1_000_000
ONE_TASK_BYTES = 4 * 2**20

_JOB_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tables consist of many small files; the default open cost gives almost one task per file.
    "spark.sql.files.openCostInBytes": "1m",
    # Without whole-stage codegen, exploding a large array copies it into every output row.
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_FILE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    # Rows can be several megabytes, so the writer must check buffer sizes from the first row.
    "parquet.page.size.row.check.min": 1,
    # Most columns hold high-cardinality hashes, so a dictionary would be built and then discarded.
    "parquet.enable.dictionary": False,
}


class ScratchDir:
    """A scratch directory for one operator's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Peak disk usage is then
    bounded by the largest step instead of accumulating across steps.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._path = new_work_dir(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, df: DataFrame) -> tuple[DataFrame, Folder]:
        path = f"{self._path}/{next(self._numbers)}"
        with using_settings(self._spark, _JOB_SETTINGS):
            df.write.options(**_FILE_OPTIONS).parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path), Folder(
            self._spark, path
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back."""
        return self._write(df)[0]

    def store_in_turn(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Materialize ``dfs`` sequentially and union them. Only one has shuffle files at a time."""
        return reduce(DataFrame.union, map(self.store, dfs))

    def store_state(self, df: DataFrame) -> DataFrame:
        """Materialize iteration state, coalescing small tables to avoid a shuffle in each step."""
        state_df, folder = self._write(df)
        return (
            state_df.coalesce(1) if folder.size_bytes() <= ONE_TASK_BYTES else state_df
        )

    def store_lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a lookup table of fixed-width columns for joins on potentially skewed keys.

        The table gets a broadcast hint if a count shows it is small enough. Otherwise both sides
        are shuffled, and Spark's skew join handling splits the hot keys.
        """
        lookup_df = self.store(df)
        can_broadcast = (
            lookup_df.count() * len(lookup_df.columns) <= MAX_BROADCAST_VALUES
        )
        return F.broadcast(lookup_df) if can_broadcast else lookup_df


def kept(df: DataFrame) -> DataFrame:
    """Materialize a result that must remain readable after its operator returns."""
    return ScratchDir(df.sparkSession, "result").store(df)
