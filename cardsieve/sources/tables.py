"""Parquet tables with idempotent append and merge operations.

Plain Parquet has no MERGE, and overwriting a directory deletes it first. Here every write goes to
a staging directory that is renamed into place on commit, and nothing is overwritten or deleted.
A job that fails midway leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.session import checkpoint_reliably
from cardsieve.sources.folders import Folder

_VERSION = "version"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*((self.folder / name).path for name in names))

    def versions(self) -> list[str]:
        """Return the table's version directory names, oldest first."""
        return self.folder.names(f"{_VERSION}=")

    @contextmanager
    def _next_version(self) -> Iterator[Folder]:
        latest_version = max(
            (int(name.partition("=")[2]) for name in self.versions()), default=0
        )
        with self.folder.publishing(
            f"{_VERSION}={latest_version + 1:010d}"
        ) as staging_dir:
            yield staging_dir


class AppendTable(_Table):
    """Append-only table written in named loads. A load that already exists is skipped."""

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return (self.folder / f"load={load_id}").exists()

    def loading(self, load_id: str) -> AbstractContextManager[Folder]:
        """Open a staging directory for Parquet files, committed as this load on success."""
        return self.folder.publishing(f"load={load_id}")

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` unless ``load_id`` already exists. Return whether it was written."""
        if self.has_load(load_id):
            return False
        with self.loading(load_id) as staging_dir:
            df.select(*self.schema.names).write.parquet(staging_dir.path)
        return True

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read a single load, or all loads by default."""
        folder = self.folder if load_id is None else self.folder / f"load={load_id}"
        if not folder.exists():
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(folder.path)


class KeyedTable(_Table):
    """Merge-on-read table. Upserts write deltas, and reads return the latest row per key.

    After ``max_versions`` upserts, the next one compacts the table into a full snapshot to keep
    reads fast.
    """

    _WHOLE = "_whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        max_versions: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.max_versions = max_versions

    def _live_versions(self) -> list[str]:
        active_versions = []
        for name in reversed(self.versions()):
            active_versions.append(name)
            if (self.folder / name / self._WHOLE).exists():
                break
        return active_versions

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_versions = self._live_versions()
        if not active_versions:
            return create_empty_df(self.spark, self.schema)
        df = self._read_folders(active_versions)
        if len(active_versions) == 1:
            return df.select(*self.schema.names)
        latest_row = F.max_by(F.struct(*self.schema.names), _VERSION).alias("row")
        return df.groupBy(self.key).agg(latest_row).select("row.*")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, whose keys must be unique."""
        df = df.select(*self.schema.names)
        should_compact = len(self._live_versions()) >= self.max_versions
        if should_compact:
            df = checkpoint_reliably(df)
            df = self.read().join(df, self.key, "left_anti").unionByName(df)
        with self._next_version() as staging_dir:
            df.write.parquet(staging_dir.path)
            if should_compact:
                (staging_dir / self._WHOLE).create()

    def merge(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows of ``df``. Skip the write if there are none."""
        if self.versions():
            df = checkpoint_reliably(
                df.select(*self.schema.names).subtract(self.read())
            )
            if df.isEmpty():
                return
        self.upsert(df)

    def superseded(self) -> list[str]:
        """Return paths that new reads no longer use, for cleanup by a retention policy."""
        stale_versions = sorted(set(self.versions()) - set(self._live_versions()))
        return [(self.folder / name).path for name in stale_versions]


class DailyTable(_Table):
    """Table partitioned by ``txn_date``. A write replaces only the affected partitions."""

    _DAY = "txn_date"

    def _day_folders(self) -> list[tuple[date, str]]:
        return [
            (date.fromisoformat(name.partition("=")[2]), f"{version}/{name}")
            for version in self.versions()
            for name in (self.folder / version).names(f"{self._DAY}=")
        ]

    @classmethod
    def days_of(cls, df: DataFrame) -> set[date]:
        """Return the distinct partition dates in ``df``. Dates are few enough to collect safely."""
        return {day for (day,) in df.select(cls._DAY).distinct().collect()}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of the partitions in ``days``, or of all by default."""
        latest_dirs = dict(self._day_folders())
        names = [
            name for day, name in latest_dirs.items() if days is None or day in days
        ]
        if not names:
            return create_empty_df(self.spark, self.schema)
        return self._read_folders(names).select(*self.schema.names)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Atomically replace the partitions in ``df``, and clear any ``days`` absent from it."""
        with self._next_version() as staging_dir:
            rebalanced_df = df.select(*self.schema.names).hint("rebalance", self._DAY)
            rebalanced_df.write.partitionBy(self._DAY).parquet(staging_dir.path)
            for day in days:
                (staging_dir / f"{self._DAY}={day.isoformat()}").create()

    def merge(
        self, df: DataFrame, key: Sequence[str], deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and apply ``deletes``. Skip the write if nothing changes.

        Both must contain the ``key`` columns and ``txn_date``. A key's date must never change.
        """
        if not self.versions():
            self.replace_days(df)
            return
        join_keys = [self._DAY, *key]
        df = checkpoint_reliably(df.select(*self.schema.names))
        deletes = (df.limit(0) if deletes is None else deletes).select(*join_keys)
        existing_df = self.read(self.days_of(df.select(*join_keys).union(deletes)))
        upserts = checkpoint_reliably(df.subtract(existing_df))
        changed_keys = upserts.select(*join_keys).union(
            deletes.join(existing_df, join_keys, "left_semi")
        )
        if days := self.days_of(changed_keys):
            unchanged_df = self.read(days).join(changed_keys, join_keys, "left_anti")
            self.replace_days(unchanged_df.unionByName(upserts), days)

    def superseded(self) -> list[str]:
        """Return paths that new reads no longer use, for cleanup by a retention policy."""
        partition_dirs = self._day_folders()
        latest_dirs = set(dict(partition_dirs).values())
        return [
            (self.folder / name).path
            for _, name in partition_dirs
            if name not in latest_dirs
        ]
