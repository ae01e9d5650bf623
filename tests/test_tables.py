"""Tests for stored tables: merges, idempotent writes and partial write failures."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsieve.sources.tables import AppendTable, DailyTable, KeyedTable
from tests.support import frame, to_tuples

COLUMNS = "id BIGINT, note STRING, txn_date DATE"
MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, COLUMNS)


def content(table):
    return sorted(to_tuples(table.read()))


def with_failing_column(df):
    note = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(F.col("note"))
    return df.repartition(2).withColumn("note", note)


def test_append_is_idempotent_and_atomic(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), COLUMNS)
    assert content(table) == []
    assert table.append(rows((1, "a", MON)), "first")
    assert not table.append(rows((9, "again", MON)), "first")
    with pytest.raises(Exception, match="disk full"):
        table.append(with_failing_column(rows((2, "b", MON), (3, "c", MON))), "second")
    assert content(table) == [(1, "a", MON)]
    assert table.append(rows((2, "b", MON)), "second")
    assert content(table) == [(1, "a", MON), (2, "b", MON)]
    assert spark.read.parquet(table.folder.path).count() == 2


def test_upserts_and_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "table"), COLUMNS, "id", max_versions=2)
    assert content(table) == []
    table.upsert(rows((1, "a", MON), (2, "b", MON)))
    table.upsert(rows((2, None, None)))
    assert content(table) == [(1, "a", MON), (2, None, None)]
    assert table.superseded() == []
    table.upsert(rows((3, "c", TUE)))
    table.upsert(rows((1, "z", WED)))
    assert content(table) == [(1, "z", WED), (2, None, None), (3, "c", TUE)]
    assert [Path(path).name for path in table.superseded()] == table.versions()[:2]


def test_failed_or_noop_merge_leaves_keyed_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path / "table"), COLUMNS, "id")
    table.merge(rows((1, None, MON)))
    table.merge(rows((1, None, MON)))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(with_failing_column(rows((1, "x", MON), (2, "y", MON))))
    assert content(table) == [(1, None, MON)]
    assert len(table.versions()) == 1


def test_replace_days_overwrites_or_clears_only_target_partitions(
    spark, tmp_path, rows
):
    table = DailyTable(spark, str(tmp_path / "table"), COLUMNS)
    table.replace_days(rows((1, "a", MON), (2, "b", TUE), (3, "c", WED)))
    table.replace_days(rows((4, "d", TUE)), days=[TUE, WED])
    assert content(table) == [(1, "a", MON), (4, "d", TUE)]
    assert to_tuples(table.read([WED])) == []
    assert len(table.superseded()) == 2


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, rows):
    table = DailyTable(spark, str(tmp_path / "table"), COLUMNS)
    table.merge(
        rows((1, "a", MON), (2, "b", TUE), (5, "e", TUE), (3, "c", WED)), ["id"]
    )
    for _ in range(2):
        upserts = rows((1, "a", MON), (2, "new", TUE), (4, "d", TUE))
        table.merge(upserts, ["id"], deletes=rows((3, None, WED), (9, None, MON)))
        assert content(table) == [
            (1, "a", MON),
            (2, "new", TUE),
            (4, "d", TUE),
            (5, "e", TUE),
        ]
        assert [path[-10:] for path in table.superseded()] == [str(TUE), str(WED)]
