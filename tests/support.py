"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve import schema

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(second: float) -> datetime:
    return START + timedelta(seconds=second)


class Txn(NamedTuple):
    txn_id: int
    card_id: int
    user_id: int
    latitude: float
    longitude: float
    value: float
    card_limit: float
    ts: datetime
    arrived_at: datetime


def make_txn(
    txn_id, second, *, user=1, card=None, lat=0, lon=0, value=150, limit=100, lag=0
) -> Txn:
    """Build a test transaction. By default it is over its limit, at (0, 0), with card_id equal to user_id."""
    float_fields = map(float, (lat, lon, value, limit))
    return Txn(
        txn_id,
        user if card is None else card,
        user,
        *float_fields,
        at(second),
        at(second + lag),
    )


def payload(row: Txn, **extra) -> str:
    fields = {name: getattr(row, name) for name in schema.PAYMENT_FIELDS[:5]}
    timestamp = row.ts and f"{row.ts.year:04d}-{row.ts:%m-%d %H:%M:%S}"
    return json.dumps(
        {**fields, "limit": row.card_limit, **extra, "timestamp": timestamp}
    )


def message(row: Txn, **extra) -> tuple:
    return row.txn_id, row.arrived_at, payload(row, **extra)


def frame(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = schema.TRANSACTIONS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def to_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns or row) for row in records(result)]


def ids(result: DataFrame, column: str = "txn_id") -> list[int]:
    return sorted(row[column] for row in records(result.select(column)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and their counts match, ignoring order and allowing for floating-point error."""
    actual_rows, expected_rows = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [
                _approx_if_float(value) for value in expected_row
            ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-7, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def great_circle_km(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Return the great-circle distance in km, using the angle between the points' unit vectors."""
    a, b = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, origin), map(math.radians, destination))
    )
    return 2 * 6371 * math.atan2(math.dist(a, b), math.dist(a, [-coord for coord in b]))
