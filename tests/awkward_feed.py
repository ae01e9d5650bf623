"""Synthetic payments that exercise the edge cases of the rules."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import Txn, at, message, make_txn

HIGHEST_ID, LOWEST_ID = 2**63 - 1, -(2**63)

USER_IDS = (1, 1, 1, 1, 2, 3, -7, HIGHEST_ID, LOWEST_ID)
CARD_IDS = (1, 1, 1, 2, 2, -7, HIGHEST_ID)
LOCATIONS = (
    (0.0, 0.0),
    (0.0, 0.001),
    (-0.0, 180.0),
    (0.05, -180.0),
    (0.15, 179.95),
    (90.0, 20.0),
    (-90.0, 0.0),
    (52.23, 21.01),
    (52.31, 21.11),
    (-52.23, -158.99),
)

# Covers midnights, gaps of exact minutes, hours and days, and the spring DST transition.
_DAY = 86_400
BURST_CENTRES = (
    0,
    600,
    3_600,
    _DAY,
    3 * _DAY,
    5 * _DAY,
    9 * _DAY + 9_000,
    9 * _DAY + 25_200,
)
ARRIVAL_LAGS_S = (
    0,
    0,
    0,
    0.25,
    0.5,
    1,
    7,
    30,
    59.999999,
    60,
    61,
    4_000,
    -0.000001,
    -90,
)


def generate_bursts(seed: int, size: int = 600, lags=ARRIVAL_LAGS_S) -> list[Txn]:
    """Generate dense bursts of valid payments with tied times, shared cards and varying limits."""
    rng = random.Random(seed)
    offsets = (*range(-130, 131, 10), -61, -59, -1, 1, 59, 61)
    rows = []
    for txn_id in rng.sample(range(-size, size), size):
        lat, lon = rng.choice(LOCATIONS)
        rows.append(
            make_txn(
                txn_id,
                rng.choice(BURST_CENTRES) + rng.choice(offsets),
                user=rng.choice(USER_IDS),
                card=rng.choice(CARD_IDS),
                lat=lat,
                lon=lon,
                value=rng.choice((-20, 0, 50, 80, 100, 150, 150, 250.5)),
                limit=rng.choice((100, 100, 100, 100, 50, 0, 200)),
                lag=rng.choice(lags),
            )
        )
    return rows


def with_duplicates(rows: list[Txn]) -> list[Txn]:
    """Duplicate every tenth row, and repeat one row until it is about a third of the result."""
    return rows + rows[::10] + [rows[len(rows) // 2]] * (len(rows) // 2)


def with_bad_records(rows: list[Txn]) -> list[Txn]:
    """Add exact duplicates, resends with new IDs, and one row per type of validation failure."""
    invalid_overrides = [{name: None} for name in Txn._fields[1:-1]]
    invalid_overrides += [
        {name: value}
        for name in Txn._fields[3:7]
        for value in (math.nan, math.inf, -math.inf)
    ]
    invalid_overrides += [
        {"latitude": 90.0001},
        {"longitude": -180.0001},
        {"value": None, "latitude": 99.0},
    ]
    invalid_rows = [
        rows[i]._replace(txn_id=100_000 + i, **override)
        for i, override in enumerate(invalid_overrides)
    ]
    resends = [
        row._replace(
            txn_id=200_000 + i, arrived_at=row.arrived_at + timedelta(days=i % 2)
        )
        for i, row in enumerate(rows[:30])
    ]
    return rows + invalid_rows + resends + rows[20:60] + rows[30:35] + invalid_rows[:3]


def write_edge_case_dataset(source_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir``, adding edge-case rows to each."""
    rows = with_bad_records(generate_bursts(seed=1, size=1_200))
    unique_rows = list({row.txn_id: row for row in rows}.values())
    labels = (
        "High speed detected",
        "HIGH SPEED DETECTED",
        "Limit breach detected ",
        "é✓",
        "",
        7,
    )
    alerts = [
        message(row, anomaly=labels[row.txn_id % len(labels)])
        for row in unique_rows[:400]
    ]
    alerts += [
        (300_000 + i, at(i * 150), payload)
        for i, (_, _, payload) in enumerate(alerts[:40])
    ]
    extra_rows_by_table = {
        "card_txns": rows,
        "txn_messages": [
            *map(message, unique_rows),
            (300_000, at(0), None),
            (300_001, at(0), " "),
        ],
        "alert_messages": alerts,
        "card_charges": [
            (row.txn_id, row.card_id, row.value, row.ts) for row in rows[-200:]
        ]
        + [(300_000 + i, 1, 5.0, at(i * 97 - 400)) for i in range(60)],
        "cards": [
            (1, 1, 100.0),
            (2, None, 50.0),
            (-7, 3, math.nan),
            (9, 2, None),
            (10, 99, 1.0),
        ],
        "card_users": [
            (1, 90.0, 0.0),
            (2, None, 3.0),
            (3, 0.0, 180.0),
            (-7, math.nan, 0.0),
        ],
        "saved_locations": [
            (1, "10.5,-20.25,2024-02-29 23:50:00"),
            (2, "1.0E-4,+3,2030-01-01 00:00:00"),
            (3, "91,0,2024-02-29 23:50:00"),
            (-7, "0,0,2024-02-30 00:00:00"),
            (HIGHEST_ID, "-45,90,2024-02-29 23:57:00"),
            (LOWEST_ID, "0,0,2024-02-29 23:50:00,"),
        ],
        "txn_reviews": [
            (row.txn_id, (True, False, None)[i % 3], at(i))
            for i, row in enumerate(unique_rows[::7])
        ],
    }
    for name, extra_rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in extra_rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([extra_table, table]), output_dir / f"{name}.parquet"
        )
