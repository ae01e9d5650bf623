"""Taps that log the rows of each micro-batch to the console or to text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import format_timestamp
from cardsieve.sources.folders import Folder

PRINTED_ROWS = 20


def _format_log_lines(rows: DataFrame) -> DataFrame:
    """Format each row as ``name=value`` pairs, with timestamps in UTC."""
    pairs = (
        F.concat(
            F.lit(f"{name}="),
            format_timestamp(name) if dtype == "timestamp" else F.col(name),
        )
        for name, dtype in rows.dtypes
    )
    return rows.select(F.concat_ws(" ", *pairs))


def console_tap(rows: DataFrame, load: str) -> bool:
    """Print the first ``PRINTED_ROWS`` rows."""
    for (line,) in _format_log_lines(rows).take(PRINTED_ROWS):
        print(line, flush=True)
    return True


def make_text_tap(path: str) -> Callable[[DataFrame, str], None]:
    """Return a tap that logs all rows to text files under ``path`` and is idempotent on retries."""

    def write_batch(rows: DataFrame, load: str) -> None:
        output_dir = Folder(rows.sparkSession, path)
        if not (output_dir / f"load={load}").exists():
            with output_dir.publishing(f"load={load}") as staging_dir:
                _format_log_lines(rows).write.text(staging_dir.path)

    return write_batch
