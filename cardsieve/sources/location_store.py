"""Storage for each user's latest location, serialized as ``latitude,longitude,time``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import format_timestamp, parse_timestamp
from cardsieve.functions.columns import first_matching_reason, holds
from cardsieve.functions.geo import is_valid_position, point
from cardsieve.schema import SAVED_LOCATIONS_SCHEMA
from cardsieve.sources.tables import KeyedTable

# Match decimal numbers only. A cast alone would also accept "1d", "0x1p3" and "nan".
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def open_location_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of ``packed`` locations, keyed by ``user_id``."""
    return KeyedTable(spark, path, SAVED_LOCATIONS_SCHEMA, "user_id")


def pack_locations(locations_df: DataFrame) -> DataFrame:
    """Losslessly serialize ``latitude``, ``longitude`` and ``ts`` to entries keyed by ``user_id``."""
    packed = F.concat_ws(
        ",", *(coord.cast("string") for coord in point()), format_timestamp("ts")
    )
    return locations_df.select("user_id", packed.alias("packed"))


def unpack_locations(entries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split store entries into parsed locations and raw invalid entries with a ``reason``."""
    fields = F.split("packed", ",")

    def parse_coordinate(index: int) -> Column:
        text = F.get(fields, index)
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))

    reason = first_matching_reason(
        ("not_three_fields", ~holds(F.size(fields) == 3)),
        ("bad_position", ~is_valid_position(point())),
        ("bad_time", F.col("ts").isNull()),
    )
    parsed_df = entries_df.withColumns(
        {
            "latitude": parse_coordinate(0),
            "longitude": parse_coordinate(1),
            "ts": parse_timestamp(F.get(fields, 2)),
        }
    ).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    return (
        parsed_df.filter(is_valid).select("user_id", "latitude", "longitude", "ts"),
        parsed_df.filter(~is_valid).select("user_id", "packed", "reason"),
    )


def load_locations(entries_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return parsed locations and merge invalid entries into the table at ``quarantine_path``."""
    locations_df, invalid_df = unpack_locations(entries_df)
    KeyedTable(
        entries_df.sparkSession, quarantine_path, invalid_df.schema, "user_id"
    ).merge(invalid_df)
    return locations_df
