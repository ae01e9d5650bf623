"""Read and write topic dumps in JSON Lines format, as produced by a console consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import parse_timestamp


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a message, generating the IDs and arrival times that dumps lack.

    IDs are unique, and stable as long as the input splits do not change. The arrival time is the
    message's event timestamp, falling back to the Unix epoch if it has none.
    """
    event_ts = parse_timestamp(F.get_json_object("value", "$.timestamp"))
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("msg_id"),
        F.coalesce(event_ts, F.timestamp_seconds(F.lit(0))).alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def write_json_lines(messages_df: DataFrame, path: str) -> None:
    """Write payloads to a new directory, replacing line breaks between JSON tokens with spaces."""
    messages_df.select(F.translate("payload", "\r\n", "  ")).dropna().write.text(path)
