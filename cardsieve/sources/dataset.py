"""Input tables of a payment feed, stored as Parquet in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schema

TABLE_SCHEMAS = {
    "card_txns": schema.TRANSACTIONS_SCHEMA,
    "txn_messages": schema.MESSAGES_SCHEMA,
    "alert_messages": schema.MESSAGES_SCHEMA,
    "card_charges": schema.CHARGES_SCHEMA,
    "cards": schema.CARDS_SCHEMA,
    "card_users": schema.USERS_SCHEMA,
    "saved_locations": schema.SAVED_LOCATIONS_SCHEMA,
    "txn_reviews": schema.VERDICTS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema_ddl: str = schema.TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Read Parquet from ``path`` using ``schema_ddl``, which defaults to the transaction schema."""
    return spark.read.schema(schema_ddl).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the raw input tables listed in ``TABLE_SCHEMAS``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
