"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import chunk_batches
from cardsieve.llm.scratch import kept


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``columns`` alongside it."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing fields with the same name."""
    fields = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    row_columns = [
        results.pop(name.lower(), field).alias(name) for name, field in fields.items()
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in results.items())
    )


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap ``docs`` and join them to ``results_df`` on ``doc_id``.

    ``results_df`` must have at most one narrow row per document. A shuffle hash join avoids
    sorting the document text.
    """
    return wrap_rows(docs, doc_id=F.col("doc_id")).join(
        results_df.hint("shuffle_hash"), "doc_id", how
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    result_schema: str,
    batch_fn: Callable[..., list[pa.Array]],
) -> DataFrame:
    """Add the columns defined by the DDL string ``result_schema``, without a shuffle.

    ``batch_fn`` receives one Arrow array per input, in chunks of about 1 MB of the first input.
    """
    wrapped_df = wrap_rows(
        df, **{f"input_{i}": column for i, column in enumerate(inputs)}
    )
    schema = StructType([wrapped_df.schema["row"], *StructType.fromDDL(result_schema)])
    names = schema.names

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "input_0"):
            row, *input_arrays = chunk.columns
            yield pa.record_batch([row, *batch_fn(*input_arrays)], names)

    return unwrap_rows(
        wrapped_df.mapInArrow(add_columns, schema),
        **{name: F.col(name) for name in names[1:]},
    )


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on ``key``, keeping the row whose JSON sorts first and all null-key rows."""
    keys_df = df.select(F.col(key).alias("id")).dropna()
    duplicate_keys_df = kept(
        keys_df.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_keys_df.isEmpty():
        return df
    wrapped_df = wrap_rows(df, id=F.col(key))
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    deduped_df = (
        wrapped_df.join(duplicate_keys_df, "id", "left_semi")
        .groupBy("id")
        .agg(first_row)
    )
    return unwrap_rows(
        wrapped_df.join(duplicate_keys_df, "id", "left_anti").unionByName(deduped_df)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with ``""``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).filter(F.col("doc_id").isNotNull())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class _PickledByValue:
    """Wrapper that serializes ``value`` with its class definitions and unpickles as ``value``."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package on the executors."""
    return df.sparkSession.sparkContext.broadcast(_PickledByValue(model))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
