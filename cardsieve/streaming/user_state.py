"""Compact per-user state, for logic that cannot be bounded by a time window."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_BLOCK_BITS = 9
_STATE_NAME = "users"
_DTYPES = {"BIGINT": "int64", "DOUBLE": "float64", "BOOLEAN": "bool"}


def user_block_key() -> Column:
    """Return the state key, which groups users into blocks of 512 consecutive IDs.

    A call into Python costs far more than processing one user's row, so blocks amortise the
    overhead. The size of a state value stays bounded regardless of the number of users.
    """
    return F.shiftright("user_id", _BLOCK_BITS).alias("block")


class UserStateProcessor(StatefulProcessor):
    """A stateful processor keyed by ``user_block_key`` that stores one row per user."""

    COLUMNS: Mapping[str, str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = ", ".join(
            f"{name} ARRAY<{sql_type}>" for name, sql_type in self.COLUMNS.items()
        )
        self.handle = handle
        self._block = handle.getValueState(_STATE_NAME, schema)

    def recall(self) -> pd.DataFrame:
        """Load the state of the users in the current block."""
        state = self._block.get() or [[]] * len(self.COLUMNS)
        columns = map(np.array, state, map(_DTYPES.get, self.COLUMNS.values()))
        return pd.DataFrame(dict(zip(self.COLUMNS, columns)))

    def remember(self, users: pd.DataFrame) -> None:
        """Overwrite the current block's state, or clear it if ``users`` is empty."""
        if users.empty:
            self._block.clear()
        else:
            self._block.update(tuple(users[name].tolist() for name in self.COLUMNS))

    def close(self) -> None:
        """No-op: the processor holds no resources outside the state store."""


def read_user_state(spark: SparkSession, query_checkpoint: str) -> DataFrame:
    """Read a query's ``UserStateProcessor`` state as of its last batch, one row per user."""
    # Reading state requires the state store coordinator, which starts with StreamingQueryManager.
    _ = spark.streams
    metadata_df = spark.read.format("state-metadata").load(query_checkpoint)
    operator = metadata_df.where(
        F.col("operatorName").startswith("transformWithState")
    ).first()
    if operator is None:
        raise ValueError(f"{query_checkpoint} holds no state per user")
    state_df = spark.read.format("statestore").load(
        query_checkpoint, operatorId=operator["operatorId"], stateVarName=_STATE_NAME
    )
    arrays_df = state_df.select("value.*")
    return arrays_df.select(F.inline(F.arrays_zip(*arrays_df.columns)))
