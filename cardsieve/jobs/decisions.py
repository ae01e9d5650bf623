"""Audit log of the streaming cascade's outcome for every message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.rules import DEFAULT_THRESHOLDS, Thresholds
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import Topic
from cardsieve.streaming.detection import compute_live_cascade_depths
from cardsieve.streaming.intake import is_bad
from cardsieve.streaming.run import LoadHandler, StreamRun

DECISIONS_SCHEMA = "msg_id BIGINT, outcome STRING, rules_flagged INT"


def log_decisions(
    run: StreamRun,
    source: Topic,
    target: str,
    quarantine: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    tap: LoadHandler | None = None,
) -> AppendTable:
    """Append one row per message to ``target`` so that every message is accounted for.

    The ``outcome`` is ``bad``, ``untimely`` or ``judged``. For a ``judged`` payment,
    ``rules_flagged`` gives the stage at which it exited the cascade, if any: travel (0),
    frequency (1) or limit (2).
    """
    run.require_unchanged(
        window_s=thresholds.window_s, lookback_s=thresholds.lookback_s
    )
    decision_log = AppendTable(run.spark, target, DECISIONS_SCHEMA)

    def log_quarantined(batch_df: DataFrame, load_id: str) -> None:
        outcome = F.when(is_bad(), "bad").otherwise("untimely")
        decision_cols = {"outcome": outcome, "rules_flagged": F.lit(None).cast("int")}
        decision_log.append(batch_df.withColumns(decision_cols), load_id)

    def log_evaluated(batch_df: DataFrame, load_id: str) -> bool:
        decision_cols = {"msg_id": F.col("txn_id"), "outcome": F.lit("judged")}
        return decision_log.append(batch_df.withColumns(decision_cols), load_id)

    payments = run.timely_payments(
        source, quarantine, tap=tap, on_set_aside=log_quarantined
    )
    run.start(
        "decisions", compute_live_cascade_depths(payments, thresholds), log_evaluated
    )
    return decision_log
