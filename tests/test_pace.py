"""Tests for the number of state partitions used by a streaming replay."""

import pytest

from cardsieve.plans.inputs import streaming
from cardsieve.session import using_settings
from cardsieve.sources.folders import Folder


@pytest.mark.parametrize(
    "mb_per_core, per_core", [(3, 1), (20, 1), (70, 3), (100_000, 4)]
)
def test_state_partitions_scale_with_micro_batch_size_on_cluster(
    spark, tmp_path, monkeypatch, mb_per_core, per_core
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("cardsieve.streaming.run.is_single_machine", lambda _: False)
    monkeypatch.setattr(Folder, "size_bytes", lambda _: cores * mb_per_core * 2**20)
    with using_settings(spark, {"spark.sql.shuffle.partitions": 50 * cores}):
        with streaming(spark, str(tmp_path), "alert_messages", in_order=False) as (
            run,
            _,
            _,
        ):
            assert run.partitions == per_core * cores
