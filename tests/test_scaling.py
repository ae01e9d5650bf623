"""Test physical plans and partition balance when one hot key holds a third of the rows."""

import re
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardsieve.models.fraud import num_training_partitions
from cardsieve.operators import (
    arrival_limits,
    detection,
    frequency,
    lateness,
    limit_lists,
    limits,
    travel,
    trusted_origin,
    velocity,
)
from cardsieve.operators.cuts import SliceBoundary
from cardsieve.operators.sample import MIN_SLICE_ROWS_CONF, Sample
from cardsieve.operators.skew import MAX_BROADCAST_ROWS_CONF, prepare_for_skewed_join
from cardsieve.operators.timeline import Timeline
from cardsieve.plans import feed, places, rules, tuning
from cardsieve.plans.inputs import read_valid_transactions
from cardsieve.session import get_checkpoint_dir, using_settings
from cardsieve.sources.dataset import read_table
from cardsieve.sources.wire import accepted_transactions, decode_transactions


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with using_settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
            df.explain()
        return capsys.readouterr().out

    return explain


EXPECTED_SHUFFLE_COUNTS = {
    rules.impossible_travel: 1,
    rules.frequent_transactions: 1,
    rules.limit_breaches_once: 1,
    rules.limit_breaches_per_trigger: 1,
    rules.sliding_minute_bursts: 1,
    rules.user_velocity: 1,
    rules.cascade_alerts: 3,
    places.last_locations: 1,
    tuning.limit_threshold_sweep: 3,
    feed.frequency_by_arrival_clock: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_one_scan_bounded_shuffles_and_no_joins_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)


def test_detect_all_shuffles_once_by_user_and_once_by_card(spark, sample_dir, plan_of):
    plan = plan_of(detection.detect_all(read_valid_transactions(spark, sample_dir)))
    assert plan.count("Exchange") == 2
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)
    assert plan_of(places.alert_grid_map(spark, sample_dir)).count("Exchange") <= 5


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    assert "arrived_at" not in plan_of(rules.cascade_alerts(spark, sample_dir))


def test_filters_do_not_reparse_json(spark, sample_dir, plan_of):
    decoded_df = decode_transactions(read_table(spark, sample_dir, "txn_messages"))
    filtered_df = accepted_transactions(decoded_df).where(
        F.col("value") > F.col("card_limit")
    )
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(decoded_df).count("from_json")
        == 2
    )


def test_broadcasts_only_tables_within_row_limit(spark, plan_of):
    def get_join_plan(num_rows):
        return plan_of(
            spark.range(100).join(prepare_for_skewed_join(spark.range(num_rows)), "id")
        )

    with using_settings(
        spark, {MAX_BROADCAST_ROWS_CONF: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(11)


NUM_ROWS = 45_000

# SQL expressions that derive the epoch second and txn_id of hot-key rows from the row id.
SKEW_SCENARIOS = {
    "all day": ("id", "id"),
    "one minute": ("id % 60", "id"),
    "one second": ("0", "id"),
    "copies": ("0", "0"),
}


@pytest.fixture(params=SKEW_SCENARIOS)
def skewed(request, spark):
    """Yield skewed transactions in which one user and one card account for a third of the rows."""
    epoch_second, txn_id = (
        F.expr(f"if(id % 3 = 0, {hot_expr}, id)")
        for hot_expr in SKEW_SCENARIOS[request.param]
    )
    columns = {
        **dict.fromkeys(
            ("user_id", "card_id"), F.expr("if(id % 3 = 0, -1, id div 30)")
        ),
        **dict.fromkeys(("latitude", "longitude", "card_limit"), F.lit(1.0)),
        **dict.fromkeys(("ts", "arrived_at"), F.timestamp_seconds(epoch_second)),
        "txn_id": txn_id,
        "value": F.lit(0.5),
    }
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.enabled": False,
    }
    with using_settings(spark, {**fixed_partitions_conf, MIN_SLICE_ROWS_CONF: 300}):
        yield spark.range(NUM_ROWS).withColumns(columns).drop("id")


def rows_per_task(df):
    return (
        df.select(F.spark_partition_id(), "*")
        .toArrow()
        .column(0)
        .to_pandas()
        .value_counts()
    )


def all_over_their_limit(txns):
    return limits.find_breach_members(txns.withColumn("value", F.lit(2.0)))


@pytest.mark.parametrize(
    "operator",
    [
        travel.with_legs,
        frequency.too_frequent,
        all_over_their_limit,
        limit_lists.trailing_over_limit,
        velocity.user_velocity,
        lateness.with_high_mark,
    ],
)
def test_hot_key_is_distributed_across_tasks(skewed, operator):
    partition_sizes = rows_per_task(operator(skewed))
    assert partition_sizes.sum() >= NUM_ROWS * 2 / 3
    assert partition_sizes.max() < NUM_ROWS / 8


@pytest.mark.parametrize("skewed", ["one minute"], indirect=True)
def test_rows_sorted_per_task_stay_bounded_as_table_grows(spark, skewed):
    single_partition_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.enabled": True,
    }
    with using_settings(
        spark, {**single_partition_conf, "spark.cardsieve.taskRows": 1_000}
    ):
        for num_rows in (NUM_ROWS // 3, NUM_ROWS):
            partition_sizes = rows_per_task(
                velocity.user_velocity(skewed.where(F.col("txn_id") < num_rows))
            )
            assert partition_sizes.sum() == num_rows
            assert partition_sizes.max() < NUM_ROWS / 8


def test_slice_overlap_stays_bounded_for_dense_hot_keys(skewed):
    partition_sizes = rows_per_task(
        Timeline.of(skewed, "card_id").spread(skewed, 59, 59)
    )
    assert partition_sizes.sum() < NUM_ROWS * 1.25
    assert partition_sizes.max() < NUM_ROWS / 8


def capture_return_values(monkeypatch, module, func_name):
    """Patch a module function with a spy and return the list that records its return values."""
    original_func = getattr(module, func_name)
    results = []

    def spy(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(module, func_name, spy)
    return results


@pytest.mark.parametrize("skewed", ["one minute"], indirect=True)
def test_arrival_order_alerts_are_counted_per_slice(skewed, monkeypatch):
    running_sum_dfs = capture_return_values(
        monkeypatch, arrival_limits, "_with_running_sum"
    )
    value = F.expr("if(card_id < 0, 2 + txn_id, 0.5D)")
    txns = skewed.withColumns({"value": value, arrival_limits.FEED_COLUMN: F.lit(0)})
    alert_count = (
        arrival_limits.limit_alerts_in_arrival_order(txns)
        .agg(F.sum("alerts"))
        .first()[0]
    )
    assert alert_count == sum(range(3, NUM_ROWS // 3 + 1))
    ranking_partition_sizes, counting_partition_sizes = map(
        rows_per_task, (running_sum_dfs[0], running_sum_dfs[-1])
    )
    assert ranking_partition_sizes.max() < NUM_ROWS / 8
    assert counting_partition_sizes.max() < counting_partition_sizes.sum() / 8


@pytest.mark.parametrize("skewed", ["one minute"], indirect=True)
def test_long_run_of_flagged_txns_is_processed_in_parallel(skewed, monkeypatch):
    scan_dfs = capture_return_values(monkeypatch, trusted_origin, "_scan")
    txns = skewed.withColumn("longitude", F.expr("if(txn_id = 0, 90D, 1D)"))
    assert (
        trusted_origin.detect_trusted_origin_travel(txns, slice_rows=300).count()
        == NUM_ROWS // 3 - 1
    )
    assert len(scan_dfs) <= 4
    assert all(rows_per_task(scan_df).max() < NUM_ROWS / 8 for scan_df in scan_dfs)


@pytest.mark.parametrize("skewed", ["one minute"], indirect=True)
def test_hot_keys_do_not_add_archive_scans(spark, skewed, tmp_path, plan_of):
    skewed.write.parquet(f"{tmp_path}/archive")
    plan = plan_of(detection.detect_all(spark.read.parquet(f"{tmp_path}/archive")))
    assert plan.count(f"{tmp_path}/archive") == 2
    assert plan.count("- Exchange") <= 8


@pytest.mark.parametrize("cuts", [64, 65, 5_000])
def test_slice_lookup_uses_whole_stage_codegen(spark, sample_dir, plan_of, cuts):
    user_timeline = Timeline(
        "user_id", "ts", [SliceBoundary(1001, n, n) for n in range(cuts)], floods=[]
    )
    plan = plan_of(user_timeline.with_slice(read_valid_transactions(spark, sample_dir)))
    assert all(
        "*(" in line
        for line in plan.splitlines()
        if re.search("Project|Generate", line)
    )


@pytest.mark.parametrize(
    "operator, members",
    [
        (limit_lists.limit_breaches_per_trigger, "count(*)"),
        (limit_lists.trailing_over_limit, "sum(size(over_limit_txn_ids))"),
    ],
)
def test_large_breach_list_does_not_slow_down_other_triggers(spark, operator, members):
    def time_operator(last_limit):
        columns = {
            **dict.fromkeys(("user_id", "card_id"), F.lit(1).cast("long")),
            **dict.fromkeys(("latitude", "longitude", "value"), F.lit(1.0)),
            **dict.fromkeys(
                ("ts", "arrived_at"), F.expr("timestamp_seconds(txn_id div 400)")
            ),
            "card_limit": F.expr(f"if(txn_id = 19999, {last_limit}D, 9D)"),
        }
        start = time.perf_counter()
        with using_settings(spark, {MIN_SLICE_ROWS_CONF: 10**6}):
            result_df = operator(
                spark.range(20_000).toDF("txn_id").withColumns(columns)
            )
            return result_df.selectExpr(members).first()[0], time.perf_counter() - start

    (baseline_count, baseline_s), (large_list_count, large_list_s) = time_operator(
        9
    ), time_operator(0)
    assert (baseline_count, large_list_count) == (0, 20_000)
    assert large_list_s < 2 * baseline_s + 1


def test_training_partitions_scale_with_data_size():
    assert [num_training_partitions(10**power) for power in (2, 5, 7)] == [1, 5, 64]
    assert num_training_partitions(10**11) < 100_000


def test_sample_size_does_not_grow_with_table_size(spark):
    sample_sizes = {
        len(Sample.of(spark.range(num_rows), min_slice_rows=8).rows)
        for num_rows in (10**5, 10**6)
    }
    assert sample_sizes == {512}


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
