"""Tests for union-find, scratch tables, key deduplication and JVM-only execution of native operators."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cardsieve.llm import scratch as scratch_module
from cardsieve.llm.line_dedup import remove_similar_lines
from cardsieve.llm.mixing import MixTarget, mix_to_targets, vocabulary_topic
from cardsieve.llm.rows import deduplicate_by_key
from cardsieve.llm.scratch import ScratchDir
from cardsieve.llm.spot_signatures import matching_documents
from cardsieve.llm.union_find import find_roots
from cardsieve.sources.folders import Folder
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, create_texts_df, mutate_text
from tests.support import assert_same_rows, frame, to_tuples


@pytest.mark.parametrize("one_task_bytes", [0, scratch_module.ONE_TASK_BYTES])
def test_union_find_resolves_chain_and_star_components(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(scratch_module, "ONE_TASK_BYTES", one_task_bytes)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 160)),
        (7_000, 7_000),
    ] * 2
    with ScratchDir(spark, "test") as scratch:
        roots = dict(
            to_tuples(find_roots(frame(spark, edges, "a BIGINT, b BIGINT"), scratch))
        )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 160), 999], 100
    )


def test_scratch_removes_only_its_own_tables(spark):
    unrelated_df = ScratchDir(spark, "test").store(spark.range(3))
    with ScratchDir(spark, "test") as scratch:
        scratch_file = Folder(spark, scratch.store(spark.range(3)).inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert unrelated_df.count() == 3


def test_only_small_lookups_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch_module, "MAX_BROADCAST_VALUES", 10)
    with ScratchDir(spark, "test") as scratch:
        plans = [
            scratch.store_lookup(spark.range(n))._jdf.logicalPlan() for n in (10, 11)
        ]
    assert ["broadcast" in plan.toString() for plan in plans] == [True, False]


def test_deduplicates_by_key_and_preserves_null_keys(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "c"), (None, "c")]
    expected = [(1, "a"), (2, None), (None, "c"), (None, "c")]
    assert_same_rows(deduplicate_by_key(frame(spark, rows, TEXTS_SCHEMA)), expected)


@pytest.mark.parametrize(
    "operator",
    [
        remove_similar_lines,
        matching_documents,
        lambda docs_df: mix_to_targets(
            docs_df, [MixTarget(vocabulary_topic("text"))], 0.5
        ),
    ],
    ids=["lines", "signatures", "mixing"],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, operator
):
    captured_dfs = []
    original_write = ScratchDir._write

    def spy_write(scratch, df):
        captured_dfs.append(df)
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchDir, "_write", spy_write)
    docs_df = create_texts_df(
        spark, {n: mutate_text(generate_text(1, 60), n, n % 2) for n in range(4)}
    )
    captured_dfs.append(operator(docs_df.withColumn("source", F.lit("web"))))
    plan_text = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan_text)
