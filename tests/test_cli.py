"""End-to-end CLI tests, from synthetic input data to received alerts."""

import subprocess
import sys
from pathlib import Path

import pytest

from cardsieve import schema
from cardsieve.cli import main as cli
from cardsieve.rules import FREQUENCY, TRAVEL
from cardsieve.session import using_settings
from cardsieve.sources.topics import FolderTopic
from tests.support import at, frame, ids, message, payload, to_tuples, make_txn


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    with using_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield lambda line: cli.main(line.replace("@", f"{tmp_path}/").split())


def test_publish_detect_and_receive(spark, tmp_path, command):
    frame(spark, [make_txn(1, 0), make_txn(2, 1), make_txn(3, 99)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/txns")
    saved_locations_df = frame(
        spark, [(1, "50,50,2024-02-29 23:59:00")], schema.SAVED_LOCATIONS_SCHEMA
    )
    saved_locations_df.write.parquet(f"{tmp_path}/saved")
    frame(spark, []).write.parquet(f"{tmp_path}/none")
    command(
        "update-locations --archive @none --target @store --quarantine @q0 --start-from @saved"
    )
    command("republish --archive @txns --sink @topic --load first")
    command("send-heartbeat --sink @topic --close")
    command(
        "detect --source @topic --sink @alerts --quarantine @q1 --checkpoint @c1"
        " --mode all --max-count 1 --location-store @store --health @health"
    )
    command(
        "receive --source @alerts --target @received --quarantine @q2 --checkpoint @c2"
    )
    labels = ids(spark.read.parquet(f"{tmp_path}/received"), "anomaly")
    assert labels == [FREQUENCY.label, FREQUENCY.label, TRAVEL.label]
    assert sum(ids(spark.read.parquet(f"{tmp_path}/health"), "alerts")) == 3


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write five synthetic transactions that trigger every rule as a table, messages and alerts."""
    input_dir = tmp_path_factory.mktemp("inputs")
    rows = [make_txn(n, 10 * n, lon=10 * (n % 2)) for n in range(5)]
    tables = {
        "txns": frame(spark, rows),
        "late": frame(spark, [row._replace(arrived_at=at(900)) for row in rows]),
        "cards": frame(spark, [(1, 1, 50.0)], schema.CARDS_SCHEMA),
        "users": frame(spark, [(1, 0.0, 0.0)], schema.USERS_SCHEMA),
        "charges": frame(
            spark, [(1, 1, 5.0, at(0)), (2, 404, 5.0, at(0))], schema.CHARGES_SCHEMA
        ),
        "verdicts": frame(spark, [(1, True, at(99))], schema.VERDICTS_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}")
    for name, extra_fields in {"feed": {}, "alerts": {"anomaly": TRAVEL.label}}.items():
        messages = [*(message(row, **extra_fields) for row in rows), (9, at(0), "{")]
        topic = FolderTopic(spark, f"{input_dir}/{name}")
        topic.publish_history(
            frame(spark, messages, schema.MESSAGES_SCHEMA), "all", files=1
        )
    return input_dir


STREAMING_ARGS = "--checkpoint @checkpoint --target @out"
RULE_ARGS = f"--source IN/feed --quarantine @bad {STREAMING_ARGS}"
EXPECTED_ROW_COUNTS = {
    f"watch-travel {RULE_ARGS}": 4,
    f"watch-frequency {RULE_ARGS}": 5,
    f"watch-limits {RULE_ARGS} --once": 5,
    f"watch-traffic {RULE_ARGS}": 1,
    f"log-decisions {RULE_ARGS} --tap-log @tap": 6,
    f"ingest {RULE_ARGS}": 5,
    f"drop-resends {RULE_ARGS} --slack-s 30": 5,
    f"track-locations --source IN/feed {STREAMING_ARGS}": 1,
    f"check-registry --source IN/feed --cards IN/cards {STREAMING_ARGS}": 5,
    f"send-notices --source IN/alerts {STREAMING_ARGS}": 1,
    f"watch-alerts --source IN/alerts {STREAMING_ARGS}": 1,
    "detect-history --archive IN/txns --sink @out --load all --mode cascade": 7,
    "publish-charges --charges IN/charges --cards IN/cards --users IN/users --sink @out"
    " --quarantine @bad --load all": 1,
    "clean-history --archive IN/txns --target @out --quarantine @bad": 5,
    "quarantine-messages --source IN/feed --quarantine @out": 1,
    "backfill --archive IN/txns --target @out --first-day 2024-03-01 --last-day 2024-03-01": 14,
    "load-timely-alerts --archive IN/txns --target @out": 14,
    "merge-late-rows --archive IN/late --target @out": 14,
    "collapse-alerts --source IN/alerts --target @out --ledger @ledger": 5,
    "update-registry --archive IN/txns --target @out": 1,
    "update-sketches --archive IN/txns --target @out": 1,
}


@pytest.mark.parametrize("line", EXPECTED_ROW_COUNTS, ids=lambda line: line.split()[0])
def test_command_writes_expected_row_count(spark, tmp_path, command, inputs, line):
    command(line.replace("IN/", f"{inputs}/"))
    assert spark.read.parquet(f"{tmp_path}/out").count() == EXPECTED_ROW_COUNTS[line]


def test_hand_over_exports_state_in_fresh_process(spark, tmp_path, command, inputs):
    command(
        f"detect --source {inputs}/feed --sink @alerts --quarantine @bad --checkpoint @state"
    )
    line = "hand-over --checkpoint @state --target @store --quarantine @unreadable"
    args = line.replace("@", f"{tmp_path}/").split()
    project_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "cardsieve", *args], cwd=project_root, check=True
    )
    assert ids(spark.read.parquet(f"{tmp_path}/store"), "packed") == [
        "0.0,0.0,2024-03-01 00:00:40"
    ]


def test_train_and_score(spark, tmp_path, command, inputs):
    model_args = f"--users {inputs}/users --model @model"
    command(f"train --archive {inputs}/txns --verdicts {inputs}/verdicts {model_args}")
    command(
        f"score {RULE_ARGS} --sink @alerts {model_args}".replace("IN/", f"{inputs}/")
    )
    assert ids(spark.read.parquet(f"{tmp_path}/out"), "score") == [1.0] * 5


def test_runs_named_query(spark, tmp_path, command):
    rows = [make_txn(n, n, user=n % 20) for n in range(80)]
    frame(spark, rows).write.parquet(f"{tmp_path}/data/card_txns.parquet")
    command("query --name cards.card_limit_history --data-dir @data --target @periods")
    periods = to_tuples(spark.read.parquet(f"{tmp_path}/periods"), "card_id", "txns")
    assert sorted(periods) == [(card_id, 4) for card_id in range(20)]


def test_alerts_are_printed(command, inputs, capsys):
    command(f"print-alerts --source {inputs}/alerts --checkpoint @printer")
    assert (
        capsys.readouterr().out.count(f"anomaly={TRAVEL.label} ts=2024-03-01 00:00:")
        == 5
    )


def test_json_lines_round_trip_through_topic(spark, tmp_path, command):
    lines = [
        payload(make_txn(1, 9)),
        payload(make_txn(2, 0)),
        payload(make_txn(2, 0)),
        "{",
    ]
    (tmp_path / "dump.jsonl").write_text("\n".join(lines))
    command("import-lines --lines @dump.jsonl --target @topic")
    command("export-lines --source @topic --lines @again")
    messages_df = spark.read.parquet(f"{tmp_path}/topic").dropna().orderBy("msg_id")
    assert to_tuples(messages_df, "payload", "arrived_at")[:3] == list(
        zip(lines, map(at, (9, 0, 0)))
    )
    assert ids(spark.read.text(f"{tmp_path}/again"), "value") == sorted(lines)


def test_error_lists_missing_options(command, capsys):
    with pytest.raises(SystemExit):
        command("backfill --archive @txns --target @alerts")
    assert "--first-day, --last-day" in capsys.readouterr().err
