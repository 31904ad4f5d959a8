"""Tests for session configuration, concurrent actions and scratch directory selection."""

from types import SimpleNamespace

import pytest

from tillhouse.errors import TillhouseError
from tillhouse.scratch import LOCAL_SCRATCH_ENV_VAR, new_scratch_folder
from tillhouse.session import build_session, side_by_side


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    actions = [lambda: "first", lambda: sc.getLocalProperty("owner")]
    assert side_by_side(spark, actions) == ["first", "nightly"]


@pytest.mark.parametrize("workers, expected", [(1, []), (2, ["finished"])])
def test_failure_is_raised_after_running_actions_complete(spark, workers, expected):
    completed = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, [lambda: 1 / 0, lambda: completed.append("finished")], workers
        )
    assert completed == expected


@pytest.mark.parametrize(
    "master, variable",
    [("yarn", "/scratch"), ("local-cluster[2,1,1024]", "/scratch"), ("local", "")],
)
def test_raises_without_a_usable_scratch_directory(monkeypatch, master, variable):
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, variable)
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillhouseError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_existing_session_applies_runtime_settings_and_logs_static_ones(
    spark, configure, caplog
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    overrides = {"spark.sql.shuffle.partitions": "5", "spark.executor.memory": "9g"}
    session = build_session(settings=overrides)
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert "spark.executor.memory cannot be changed" in caplog.text
