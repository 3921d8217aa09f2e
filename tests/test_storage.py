"""Tests for checkpoints, incremental tables and model persistence."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from crosstown import scratch
from crosstown.operators.classifiers import build_text_classifier
from crosstown.operators.frames import aggregate
from crosstown.sources import ledger
from crosstown.sources.models import load_stages, save_model
from tests.helpers import assert_rows, physical_plan


@pytest.mark.parametrize(
    "nested", ["array(struct(text))", "map(1, CAST(text AS variant))"]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, nested):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 100_000)
    for length, expected_join in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        texts_df = spark.range(20).selectExpr("id", f"repeat('x', {length}) AS text")
        lookup = scratch.checkpoint_lookup(
            texts_df.selectExpr("id", f"{nested} AS nested")
        )
        assert lookup.rows == 20
        assert expected_join in physical_plan(
            spark.range(5).join(lookup.join_side, "id")
        )


def test_metrics_are_exact_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    stored = scratch.store(
        spark.range(100_000).mapInArrow(fail_first_attempt, "id long"), total="sum(id)"
    )
    assert stored.measures == {"rows": 100_000, "total": sum(range(100_000))}
    assert stored.frame.count() == 100_000


def test_scratch_space_uses_session_checkpoint_dir(tmp_path):
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=configured_dirs.append,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    configured_dirs = []
    assert scratch._get_checkpoint_dir(make_fake_session("yarn", str(tmp_path))) == str(
        tmp_path
    )
    assert configured_dirs == [str(tmp_path)]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_checkpoint_dir(make_fake_session("yarn", None))


def test_batch_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = ledger.AppendOnlyTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(Exception, match="halfway"):
        table.add(
            "a/1 [x]",
            spark.range(100).filter("assert_true(id < 99, 'halfway') IS NULL"),
        )
    assert table.is_empty()
    for batch_name, row_count in (
        ("a/1 [x]", 2),
        ("b", 1),
        ("a/1 [x]", 5),
        ("empty", 0),
    ):
        table.add(batch_name, spark.range(row_count))
    assert_rows(table.read(), [(0,), (1,), (0,)])


def test_snapshots_reduce_files_scanned_without_changing_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "DELIVERIES_PER_SNAPSHOT", 5)
    table = ledger.AggregatedTable(
        spark, str(tmp_path), lambda df: aggregate(df, ["id"], cnt="sum(cnt)")
    )
    for day in (1, 2, 3, 4, 5, 6, 1):
        table.add(f"day {day}", spark.range(day).selectExpr("id", "1L AS cnt"))
    assert_rows(table.read(), [(key, 6 - key) for key in range(6)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_save_model_overwrites_model_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for num_features in (10, 20):
        save_model(spark, build_text_classifier(num_features), str(tmp_path))
        assert (
            load_stages(spark, str(tmp_path)).getStages()[1].getNumFeatures()
            == num_features
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_state_size_estimate_stays_bounded_across_self_joins(spark, monkeypatch):
    monkeypatch.setattr(scratch, "PASSES_PER_TABLE", 3)
    state = scratch.store(spark.range(5, numPartitions=1))
    for iteration in (1, 2, 3):
        state = scratch.checkpoint_state(
            state.frame.join(state.frame, "id"), iteration, total="sum(id)"
        )
        assert (state.rows, state.measures["total"], state.is_small) == (5, 10, True)
    assert (
        state.frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000
    )
