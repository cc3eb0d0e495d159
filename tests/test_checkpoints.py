from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cleanmart import checkpoints
from cleanmart.concurrency import run_in_parallel
from tests.helpers import session_settings


def make_fake_session(master, settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session(
        "yarn", {checkpoints.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert checkpoints.new_scratch_path(session, "stage").startswith(
        "hdfs:///shared/stage-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=checkpoints.CHECKPOINT_SETTING):
        checkpoints.get_shared_dir(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    ("threshold", "small"), [("-1", False), ("2k", False), ("1MB", True)]
)
def test_long_values_count_against_the_broadcast_threshold(spark, threshold, small):
    measured = checkpoints.measure(
        spark.range(2).selectExpr("struct(repeat('x', 5000) AS t) AS s")
    )
    with session_settings(spark, {checkpoints.BROADCAST_SETTING: threshold}):
        assert (measured.rows, measured.is_small) == (2, small)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(urlparse(checkpoints.get_shared_dir(spark)).path)
    outer_df = checkpoints.checkpoint(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with checkpoints.scratch_scope():
        checkpoints.scratch_table(outer_df, "inside")
        scoped_dfs = run_in_parallel(spark, lambda: checkpoints.checkpoint(outer_df))
        assert (
            len(set(checkpoint_dir.iterdir()) - paths_before) == 2
            and scoped_dfs[0].count() == 3
        )
    assert set(checkpoint_dir.iterdir()) <= paths_before and outer_df.count() == 3


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
