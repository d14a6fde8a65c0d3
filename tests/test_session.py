"""Test Spark session configuration and shared scratch directories."""

from types import SimpleNamespace

import pytest

from chartlake import session
from tests.support import settings


def make_mock_session(master, checkpoint_dir=None):
    """Return a mock session whose SparkContext has no checkpoint directory set yet."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster = make_mock_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(cluster, "job").startswith("hdfs:///shared/job-")
    assert cluster.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_mock_session(master))


def test_local_mode_reuses_default_checkpoint_dir():
    local = make_mock_session("local[2]")
    assert (
        session.get_checkpoint_dir(local)
        == session.get_checkpoint_dir(local)
        == local.sparkContext.folder
    )


def test_only_settings_that_affect_results_are_overridden(spark):
    tuning_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {tuning_key: "false", timezone_key: "Asia/Tokyo"}):
        session.configure(spark)
        assert (spark.conf.get(tuning_key), spark.conf.get(timezone_key)) == (
            "false",
            "UTC",
        )


def test_parallel_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda n: results.append(6 // n), [0, 1, 2])
    assert sorted(results) == [3, 6]
