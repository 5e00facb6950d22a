"""Test that intermediate results are stored in the cluster's shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from gleaner.storage import checkpoint_root, materialize, create_scratch_dir


def session(master, checkpoint_dir):
    """Return a mock SparkSession whose context has no checkpoint directory set yet."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoint_root_uses_session_config():
    spark = session("yarn", "hdfs:///shared")
    checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_root_requires_config_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session(master, None))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "a")
    second = create_scratch_dir(spark, "a")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("kept\n")
    df = materialize(spark.read.text(str(tmp_path)))
    (tmp_path / "lines.txt").write_text("gone\n")
    assert df.first().value == "kept"
