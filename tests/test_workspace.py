"""Job folders live under the session's checkpoint folder and never repeat."""

from rowsmith.workspace import checkpoint_root, fresh_dir


def test_fresh_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/rowsmith/job-") and b.startswith(root.rstrip("/"))
