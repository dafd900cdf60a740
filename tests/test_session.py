from tributary.session import checkpoint_root, run_folder


def test_scratch_folders_come_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
