"""Jobs keep their tables under the session's shared checkpoint folder, in a
fresh folder per run."""

from eventlens.workspace import run_dir, shared_dir


def test_run_folders_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
