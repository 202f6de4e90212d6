"""Shared work folders: the session's checkpoint folder is used, and every run gets a fresh folder."""

from aidmart.session import checkpoint_root, scratch_dir


def test_checkpoint_root_is_stable_and_scratch_folders_are_fresh(spark):
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/")) and "/aidmart-runs/job/" in first


def test_configured_checkpoint_folder_is_respected(spark, tmp_path):
    sc = spark.sparkContext
    before = sc.getCheckpointDir()
    try:
        sc.setCheckpointDir(str(tmp_path / "shared"))
        assert checkpoint_root(spark).startswith(f"file:{tmp_path}/shared") or str(tmp_path / "shared") in checkpoint_root(spark)
    finally:
        if before:
            sc.setCheckpointDir(before)
