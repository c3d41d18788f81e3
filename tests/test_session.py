"""Session helpers: the shared scratch location."""

from halyard.session import checkpoint_root, scratch_path


def test_scratch_paths_live_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root + "/x-") and b.startswith(root + "/x-") and a != b
