"""Scratch folders live under the session's checkpoint folder."""

from __future__ import annotations

from adlens.session import checkpoint_root, scratch_path


def test_checkpoint_root_uses_the_session_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root + "/x-") and b.startswith(root + "/x-") and a != b
