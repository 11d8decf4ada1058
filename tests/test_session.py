"""Tests for intermediate storage: scratch folders, checkpoints and caching."""

from types import SimpleNamespace

import pytest

from epitally.session import cached, checkpoint_dataframe, scratch_folder
from epitally.storage import Folder


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": f"{tmp_path}/"}
    session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    first_path = scratch_folder(session, "job")
    second_path = scratch_folder(session, "job")
    assert first_path.startswith(f"{tmp_path}/epitally/job-")
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_checkpoint_preserves_rows(spark):
    assert checkpoint_dataframe(spark.range(5)).collect() == spark.range(5).collect()


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(OSError, match="stopped"), cached(df):
        assert df.storageLevel.useDisk
        raise OSError("stopped by the test")
    assert not df.storageLevel.useDisk


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    names = ["a b", "c,d", "line\nbreak", "é%20#?"]
    for name in names:
        (tmp_path / name).mkdir()
        (tmp_path / name / "mark").touch()
    folder = Folder(spark, str(tmp_path))
    assert folder.names("*") == folder.parent_names("*/mark") == names
    assert folder.relative_paths("*/m*") == [f"{name}/mark" for name in names]
    assert folder.names("absent") == folder.names("absent*") == []
    assert folder.first_name("absent*") is None
