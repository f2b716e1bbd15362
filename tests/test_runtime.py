from types import SimpleNamespace

import pytest

from larder.runtime import cached, make_scratch_path, session_settings, shared_folder


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (make_scratch_path(spark, "work") for _ in range(2))
    assert first.startswith("hdfs:///shared/work-") and first != second


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


def test_settings_are_restored_after_a_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
