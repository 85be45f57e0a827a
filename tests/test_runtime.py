from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tabulearn.runtime import (
    CHECKPOINT_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    run_concurrently,
    scratch_tables,
    get_scratch_dir,
    persist_as_parquet,
)


class _FakeSparkContext:
    def __init__(self, master):
        self.master, self._folder = master, None

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, checkpoint_dir):
        self._folder = f"{checkpoint_dir}/application"


def _make_fake_session(master, **settings):
    return SimpleNamespace(sparkContext=_FakeSparkContext(master), conf=settings)


def test_uses_configured_checkpoint_dir():
    session = _make_fake_session("yarn", **{CHECKPOINT_SETTING: "hdfs:///shared"})
    assert get_scratch_dir(session) == "hdfs:///shared/application"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(_make_fake_session(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_scratch_dir(_make_fake_session("local[4]")).startswith(str(tmp_path))


def test_materialize_writes_to_scratch_dir(spark):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    df = materialize(spark.range(10))
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert df.count() == 10


def test_cleanup_on_error_removes_only_scratch_tables(spark):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(LookupError), scratch_tables(spark) as write_scratch:
        persisted_df = persist_as_parquet(
            write_scratch(spark.range(10), "passing"), "kept"
        )
        raise LookupError
    assert [
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - existing_paths
    ] == ["kept"]
    assert (
        persisted_df.count() == 10
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [30, 2, 10]) == [
        30,
        2,
        10,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
