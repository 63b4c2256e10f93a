import pytest

from vigil import workspace


class FakeContext:
    def getCheckpointDir(self):
        return None


class FakeConf:
    def get(self, key, default=None):
        return default


class FakeSession:
    conf = FakeConf()
    sparkContext = FakeContext()


def test_session_without_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(FakeSession())


def test_each_run_gets_a_folder_of_its_own(spark):
    first, second = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
    assert first != second and first.rsplit("/", 1)[0] == second.rsplit("/", 1)[0]


def test_only_finished_writes_are_complete(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/done")
    (tmp_path / "half").mkdir()
    assert workspace.is_complete(spark, f"{tmp_path}/done")
    assert not workspace.is_complete(spark, f"{tmp_path}/half") and not workspace.is_complete(spark, f"{tmp_path}/none")


def test_setting_is_used_when_present(spark):
    assert workspace.shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
