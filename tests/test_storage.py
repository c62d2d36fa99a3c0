from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from manyfit.storage import (
    Folder,
    materialize_with_metrics,
    new_temp_path,
    scratch_folder,
    get_checkpoint_dir,
)


def session_without_checkpoint_folder(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_configured_dir_is_used_for_checkpoints_and_outputs():
    session = session_without_checkpoint_folder("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_temp_path(session, "output").startswith("hdfs:///shared/output-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        get_checkpoint_dir(session_without_checkpoint_folder("local[2]"))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_folder("yarn"))


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "test") as path:
        Folder(spark, path).write_text("note", "text")
        assert path.startswith(get_checkpoint_dir(spark)) and Folder(spark, path).has(
            "note"
        )
        raise ZeroDivisionError
    assert not Folder(spark, path).has("note")


def test_publish_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("final", "old")
    folder.write_text("staged", "new")
    fs_methods = {
        name: getattr(folder._files, name) for name in ("mkdirs", "getUri", "getConf")
    }
    folder._files = SimpleNamespace(**fs_methods, rename=lambda source, target: False)
    folder.publish("staged", "final")
    assert (tmp_path / "final").read_text() == "new" and not (
        tmp_path / "staged"
    ).exists()


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_metrics_count_every_row_once(spark, n_rows):
    df, metrics = materialize_with_metrics(
        spark.range(n_rows).repartition(3), "count(*) AS n"
    )
    assert metrics["n"] == df.count() == n_rows
