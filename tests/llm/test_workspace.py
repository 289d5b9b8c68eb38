from pathlib import Path

import pytest

from logsieve.llm.workspace import Workspace, scratch


def test_discard_only_deletes_tables_written_by_same_instance(spark, tmp_path):
    existing_table = Workspace(spark, str(tmp_path)).save(spark.range(3), "numbers")
    workspace = Workspace(spark, str(tmp_path))
    workspace.discard(existing_table, workspace.save(spark.range(3), "numbers"), "..")
    assert [path.name for path in tmp_path.iterdir()] == [existing_table]


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch(spark, "trial") as workspace:
        assert workspace.table(spark.range(3), "numbers").count() == 3
        raise ZeroDivisionError
    assert workspace.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert list(Path(workspace.folder).iterdir()) == []
