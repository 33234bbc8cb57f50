"""Test that overwriting an output never loses the previous version."""

import pytest
from pyspark.errors import PySparkException

from epitally.sources.delimited import read_text, write_text
from epitally.sources.storage import save_and_reload
from tests.support import assert_same_rows


def test_overwrite_backs_up_previous_table_and_can_read_from_it(spark, tmp_path):
    path = str(tmp_path / "table")
    updated_df = save_and_reload(
        save_and_reload(spark.range(2), path).selectExpr("id + 10 AS id"), path
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_same_rows(updated_df, [(10,), (11,)])
    assert_same_rows(spark.read.parquet(str(backup_dir)), [(0,), (1,)])


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path, df = str(tmp_path / "audit"), spark.range(2)
    write_text(df, path)
    with pytest.raises(PySparkException):
        write_text(df.selectExpr("if(id = 1, raise_error('stopped'), id) AS id"), path)
    assert_same_rows(read_text(spark, path, df.schema), [(0,), (1,)])


@pytest.mark.parametrize("name", ["notes", "notes/plan.txt"])
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / "notes" / "plan.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        save_and_reload(spark.range(1), str(tmp_path / name))
    assert unrelated_file.read_text() == "keep me"
