"""Test stored tables and the scratch directories used for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation

from epitally.operators.joins import (
    build_id_range_filter,
    observe_key_range,
    build_bloom_filter,
)
from epitally.schemas import schema
from epitally.sources import stored
from epitally.sources.storage import ScratchSpace, new_work_folder, shared_folder
from epitally.sources.stored import AppendTable, KeyedTable
from tests.support import SimulatedCrash, assert_same_rows, make_df, inject_crash

KEY_VALUE_SCHEMA = schema("key value")


def pairs(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(SimulatedCrash), inject_crash(stored, "create_marker"):
        table.append("2021-01-01", pairs(spark, ("a", "lost")))
    assert table.read().collect() == []

    table.append("2021-01-01", pairs(spark, ("a", "1")))
    table.append("2021-01-01", pairs(spark, ("a", "replayed")))
    table.append("2021-01-02", pairs(spark, ("a", "1")))
    assert_same_rows(table.read(), [("a", "1")] * 2)
    assert table.names() == ["2021-01-01", "2021-01-02"]
    assert len(table.unused_folders()) == 1


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            "../elsewhere", pairs(spark)
        )


@pytest.mark.parametrize(("compact_after", "n_superseded"), [(2, 3), (99, 0)])
def test_upsert_updates_and_deletes_by_key(
    spark, tmp_path, compact_after, n_superseded
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after)
    table.replace_all(
        "start",
        pairs(spark, *[("twice", "0"), ("kept", "0")] * 2, (None, "0"), ("gone", "0")),
    )
    table.upsert("one", pairs(spark, ("twice", "1"), (None, "1"), ("back", "1")))
    table.upsert(
        "two",
        pairs(spark, ("gone", None), ("back", None)).selectExpr(
            "*", f"true AS {table.REMOVED}"
        ),
    )
    table.upsert("three", pairs(spark, ("back", "3"), (None, "3")))
    table.upsert("one", pairs(spark, ("twice", "replayed")))
    assert_same_rows(
        table.read(),
        [("twice", "1"), ("kept", "0"), ("kept", "0"), (None, "3"), ("back", "3")],
    )
    assert len(table.unused_folders()) == n_superseded


def test_merge_writes_only_newer_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge_latest(
        "one",
        pairs(spark, ("a", "5"), ("a", None), ("b", "5"), ("c", "5"), ("d", None)),
        ["value"],
    )
    table.merge_latest(
        "two", pairs(spark, ("a", "4"), ("b", "5"), ("c", "6"), ("d", "1")), ["value"]
    )
    assert_same_rows(table.written_by("two"), [("c", "6"), ("d", "1")])
    assert_same_rows(table.read(), [("a", "5"), ("b", "5"), ("c", "6"), ("d", "1")])


def test_compaction_bounds_live_commit_count(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in range(67):
        table.append(f"batch{batch_id}", pairs(spark, ("a", str(batch_id))).coalesce(1))
        if batch_id % 11 == 0:
            table.compact("key")
    assert len(table.live_commits()) == 4
    assert_same_rows(table.read(), [("a", str(batch_id)) for batch_id in range(67)])
    assert_same_rows(table.read(table.names()), table.read())
    assert table.read_without("batch66").count() == 66


def test_id_range_filter_prunes_scan_despite_outlier_id(spark, tmp_path, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    )
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in range(8):
        table.append(f"batch{batch_id}", spark.range(batch_id, 8000, 8, 1))
    table.compact("id")
    filtered_df = build_id_range_filter(
        spark.range(7990, 8005).union(spark.range(1)), "id"
    )(table.read())
    assert_same_rows(filtered_df, [(n,) for n in (0, *range(7990, 8000))])
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 11 <= scan.metrics().apply("numOutputRows").value() < 1600


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.replace_all(
        "start", spark.range(1000).selectExpr("string(id) AS key", "'old' AS value")
    )
    table.upsert(
        "gone", pairs(spark, ("9", None)).selectExpr("*", f"true AS {table.REMOVED}")
    )
    for batch_id in range(4):
        table.upsert(
            f"batch{batch_id}",
            pairs(spark, ("0", str(batch_id)), (str(batch_id + 1), "new")),
        )
    assert [commit.name for commit in table.live_commits()] == [
        "start",
        "batch2.compacted",
        "batch3",
    ]
    assert_same_rows(
        table.read().groupBy("value").count(), [("old", 994), ("new", 4), ("3", 1)]
    )

    filtered_df = table.read(
        build_bloom_filter(
            pairs(spark, ("0", None), ("9", None), ("10", None)), ["key"]
        )
    )
    assert_same_rows(filtered_df, [("0", "3"), ("10", "old")])
    for df in (filtered_df, table.read()):
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_scratch_removes_only_its_own_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "epitally.sources.storage.shared_folder", lambda _spark: str(tmp_path)
    )
    (tmp_path / "other").touch()
    with pytest.raises(SimulatedCrash), ScratchSpace(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        raise SimulatedCrash
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first, second = (Path(new_work_folder(spark, "job")) for _ in range(2))
    assert first != second
    assert first.parent == second.parent == Path(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


@pytest.mark.parametrize(
    "part", ["id BETWEEN 10 AND 20", "id = 10", "id IS NULL", "false"]
)
def test_id_range_filter_keeps_all_ids_when_range_is_observed_on_subset(
    spark, tmp_path, part
):
    batch_df = spark.sql("SELECT explode(array(-5L, 10, 10, 20, 900, NULL)) AS id")
    observe_key_range(
        batch_df.filter(part), "id", key_range := Observation()
    ).write.parquet(f"{tmp_path}/part")
    filtered_df = build_id_range_filter(batch_df, "id", key_range)(
        spark.range(-10, 1000).union(batch_df.filter("id IS NULL"))
    )
    assert_same_rows(filtered_df, [(-5,), (10,), (20,), (900,)])
