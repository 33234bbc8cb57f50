"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from epitally import Caseload
from epitally.catalog import get_named_queries
from epitally.models.queries import positive_nowcast
from epitally.operators import joins
from epitally.operators.near import blocked_fuzzy_join
from epitally.operators.ranking import first_per_group
from epitally.reports.queries import cases_by_date

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SPLIT_SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
BATCH_QUERIES = get_named_queries("plans", "reports", "audits")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_products(spark, sample, name):
    plan = get_executed_plan(BATCH_QUERIES[name](spark, sample))
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )
    filters = "".join(re.findall(r"- Filter .*", plan))
    assert "NONE DET" not in filters, "the lab classification was pasted into a filter"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    read_schemas = "".join(
        re.findall(r"ReadSchema: .*", get_executed_plan(cases_by_date(spark, sample)))
    )
    assert "specimen_received_date" in read_schemas
    assert not re.findall(
        r"\b(address|race|result_date|dt_lab_result|performing_facility_id|loaded_at):",
        read_schemas,
    )
    assert "LessThan(loaded_at" in get_executed_plan(positive_nowcast(spark, sample))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_supports_aqe_skew_join(spark, configure, how):
    configure(SPLIT_SMALL_PARTITIONS | NO_BROADCAST)
    df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = joins.lookup_join(
        df,
        spark.range(0, 90_000, 50).groupBy(expr("id * 2 AS key")).count(),
        ["key"],
        how,
    )
    agg_df = joined_df.agg(F.max(xxhash64("*")))
    agg_df.collect()
    assert "skew=true" in get_executed_plan(agg_df)


def test_skewed_registry_incident_triggers_aqe_skew_join(spark, sample, configure):
    configure(SPLIT_SMALL_PARTITIONS)
    registry_df = spark.range(90_000, numPartitions=6).selectExpr(
        *(
            "if(id % 3 = 0, 0, id) AS incident_id",
            "md5(string(id)) AS r_status",
            "'X' AS disease",
        ),
        *("date(NULL) AS lab_collection_date", "date(NULL) AS lab_result_date"),
    )
    agg_df = (
        Caseload(registry_df, Caseload.read(spark, sample).labs)
        .incident_tally()
        .agg(F.max("case_status"))
    )
    agg_df.collect()
    assert "skew=true" in get_executed_plan(agg_df)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    right = spark.range(32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = joins.salted_join(
        spark.range(32_000).toDF("key"), right, "key", rows_per_slice=500
    )
    hot_key_counts = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(expr("count_if(key = 0)"))
        .collect()
    ]
    assert sum(hot_key_counts) == 16_000
    assert max(hot_key_counts) <= 4_000


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(200, 90_000), (3_000, 3_000), (500_000, 0)]
)
def test_salted_join_distributes_fanout_from_single_partition_inputs(
    spark, configure, n_left, n_right
):
    configure({"spark.sql.shuffle.partitions": "16"})
    left, right = (
        spark.range(n, numPartitions=1).selectExpr("least(id, 0) AS key")
        for n in (n_left, n_right)
    )
    partition_sizes = [
        row[1]
        for row in joins.salted_join(left, right, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == n_left * max(n_right, 1)
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_first_per_group_reduces_before_the_shuffle(spark):
    plan = get_executed_plan(
        first_per_group(
            spark.range(10).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_broadcast_if_small_respects_row_threshold(spark, configure):
    configure(NO_BROADCAST)
    for size, expected in (
        (joins.MAX_BROADCAST_ROWS, True),
        (joins.MAX_BROADCAST_ROWS + 1, False),
    ):
        joined_df = spark.range(9).join(
            joins.broadcast_if_small(spark.range(3), size), "id"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) is expected


def test_many_to_many_incident_join_avoids_row_explosion(spark):
    n = 200_000
    registry_df = spark.range(n).selectExpr(
        *(
            "1L AS incident_id",
            "'A' AS first_name",
            "'B' AS last_name",
            "date(NULL) AS dob",
            "'X' AS disease",
        ),
        *(
            "'Confirmed' AS r_status",
            "date(NULL) AS lab_collection_date",
            "date(NULL) AS lab_result_date",
        ),
    )
    labs_df = spark.range(n).selectExpr(
        *(
            "1L AS incident_id",
            "'Negative' AS lab_status",
            "string(id) AS performing_lab",
        ),
        *(
            "date_from_unix_date(id) AS elr_lab_collect",
            "date_from_unix_date(-id) AS elr_result_date",
        ),
    )
    caseload = Caseload(registry_df, labs_df)
    assert caseload.people().first().n_positive == n * n
    assert caseload.line_list().first().performing_lab == "0"


def test_blocked_fuzzy_join_avoids_pairwise_comparison_in_large_block(spark):
    names_df = spark.range(40_000).selectExpr(
        "1 AS block", "left(md5(string(id)), 9) AS text"
    )
    typos_df = names_df.selectExpr("block", "overlay(text, '_', 4) AS text")
    assert (
        blocked_fuzzy_join(typos_df, names_df, ["block"]).where("distance = 1").count()
        >= 40_000
    )


def test_bloom_filter_has_bounded_broadcast_size_and_no_false_negatives(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    broadcast_sizes = []
    for size in (2_000_000, 4_000_000):
        filtered_df = joins.build_bloom_filter(spark.range(size), ["id"])(
            spark.range(0, size, 1000)
        )
        assert sorted(row.id for row in filtered_df.collect()) == list(
            range(0, size, 1000)
        )
        plan_node = filtered_df._jdf.queryExecution().executedPlan()
        while plan_node.nodeName() != "BroadcastExchange":
            plan_node = plan_node.children().last()
        broadcast_sizes.append(plan_node.metrics().apply("dataSize").value())
    assert 0 < broadcast_sizes[1] <= 1.1 * broadcast_sizes[0]
