"""Test that streaming jobs match their batch equivalents across restarts and a pre-commit failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epitally.cli import main
from epitally.schemas import LABS, REGISTRY, SCREENING
from epitally.sources import stored
from epitally.sources.tables import Tables
from epitally.sql import build_statement
from epitally.streaming.base import read_feed_stream
from epitally.streaming.cases import IncidentLabPairs
from epitally.streaming.labs import (
    CleanLabs,
    DistinctLabReports,
    LabDailyCounts,
    PositiveAlerts,
)
from epitally.streaming.screening import ScreeningIntake
from tests.support import assert_matches_sql, connect_duckdb, inject_crash

N_PARTS = 3


class DeliverySimulator:
    """Deliver raw tables in three interleaved parts, out of time order, and run a streaming job on them."""

    def __init__(self, spark, tables: str, work_dir: Path, kind, feeds, *static_inputs):
        self.spark = spark
        self.tables = tables
        self.folder = work_dir
        self.kind = kind
        self.feeds = feeds
        self.standing_inputs = static_inputs

    def land(self, part: int) -> None:
        for feed in self.feeds:
            raw_table = pq.read_table(f"{self.tables}/{feed.name}_raw.parquet")
            (self.folder / feed.name).mkdir(exist_ok=True)
            pq.write_table(
                raw_table[part::N_PARTS], self.folder / feed.name / f"{part}.parquet"
            )

    def run(self):
        job = self.kind(self.spark, f"{self.folder}/job")
        streams = (
            read_feed_stream(self.spark, f"{self.folder}/{feed.name}", feed)
            for feed in self.feeds
        )
        job.start(*streams, *self.standing_inputs).awaitTermination()
        return job

    def forget_commit(self, batch_id: int) -> None:
        """Delete the batch's checkpoint commit to simulate a crash after its output was written."""
        for marker in (self.folder / "job" / "checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            marker.unlink()

    def each_part(self):
        """Yield the job after processing each part. The second batch is processed twice."""
        for part in range(N_PARTS):
            self.land(part)
            if part == 1:
                self.run()
                self.forget_commit(part)
            yield self.run()

    def all_parts(self):
        return list(self.each_part())[-1]

    def so_far(self, sql: str) -> list[dict]:
        with connect_duckdb(self.tables) as connection:
            for feed in self.feeds:
                connection.read_parquet(
                    f"{self.folder}/{feed.name}/*.parquet"
                ).create_view(f"{feed.name}_raw")
            result = connection.sql(sql)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_clean_labs(spark, awkward, tmp_path):
    job = DeliverySimulator(spark, awkward, tmp_path, CleanLabs, [LABS]).all_parts()
    assert_matches_sql(job.read(), build_statement("arrived_labs"), awkward)


def test_resent_reports_are_deduplicated(spark, awkward, tmp_path):
    job = DeliverySimulator(
        spark, awkward, tmp_path, DistinctLabReports, [LABS]
    ).all_parts()
    assert_matches_sql(
        job.read(),
        f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({build_statement('lab_fields')})",
        awkward,
    )


def test_rocksdb_state_store_has_one_row_per_distinct_report(spark, awkward, tmp_path):
    simulator = DeliverySimulator(spark, awkward, tmp_path, DistinctLabReports, [LABS])
    for part in range(N_PARTS):
        simulator.land(part)
    job = DistinctLabReports(spark, f"{tmp_path}/job")
    query = job.start(read_feed_stream(spark, f"{tmp_path}/labs", LABS))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == job.read().count()
    assert "rocksdbSstFileSize" in state.customMetrics


def test_daily_counts_include_late_reports(spark, awkward, tmp_path):
    job = DeliverySimulator(
        spark, awkward, tmp_path, LabDailyCounts, [LABS]
    ).all_parts()
    assert_matches_sql(job.read(), build_statement("lab_daily_counts"), awkward)


def test_incidents_and_labs_join_regardless_of_arrival_order(spark, awkward, tmp_path):
    job = DeliverySimulator(
        spark, awkward, tmp_path, IncidentLabPairs, [REGISTRY, LABS]
    ).all_parts()
    assert_matches_sql(job.read(), build_statement("paired_incident_labs"), awkward)


def test_screening_intake_recovers_from_crash_between_table_commits(
    spark, awkward, tmp_path
):
    simulator = DeliverySimulator(
        spark,
        awkward,
        tmp_path,
        ScreeningIntake,
        [SCREENING],
        Tables(spark, awkward).area(),
    )
    simulator.land(0)
    with pytest.raises(StreamingQueryException), inject_crash(
        stored, "create_marker", at_call=2
    ):
        simulator.run()
    for part in (1, 2):
        simulator.land(part)
        job = simulator.run()
    assert_matches_sql(job.staged.read(), build_statement("clean_screening"), awkward)
    assert_matches_sql(job.review.read(), build_statement("address_review"), awkward)


def test_alerts_are_emitted_immediately_and_append_only(spark, awkward, tmp_path):
    simulator = DeliverySimulator(
        spark,
        awkward,
        tmp_path,
        PositiveAlerts,
        [LABS],
        Tables(spark, awkward)["registry_raw"],
    )
    seen_alerts = set()
    for job in simulator.each_part():
        alerts = job.read().collect()
        positives = {
            (lab["incident_id"], lab["performing_lab"], lab["elr_lab_collect"])
            for lab in simulator.so_far(build_statement("clean_labs"))
            if lab["lab_status"] == "Positive" and lab["incident_id"] is not None
        }
        assert sorted(alert.incident_id for alert in alerts) == sorted(
            {positive[0] for positive in positives}
        )
        assert {
            (alert.incident_id, alert.performing_lab, alert.elr_lab_collect)
            for alert in alerts
        } <= positives
        assert seen_alerts < set(alerts)
        seen_alerts = set(alerts)

    registry = simulator.so_far(build_statement("clean_registry"))
    for alert in seen_alerts:
        jurisdictions = [
            row["lhj"] for row in registry if row["incident_id"] == alert.incident_id
        ]
        assert (alert.in_registry, alert.lhj) == (
            bool(jurisdictions),
            min(filter(None, jurisdictions), default=None),
        )


def test_cli_processes_backlog_in_bounded_batches(spark, awkward, tmp_path):
    simulator = DeliverySimulator(
        spark, awkward, tmp_path, ScreeningIntake, [SCREENING]
    )
    for part in range(N_PARTS):
        simulator.land(part)
    path_args = f"--arrivals {tmp_path} --tables {awkward} --output {tmp_path}/job"
    main(f"stream screening-intake {path_args} --batch-bytes 1".split())
    job = ScreeningIntake(spark, f"{tmp_path}/job")
    assert len(job.staged.names()) == N_PARTS
    assert_matches_sql(job.staged.read(), build_statement("clean_screening"), awkward)


def test_job_sets_state_partitions_without_changing_session_conf(
    spark, awkward, tmp_path
):
    simulator = DeliverySimulator(spark, awkward, tmp_path, LabDailyCounts, [LABS])
    original_conf = spark.conf.getAll
    simulator.land(0)
    job = LabDailyCounts(spark, f"{tmp_path}/job", every="1 second", state_partitions=2)
    query = job.start(read_feed_stream(spark, f"{tmp_path}/labs", LABS))
    try:
        query.processAllAvailable()
        assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
