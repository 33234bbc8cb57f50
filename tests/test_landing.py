"""Tests for feed file validation and ingestion. All files built here are synthetic; some are deliberately corrupt."""

import csv
import os
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from epitally.jobs.queries import files_to_dashboard_job
from epitally.schemas import FEEDS, LABS, REGISTRY, SCREENING
from epitally.sources import decoding, large_files, queries, stored
from epitally.sources.landing import MAX_FILE_BYTES, FeedStore, read_landing_folder
from epitally.sources.tables import Tables
from tests import worked_example
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_delimited_bytes,
    make_df,
    inject_crash,
    write_tables,
)
from tests.workbooks import DATE_STYLE, table_workbook, text_cell, text_row, workbook


def with_file_ids(*files):
    columns = ("feed", "file_name", "file_bytes")
    return [
        {"file_id": file_id, **dict(zip(columns, file))}
        for file_id, file in enumerate(files)
    ]


def test_file_validation_verdicts(spark, tmp_path):
    labs = to_delimited_bytes(LABS.columns, {"results": "a\nb"}, [], ["short"], [" "])
    workbook_bytes = workbook(text_row(*SCREENING.columns), "", text_row("S1"))
    uppercase_header = [
        f" {name.upper().replace('_', ' ')}" for name in reversed(LABS.columns)
    ]
    cases = [
        (("labs", "a.csv", b"same"), ("unsupported", None, None)),
        (("other", "a.tsv", labs), ("unsupported", None, None)),
        (("labs", "tsv", b"x"), ("unsupported", None, None)),
        (("labs", "a.tsv", b"same"), ("repeat", None, None)),
        (("labs", "a.tsv", labs), ("ok", None, 3)),
        (("labs", "b.tsv", labs), ("repeat", None, None)),
        (
            (
                "labs",
                "c.tsv",
                b"\xef\xbb\xbf\r\n" + to_delimited_bytes([*uppercase_header, "extra"]),
            ),
            ("ok", None, 0),
        ),
        (
            ("labs", "d.tsv", to_delimited_bytes(LABS.columns[2:])),
            ("missing_columns", "dt_create,incident_id", None),
        ),
        (("labs", "e.tsv", b""), ("unreadable", None, None)),
        (("labs", "f.tsv", b""), ("repeat", None, None)),
        (("registry", "f.tsv", b""), ("unreadable", None, None)),
        (("labs", "g.tsv", b"\n\r\n"), ("unreadable", None, None)),
        (("labs", "h.tsv", labs.decode().encode("utf-16")), ("unreadable", None, None)),
        (
            ("labs", "i.tsv", labs.decode().encode("utf-16-be")),
            ("unreadable", None, None),
        ),
        (("labs", "j.tsv", labs + b"x\n" * 9000 + b"\xe9"), ("unreadable", None, None)),
        (("labs", "k.tsv", labs + b'"cut off'), ("unreadable", None, None)),
        (("screening", "a.xlsx", workbook_bytes), ("ok", None, 1)),
        (("screening", "b.xlsx", workbook_bytes[:-90]), ("unreadable", None, None)),
        (("screening", "c.xlsx", workbook("")), ("unreadable", None, None)),
        (
            ("screening", "d.xlsx", workbook('<c t="s"><v>9</v></c>')),
            ("unreadable", None, None),
        ),
    ]
    tables_dir = write_tables(
        tmp_path, feed_files=with_file_ids(*(file for file, _ in cases))
    )
    expected = [
        (file_id, *file[:2], *verdict) for file_id, (file, verdict) in enumerate(cases)
    ]
    assert_same_rows(queries.validate_feed_files(spark, tables_dir), expected)


def test_corrupt_workbooks_do_not_crash_validation(spark, tmp_path):
    rng, files = Random(2), []
    for _ in range(1500):
        content = bytearray(workbook(text_row(*SCREENING.columns), text_row("S1")))
        content[rng.randrange(len(content))] = rng.randrange(256)
        files.append(("screening", "a.xlsx", bytes(content)))
    assert (
        queries.validate_feed_files(
            spark, write_tables(tmp_path, feed_files=with_file_ids(*files))
        ).count()
        == 1500
    )


def test_registry_records_are_loaded_or_quarantined(spark, tmp_path):
    header = ["zip", *sorted(set(REGISTRY.columns) - {"zip"}), "ZIP"]
    content = to_delimited_bytes(
        header,
        {
            "incident_id": " 007 ",
            "zip": "01001",
            "ZIP": "second",
            "address": ' "a"\tb\r\nc\\ ',
            "sex": "NA",
        },
        {"incident_id": "1x"},
        {"incident_id": "1" * 19},
        {"incident_id": "1\n"},
        {"person_id": "1"},
        {"incident_id": "2", "person_id": "-2"},
        ["too", "few"],
        ["1"] * (len(header) + 1),
        {"incident_id": "9" * 18, "person_id": "3"},
        quoting=csv.QUOTE_ALL,
    )
    tables_dir = write_tables(
        tmp_path,
        feed_files=with_file_ids(
            ("registry", "a.tsv", content), ("registry", "b.tsv", b"")
        ),
    )
    loaded_df = queries.ingest_registry_exports(spark, tables_dir, f"{tmp_path}/store")
    assert_same_rows(
        loaded_df.select(
            "record_no", "incident_id", "person_id", "zip", "address", "sex"
        ),
        [
            (1, 7, None, "01001", '"a"\tb\r\nc\\', None),
            (9, 10**18 - 1, 3, None, None, None),
        ],
    )
    reasons = [*["bad_incident_id"] * 4, "bad_person_id", "field_count", "field_count"]
    quarantine = FeedStore(spark, f"{tmp_path}/store").quarantine()
    assert_same_rows(
        quarantine.select("file_id", "record_no", "reason"),
        [
            (1, None, "unreadable"),
            *((0, record_no, reason) for record_no, reason in enumerate(reasons, 2)),
        ],
    )
    assert quarantine.filter("record_no = 7").first().fields == ["too", "few"]
    assert_same_rows(
        queries.feed_quarantine(spark, tables_dir).drop("feed", "file_name"),
        [
            (0, "bad_incident_id", 4, 2),
            (0, "bad_person_id", 1, 6),
            (0, "field_count", 2, 7),
        ]
        + [(1, "unreadable", 0, None)],
    )


def test_ingests_each_screening_format(spark, tmp_path):
    record = {"participant_id": " S1\t", "age": " NA", "zipcode": "NA"}
    cells = (
        text_cell(" S1 ")
        + f'<c r="D2" s="{DATE_STYLE}"><v>29222</v></c><c r="J2"><v>1001</v></c>'
    )
    files = [
        (
            "screening",
            "a.csv",
            to_delimited_bytes(SCREENING.columns, record, delimiter=","),
        ),
        (
            "screening",
            "a.tsv",
            to_delimited_bytes(SCREENING.columns, record, lineterminator="\n"),
        ),
        (
            "screening",
            "a.txt",
            to_delimited_bytes(SCREENING.columns, record, delimiter="|"),
        ),
        (
            "screening",
            "a.xlsx",
            workbook(text_row(*SCREENING.columns), cells + text_cell("beyond", "Z2")),
        ),
    ]
    tables_dir = write_tables(tmp_path, feed_files=with_file_ids(*files))
    columns = ("file_id", "participant_id", "customer_birth_date", "age", "zipcode")
    assert_same_rows(
        queries.ingest_screening_delimited(spark, tables_dir).select(*columns),
        [
            (0, "S1", None, None, None),
            (1, "S1", None, None, None),
            (2, " S1\t", None, " NA", None),
        ],
    )
    workbook_df = queries.ingest_screening_workbooks(spark, tables_dir)
    assert_same_rows(
        workbook_df.select(*columns), [(3, "S1", "1980-01-02", None, "1001")]
    )


def test_long_files_and_fields_are_not_truncated(spark, tmp_path):
    records = [
        {"incident_id": n, "results": "r" * (300_000 if n == 1 else 1)}
        for n in range(1, 2501)
    ]
    store = FeedStore(spark, str(tmp_path), [LABS])
    store.load(
        make_df(
            spark,
            "feed_files",
            with_file_ids(
                ("labs", "a.tsv", to_delimited_bytes(LABS.columns, *records))
            ),
        )
    )
    expected = [(record["incident_id"], *record.values()) for record in records]
    assert_same_rows(
        store.records(LABS).select("record_no", "incident_id", "results"), expected
    )
    assert_same_rows(store.manifest().select("n_records"), [(2500,)])


def test_files_are_loaded_exactly_once_across_reruns_and_crashes(spark, tmp_path):
    file_1, file_2 = (
        ("labs", "a.tsv", to_delimited_bytes(LABS.columns, *[{"incident_id": n}] * 2))
        for n in (1, 2)
    )
    initial_df, full_df = (
        make_df(spark, "feed_files", with_file_ids(*files))
        for files in ([file_1], [file_1, file_2, file_1])
    )
    store = FeedStore(spark, str(tmp_path), [LABS])
    store.load(initial_df)
    with pytest.raises(SimulatedCrash), inject_crash(stored, "create_marker"):
        store.load(full_df)
    assert store.records(LABS).count() == 2

    store.load(full_df)
    store.load(full_df)
    assert len(store.commits()) == 2
    assert_same_rows(
        store.records(LABS).select("file_id", "incident_id"), [(0, 1), (1, 2)] * 2
    )
    assert_same_rows(
        store.manifest().select("file_id", "verdict"),
        [(0, "ok"), (1, "ok"), (2, "repeat")],
    )


def reference_split(text: str, delimiter: str) -> list[list[str]]:
    records, fields = [], []
    for quoted, unquoted, terminator in re.findall(
        rf'(?:"((?:[^"]|"")*)"|([^{delimiter}\r\n]*))([{delimiter}]|\r?\n|\Z)', text
    ):
        fields.append(quoted.replace('""', '"') or unquoted)
        if terminator != delimiter:
            records = records + [fields] * (fields != [""])
            fields = []
    return records


def test_sample_ingestion_matches_reference_parser(spark, sample, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    store.load(Tables(spark, sample)["feed_files"])
    files = sorted(
        pq.read_table(f"{sample}/feed_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )
    workbook_ids = {
        file["file_id"] for file in files if file["file_name"].endswith(".xlsx")
    }

    for feed in FEEDS:
        expected, seen = [], set()
        for file in (
            file
            for file in files
            if file["feed"] == feed.name and file["file_id"] not in workbook_ids
        ):
            content, delimiter = (
                file["file_bytes"],
                {"csv": ",", "tsv": "\t", "txt": "|"}[file["file_name"][-3:]],
            )
            if content in seen or not content or content.startswith(b"\xff\xfe"):
                continue
            seen.add(content)
            header, *records = reference_split(content.decode("utf-8-sig"), delimiter)
            header = [re.sub("[ _]", "", name).lower() for name in header]
            if not {name.replace("_", "") for name in feed.columns} <= set(header):
                continue
            for record_no, record in enumerate(records, 1):
                if len(record) != len(header):
                    continue
                values = [
                    record[header.index(name.replace("_", ""))] for name in feed.columns
                ]
                values = [
                    value if delimiter == "|" else value.strip(" \t")
                    for value in values
                ]
                values = [None if value in ("", "NA") else value for value in values]
                ids, other_values = values[: len(feed.ids)], values[len(feed.ids) :]
                if all(re.fullmatch("[0-9]{1,18}", i) for i in ids if i) and (
                    feed != REGISTRY or ids[0]
                ):
                    expected.append(
                        (
                            file["file_id"],
                            record_no,
                            *(i and int(i) for i in ids),
                            *other_values,
                        )
                    )
        assert expected
        assert_same_rows(
            [
                row
                for row in store.records(feed).collect()
                if row.file_id not in workbook_ids
            ],
            expected,
        )

    record_keys = (
        store.quarantine().dropna(subset="record_no").select("file_id", "record_no")
    )
    for feed in FEEDS:
        record_keys = record_keys.union(
            store.records(feed).select("file_id", "record_no")
        )
    record_counts = (
        store.manifest()
        .filter("verdict = 'ok'")
        .select("file_id", "n_records")
        .collect()
    )
    assert_same_rows(
        record_keys,
        [
            (file_id, i + 1)
            for file_id, n_records in record_counts
            for i in range(n_records)
        ],
    )


def test_dashboard_handles_split_duplicate_and_corrupt_files(spark, tmp_path):
    tables = worked_example.TABLES
    files = [("registry", "broken.tsv", b"\xff\xfe")]
    for feed in (REGISTRY, LABS):
        rows = tables[f"{feed.name}_raw"]
        files += [
            (
                feed.name,
                "part.tsv",
                to_delimited_bytes(feed.columns, *rows[i::3], ["stray"]),
            )
            for i in (0, 1, 2, 2)
        ]
    screening_rows = tables["screening_raw"]
    files.append(
        ("screening", "a.xlsx", table_workbook(SCREENING.columns, screening_rows[::2]))
    )
    files.append(
        (
            "screening",
            "a.txt",
            to_delimited_bytes(SCREENING.columns, *screening_rows[1::2], delimiter="|"),
        )
    )
    tables_dir = write_tables(
        tmp_path,
        feed_files=with_file_ids(*files),
        area_cities=tables["area_cities"],
        area_zips=tables["area_zips"],
    )

    published_df = files_to_dashboard_job(spark, tables_dir, f"{tmp_path}/out")
    assert_same_rows(
        published_df,
        [day + worked_example.TURNAROUND for day in worked_example.CASES_BY_DATE],
    )
    assert spark.read.parquet(f"{tmp_path}/out/screening/review").count() == 3
    assert FeedStore(spark, f"{tmp_path}/out/feeds").quarantine().count() == 9


def test_bare_carriage_return_does_not_terminate_record(spark, tmp_path):
    records = (
        {"incident_id": 1, "results": "a~b"},
        {"incident_id": 2, "results": 'c"\rd'},
    )
    store = FeedStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            "feed_files",
            with_file_ids(
                (
                    "labs",
                    "a.tsv",
                    to_delimited_bytes(LABS.columns, *records).replace(b"~", b"\r"),
                )
            ),
        )
    )
    assert_same_rows(
        store.records(LABS).select("record_no", "results"), [(1, "a\rb"), (2, 'c"\rd')]
    )


def test_file_exceeding_chunk_buffer_is_read_in_two_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decoding, "_CHUNKS_HELD", 1)
    content = to_delimited_bytes(
        LABS.columns, *({"incident_id": n} for n in range(1, 2501))
    )
    store = FeedStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            "feed_files",
            with_file_ids(
                ("labs", "a.tsv", content), ("labs", "b.tsv", content + b"\xe9")
            ),
        )
    )
    assert_same_rows(
        store.records(LABS).select("record_no", "incident_id"),
        [(n, n) for n in range(1, 2501)],
    )


def test_landed_files_are_recorded_in_manifest_and_not_reread(
    spark, tmp_path, configure
):
    def make_labs_tsv(n_records):
        return to_delimited_bytes(
            LABS.columns, *({"incident_id": n} for n in range(n_records))
        )

    (labs_dir := tmp_path / "in" / "labs").mkdir(parents=True)
    initial_files = {
        "old.tsv": make_labs_tsv(50),
        "empty.tsv": b"",
        "_a.tsv": make_labs_tsv(1),
        "big.tsv": make_labs_tsv(900),
    }
    for name, content in initial_files.items():
        (labs_dir / name).write_bytes(content)
        os.utime(labs_dir / name, (1e9, 1e9))
    store = FeedStore(spark, f"{tmp_path}/store")
    store.load(read_landing_folder(spark, f"{tmp_path}/in", max_file_bytes=5_000))

    # Lower the size limit so that Spark fails if it rereads the old file's contents.
    configure({"spark.sql.sources.binaryFile.maxLength": "500"})
    (labs_dir / "new one.tsv").write_bytes(make_labs_tsv(2))
    store.load(read_landing_folder(spark, f"{tmp_path}/in", max_file_bytes=5_000))
    verdicts = {
        "old.tsv": "ok",
        "new one.tsv": "ok",
        "empty.tsv": "unreadable",
        "_a.tsv": "hidden_name",
        "big.tsv": "ok",
    }
    assert_same_rows(store.manifest().select("file_name", "verdict"), verdicts.items())
    assert store.records(LABS).count() == 952


def test_incremental_load_reads_only_new_files_regardless_of_mtime(
    spark, tmp_path, configure
):
    def write_labs_file(name, n_records, mtime):
        (labs_dir / name).write_bytes(
            to_delimited_bytes(
                LABS.columns, *({"incident_id": n} for n in range(n_records))
            )
        )
        os.utime(labs_dir / name, (mtime, mtime))

    (labs_dir := tmp_path / "in" / "labs").mkdir(parents=True)
    store = FeedStore(spark, f"{tmp_path}/store", [LABS])
    write_labs_file("old.tsv", 50, 1e9)
    store.load(read_landing_folder(spark, f"{tmp_path}/in"))

    # Lower the size limit so that Spark fails if it rereads the old file's contents.
    configure({"spark.sql.sources.binaryFile.maxLength": "500"})
    for name, n_records, mtime in [
        ("earlier.tsv", 1, 9e8),
        ("same time.tsv", 2, 1e9),
        ("later.tsv", 3, 11e8),
    ]:
        write_labs_file(name, n_records, mtime)
    store.load(read_landing_folder(spark, f"{tmp_path}/in"))
    assert store.records(LABS).count() == 56


def test_incremental_load_records_empty_and_hidden_files_in_manifest(spark, tmp_path):
    (labs_dir := tmp_path / "in" / "labs").mkdir(parents=True)
    store = FeedStore(spark, f"{tmp_path}/store", [LABS])
    for files in (
        {"a.tsv": to_delimited_bytes(LABS.columns)},
        {"empty.tsv": b"", "_b.tsv": b"x"},
        {},
    ):
        for name, content in files.items():
            (labs_dir / name).write_bytes(content)
        store.load(read_landing_folder(spark, f"{tmp_path}/in"))
    verdicts = {"a.tsv": "ok", "empty.tsv": "unreadable", "_b.tsv": "hidden_name"}
    assert_same_rows(store.manifest().select("file_name", "verdict"), verdicts.items())
    assert len(store.commits()) == 2


def test_chunked_load_of_large_text_files_matches_whole_file_load(
    spark, tmp_path, configure, monkeypatch
):
    reports = [
        {"incident_id": n, "results": f'é\r\n"{n}"' if n % 3 else "plain"}
        for n in range(300)
    ]
    readable_tsv = to_delimited_bytes(
        LABS.columns,
        *reports[:200],
        ["ragged"],
        [],
        {"incident_id": "x"},
        *reports[200:],
    )
    screening_rows = [{"participant_id": f"S{n}", "age": "1|2"} for n in range(100)]
    files = {
        "labs/a [1] 100%.tsv": b"\xef\xbb\xbf" + readable_tsv,
        "labs/b.tsv": readable_tsv,
        "labs/b again.tsv": readable_tsv,
        "labs/stray byte.tsv": readable_tsv + b"\xe9\r\n",
        "labs/unclosed.tsv": readable_tsv + b'"a',
        "labs/narrow.tsv": to_delimited_bytes(LABS.columns[1:], *reports),
        "labs/no records.tsv": to_delimited_bytes(LABS.columns),
        "labs/blank.tsv": b"\n" * 200,
        "labs/small.tsv": b"x",
        "labs/other.csv": readable_tsv + b"\n",
        "screening/a.txt": to_delimited_bytes(
            SCREENING.columns, *screening_rows, delimiter="|"
        ),
        "screening/a.xlsx": table_workbook(SCREENING.columns, []),
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    configure({"spark.sql.files.maxPartitionBytes": "6000"})
    monkeypatch.setattr(large_files, "_RECORDS_PER_PART", 70)
    whole_file_store, chunked_store = (
        FeedStore(spark, f"{tmp_path}/{name}", [LABS, SCREENING])
        for name in ("whole", "in_parts")
    )
    for store, max_file_bytes in [
        (whole_file_store, MAX_FILE_BYTES),
        (chunked_store, 100),
    ]:
        store.load(read_landing_folder(spark, f"{tmp_path}/in", max_file_bytes))

    def read_outputs(store):
        text_file_filter = "file_name != 'a.xlsx'"
        manifest = store.manifest().filter(text_file_filter).drop("digest")
        quarantine = (
            store.quarantine()
            .filter(text_file_filter)
            .selectExpr("* EXCEPT (fields)", "to_json(fields)")
        )
        return manifest, quarantine, store.records(LABS), store.records(SCREENING)

    for actual, expected in zip(
        read_outputs(chunked_store), read_outputs(whole_file_store)
    ):
        assert_same_rows(actual, expected)
    assert chunked_store.records(LABS).count() == 600
    assert (
        chunked_store.manifest().filter("file_name = 'a.xlsx'").first().verdict
        == "too_large"
    )
