"""Tests for CSV exports, using Python's csv module as a reference. Malformed files are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest

from marksdue.errors import NoInputError, ReportExistsError
from marksdue.plans import deliveries, ingest
from marksdue.plans.area import get_run_log
from marksdue.schemas import EXPORT_COLUMNS, EXPORT_HEADERS
from marksdue.sinks.reports import ReportFolder
from marksdue.sources.csv_exports import parse_csv_exports
from marksdue.sources.feeds import get_expected_files
from marksdue.sources.open_schema import union_files
from tests.samples import (
    EXAMPLE_ROWS,
    LAST_WEEK,
    MONTH,
    TODAY,
    to_csv_text,
    build_export_grid,
    row,
)
from tests.support import make_input_df, lay_out, settings, collect_tuples


def build_export_csv(*rows):
    return to_csv_text(build_export_grid(rows))


def make_export_files_df(spark, *csv_texts):
    files = [
        (i, 1, TODAY, f"Pending {i}.csv", text) for i, text in enumerate(csv_texts)
    ]
    return make_input_df(spark, "export_files", files)


def parse_csv_reference(text):
    _, header, *records = csv.reader(
        io.StringIO(text.removeprefix("\ufeff"), newline="")
    )
    for record in records:
        cells = dict(reversed(list(zip(header, record))))
        values = [cells.get(name) or None for name in EXPORT_HEADERS.values()]
        if any(values):
            yield values


def test_parser_matches_python_csv_on_fuzzed_input(spark):
    rng = random.Random(1)
    tokens = ["a", "007", " ", ",", ",", '"', '""', "\n", "\r\n", "\\", "é", "\u2028"]
    banners = ["banner", "", '\ufeff"two\nlines, quoted"']
    headers = ["Teacher,Code,Date", '"Code",,Teacher,Code', "Room,teacher,Date"]
    csv_texts = [
        f"{rng.choice(banners)}\n{rng.choice(headers)}\r\n"
        + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    parsed_df = parse_csv_exports(make_export_files_df(spark, *csv_texts)).orderBy(
        "file_id", "line_no"
    )
    assert collect_tuples(parsed_df, "file_id", "line_no", *EXPORT_COLUMNS) == [
        (file_id, line_no, *values)
        for file_id, text in enumerate(csv_texts)
        for line_no, values in enumerate(parse_csv_reference(text), 1)
    ]


def test_large_field_and_file_are_not_truncated(spark):
    long_name = 'line "one",\n' * 100_000
    text = build_export_csv(*[row("ada")] * 50_000, row(long_name))
    parsed_df = parse_csv_exports(make_export_files_df(spark, text)).filter(
        "line_no >= 50000"
    )
    assert collect_tuples(parsed_df, "line_no", "teacher") == [
        (50_000, "ada"),
        (50_001, long_name),
    ]


def test_reads_only_exports_directly_under_snapshot_folders(spark, tmp_path, out):
    paths = [
        "7/2024-03-24/Pending A (1) 50%+.csv",
        "2024-03-17/Pending.csv",
        "7/2024-03-24/pending b.csv",
        "7/2024-03-24/output.csv",
        "7/2024-03-24/Pending/Pending C.csv",
        "7/someday/Pending D.csv",
    ]
    root = lay_out(
        tmp_path / "down loads", {path: build_export_csv(row(path)) for path in paths}
    )
    ingested_df = ingest.ingest_export_files(spark, "", out, root).orderBy("site_id")
    assert collect_tuples(ingested_df, "site_id", "snapshot_date", "teacher") == [
        (0, LAST_WEEK, paths[1]),
        (7, TODAY, paths[0]),
    ]


def test_loading_one_snapshot_skips_unrelated_files(spark, tmp_path, out):
    text = build_export_csv(row("ada"))
    file_name = "Pending é+%41.csv"
    unrelated_paths = [f"1/{LAST_WEEK}/Pending.csv", f"1/{TODAY}/output.csv"]
    files = {f"1/{TODAY}/{file_name}": text, **dict.fromkeys(unrelated_paths, text * 2)}
    root = lay_out(tmp_path / "été + 50%", files)
    # The unrelated files exceed maxLength, so reading any of them would fail the job.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": len(text)}):
        ingested_df = ingest.raw_export_from_files(spark, "", out, root, TODAY)
    assert collect_tuples(ingested_df, "snapshot_date", "file_name", "teacher") == [
        (TODAY, file_name, "ada")
    ]


def test_loading_fails_without_a_matching_file(spark, tmp_path, out):
    root = lay_out(tmp_path / "downloads", {"2024-03-24/notes.csv": "x"})
    with pytest.raises(NoInputError, match="Pending"):
        ingest.ingest_export_files(spark, "", out, root)
    with pytest.raises(NoInputError, match="no folder"):
        ingest.ingest_export_files(spark, "", out, f"{root}/absent")


def test_reloading_snapshot_overwrites_only_its_partition(spark, out):
    def load_snapshots(csv_by_date):
        files = [
            (i, 1, snapshot, "Pending.csv", csv_by_date[snapshot])
            for i, snapshot in enumerate(csv_by_date)
        ]
        table = ingest.load_csv_exports(
            make_input_df(spark, "export_files", files), out
        )
        return sorted(collect_tuples(table.read(), "snapshot_date", "teacher"))

    load_snapshots(
        {
            LAST_WEEK: build_export_csv(row("ada")),
            TODAY: build_export_csv(row("bo"), row("cy")),
        }
    )
    assert load_snapshots({TODAY: build_export_csv(row("dee"))}) == [
        (LAST_WEEK, "ada"),
        (TODAY, "dee"),
    ]
    assert load_snapshots({TODAY: build_export_csv()}) == [(LAST_WEEK, "ada")]


def test_area_report_from_files_logs_runs_without_exports(spark, tables, tmp_path, out):
    root = lay_out(
        tmp_path / "downloads",
        {f"{TODAY}/Pending.csv": build_export_csv(*EXAMPLE_ROWS)},
    )
    data_dir = tables(report_runs=[(LAST_WEEK, MONTH), (TODAY, MONTH)])
    deliveries.area_report_from_files(spark, data_dir, out, root)
    folder = ReportFolder(spark, out)
    assert folder.read(TODAY, "All Area").count() == 7
    assert get_run_log(folder).latest() == {
        str(LAST_WEEK): "no_export",
        str(TODAY): "published",
    }
    with pytest.raises(ReportExistsError):
        deliveries.area_report_from_files(spark, data_dir, out, root)


def test_branch_report_from_files_records_incomplete_folders(spark, tables, out):
    file_names = get_expected_files("csv")
    files = [
        (1, TODAY, name, build_export_csv(row("ada lane"))) for name in file_names[:3]
    ]
    files += [(1, TODAY, file_names[3], "")]
    files += [
        (2, TODAY, name, build_export_csv(row("c diaz"))) for name in file_names[:2]
    ]
    data_dir = tables(export_files=[(i, *file) for i, file in enumerate(files)])
    summary_df = deliveries.branch_report_from_files(spark, data_dir, out)
    assert collect_tuples(summary_df) == [(TODAY, "North Quay", "NQ", 2)]
    assert ReportFolder(spark, out).read(TODAY, "NQ").count() == 2
    skipped_df = deliveries.get_skipped_folders_table(spark, out).read()
    assert collect_tuples(skipped_df) == [(2, TODAY, "|".join(file_names[2:]))]


def test_union_files_keeps_all_columns_and_infers_types(spark):
    union_df = union_files(
        make_export_files_df(
            spark,
            "banner\nCode,Seats,Date,Paid\n007,12,03/04/2024,true\n,,,\n8,-3,31/01/2024,FALSE\n",
            "banner\nFee,Code,Code,,Seen\n1.5,9,x,y,2024-01-05 17:30\n2,,,,2024-01-06\n",
        )
    ).orderBy("file_id", "line_no")
    actual = union_df.drop("file_id", "site_id", "snapshot_date").toArrow().to_pydict()
    assert actual == {
        "line_no": [1, 2, 1, 2],
        "code": ["007", "8", "9", None],
        "code_2": [None, None, "x", None],
        "date": [date(2024, 4, 3), date(2024, 1, 31), None, None],
        "fee": [None, None, 1.5, 2.0],
        "paid": [True, False, None, None],
        "seats": [12, -3, None, None],
        "seen": [None, None, datetime(2024, 1, 5, 17, 30), datetime(2024, 1, 6)],
        "unnamed": [None, None, "y", None],
        "misfits": [None] * 4,
    }


def test_union_files_preserves_unparseable_values_and_extra_fields(spark):
    union_df = union_files(
        make_export_files_df(
            spark, "banner\nDate\n" + "2024-01-05\n" * 30 + "TBC,extra\n"
        )
    )
    [(parsed_date, rescued_json)] = collect_tuples(
        union_df.filter("misfits IS NOT NULL"), "date", "misfits"
    )
    assert (parsed_date, json.loads(rescued_json)) == (
        None,
        {"date": "TBC", "_surplus": ["extra"]},
    )
