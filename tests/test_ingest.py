"""Loading raw pages, sheets and exports. All people are made up, and broken files are broken on purpose."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_iso_time_utc
from tablemates.plans import ingest, ingest_sql
from tablemates.sources import exports
from tablemates.sources.output import OutputFolder
from tablemates.sources.pages import parse_order_pages
from tablemates.sources.sheets import parse_sheets
from tablemates.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Tables,
    assert_same_rows,
    make_df,
    rows,
    stopped_before_commit,
    make_table_df,
)


def write_files(folder, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_iso_timestamps_require_utc_offset(spark):
    same_time = [
        "2024-03-10T02:15:00Z",
        "2024-03-10T07:45+05:30",
        "2024-03-09T19:15:00,0-0700",
        "20240310T031500+01",
    ]
    expected = dict.fromkeys(same_time, datetime(2024, 3, 10, 2, 15))
    expected |= dict.fromkeys(
        ["2024-03-10T02:15:00", "2024-02-30T02:15:00Z", "2024-03-10", "now", ""]
    )
    assert (
        dict(
            rows(
                make_df(spark, text=list(expected)).select(
                    "text", parse_iso_time_utc("text")
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["order_pages_ingest", "member_snapshot_upsert", "order_table_upsert"]
)
def test_incremental_page_ingest_recovers_from_interrupted_run(
    spark, awkward, tmp_path, name
):
    tables = generate_edge_case_tables(seed=1)
    job = getattr(ingest, name)
    first_batch = Tables.write(
        tmp_path / "half", **tables | {"api_pages": tables["api_pages"][1::2]}
    )
    job(spark, first_batch.path, tmp_path / "out")
    with stopped_before_commit():
        job(spark, awkward.path, tmp_path / "out")
    assert_same_rows(
        job(spark, awkward.path, tmp_path / "out"),
        awkward.sql(getattr(ingest_sql, name.upper())),
    )
    pages = awkward.sql(
        f"SELECT page_id FROM api_pages WHERE resource = '{name.split('_')[0]}s'"
    )
    assert_same_rows(
        OutputFolder(spark, tmp_path / "out").read("loaded_pages").select("page_id"),
        pages,
    )


def test_page_file_ingest_quarantines_invalid_records_with_reasons(spark, tmp_path):
    pages = {
        "1.json": '{"members": [{"id": 7},\n {"id": "old", "id": "m\\u00e9", "merge_fields": {"A": null}}]}\n',
        "2.json": '{"members": [{"id": "cut"}',
        "3.json": '{"status": 429}',
        "4.json": '{"members": []}',
    }
    loaded = ingest.member_pages_ingest(
        spark, "", tmp_path / "out", write_files(tmp_path / "pages", pages)
    )
    assert rows(loaded.select("page_id", "record_no", "member_id", "n_fields")) == [
        (1, 2, "mé", 1)
    ]
    assert rows(OutputFolder(spark, tmp_path / "out").read("quarantine")) == [
        (1, 1, "no_id", '{"id":7}'),
        (2, None, "not_json", pages["2.json"]),
        (3, None, "no_members_array", pages["3.json"]),
    ]


def test_sheet_files_are_ingested_only_once(spark, tmp_path):
    sheets = {
        "9/1.csv": '\N{BYTE ORDER MARK}Seats,Email Address\r\n,\r\n1,a,b\r\n-2.5,"x ""y""\n"',
        "9/2.csv": 'Email Address\n"cut',
        "9/3.csv": "E-mail\na",
    }
    ingest.sheet_ingest(
        spark, "", tmp_path / "out", write_files(tmp_path / "in", sheets)
    )
    folder = write_files(tmp_path / "in", {"4.csv": "Email Address\nz"})
    guests = ingest.sheet_ingest(spark, "", tmp_path / "out", folder)
    assert rows(
        guests.select("sheet_id", "row_no", "event_id", "email_address", "seats")
    ) == [
        (1, 2, 9, 'x "y"\n', -2.5),
        (4, 1, None, "z", None),
    ]
    output = OutputFolder(spark, tmp_path / "out")
    assert rows(output.read("quarantine")) == [
        (1, 1, "too_many_cells", "1,a,b"),
        (2, None, "broken_quoting", sheets["9/2.csv"]),
        (3, None, "no_address_column", sheets["9/3.csv"]),
    ]
    assert [
        path.split("/in/")[-1] for _, path in rows(output.read("loaded_sheets"))
    ] == [*sheets, "4.csv"]


def test_large_sheet_is_parsed_without_truncation(spark):
    text = "Email Address,Notes\n" + "a,b\n" * 50_000 + 'z,"' + 'x""\n' * 50_000 + '"'
    guests = parse_sheets(make_df(spark, sheet_id=[1], event_id=[1], csv_text=[text]))
    assert rows(
        guests.selectExpr("count(*)", "max(length(notes))", "count(reason)")
    ) == [(50_001, 150_000, 0)]


def test_large_page_is_parsed_without_truncation(spark):
    orders = [
        {"id": order_id, "lines": [{"product_title": "x", "quantity": 2}]}
        for order_id in range(50_000)
    ]
    page = {"page_id": 1, "resource": "orders", "body": json.dumps({"orders": orders})}
    parsed = parse_order_pages(make_table_df(spark, "api_pages", [page]))
    assert rows(
        parsed.selectExpr("max(record_no)", "sum(lines[0].quantity)", "count(raw)")
    ) == [(50_000, 100_000, 0)]


def test_reads_worksheet_exports(spark, tmp_path):
    header = "Timestamp,Email Address,What topics do you find interesting?,No. of seats,Day\n"
    record = '9/3/2017 8:05:00,a@example.com,"A, ""B""\nC",2,2017-09-03\n'
    path = write_files(tmp_path, {"answers.csv": header + record})
    cells = ("9/3/2017 8:05:00", "a@example.com", 'A, "B"\nC', 2, "2017-09-03")
    assert rows(exports.read_worksheet(spark, path)) == [cells]
    responses = exports.read_response_sheet(spark, path)
    assert rows(responses) == [
        (1, *cells[:2], None, None, cells[2], None, "2", "2017-09-03")
    ]
    assert responses.columns[-2:] == ["No. of seats", "Day"]
    day_first = exports.read_response_sheet(
        spark, path, time_pattern="d/M/yyyy H:mm:ss"
    )
    assert day_first.first().submitted == "03/09/2017 08:05:00"


def test_worksheet_must_match_declared_schema(spark, tmp_path):
    path = write_files(tmp_path, {"seats.csv": "name,seats\nAda,2\n"})
    assert rows(exports.read_worksheet(spark, path, "name STRING, seats DOUBLE")) == [
        ("Ada", 2.0)
    ]
    with pytest.raises(Exception, match="header does not conform"):
        exports.read_worksheet(spark, path, "seats STRING, name STRING").collect()


@pytest.mark.parametrize(
    ("table", "owner", "read"),
    [
        ("list_members", "list_id", exports.read_member_export),
        ("ticket_orders", "store_id", exports.read_order_export),
    ],
)
def test_json_exports_round_trip(spark, awkward, tmp_path, table, owner, read):
    expected = read_table(spark, awkward.path, table)
    path = str(tmp_path / "export")
    expected.withColumn(owner, F.explode(F.lit(["ours", "theirs"]))).write.partitionBy(
        owner
    ).json(path)
    assert_same_rows(read(spark, path, "ours"), expected)


def test_reads_catalog_export(spark, tmp_path):
    path = write_files(
        tmp_path,
        {
            "list.json": '{"merge_fields": [\n{"tag": "FNAME", "name": "First Name", "x": 1}]}'
        },
    )
    assert rows(exports.read_catalog_export(spark, path)) == [("FNAME", "First Name")]
