"""Sheets whose files differ in their headers. All answers are made up, and broken files are broken on purpose."""

import csv
from random import Random

import pytest

from tablemates.functions.text import get_exact_names
from tablemates.plans.answer_sheets import survey_sheet_profiles
from tablemates.session import session_settings
from tablemates.sources.exports import read_worksheet
from tablemates.sources.tables import SchemaError
from tablemates.sources.worksheets import read_cells
from tests.support import rows

FIXED_HEADER = (
    "Timestamp,Email Address,First Name,Last Name,What topics do you find interesting?"
)


def write_files(base_dir, *contents: str) -> str:
    (base_dir / "sheet").mkdir()
    for index, content in enumerate(contents):
        (base_dir / "sheet" / f"{index}.csv").write_bytes(content.encode())
    return str(base_dir / "sheet")


def test_aligns_values_with_reordered_blank_and_case_variant_headers(spark, tmp_path):
    sheet_path = write_files(
        tmp_path,
        f"{FIXED_HEADER},Company,Diet,Notes,notes,\n"
        "9/3/2017 8:05:00,a@example.com,Ada,Lane,Spam,Acme,vegan,upper a,lower a,blank a\n"
        "9/3/2017 8:05:00,b@example.com,Bo,Li,Spam,superseded by the later file\n",
        f"\N{BYTE ORDER MARK}notes,,Diet,{FIXED_HEADER},Notes,Company,Shirt\r\n"
        "lower b,blank b,fish,9/3/2017 8:05:00,b@example.com,Bo,Li,,upper b,Bolt,M\r\n",
    )
    column_names = [
        "Company",
        "Diet",
        "Notes",
        "notes",
        "Unnamed",
        "Shirt",
        "Topic: Spam",
    ]
    answers_by_email = {
        "a@example.com": ["Acme", "vegan", "upper a", "lower a", "blank a", None, "1"],
        "b@example.com": ["Bolt", "fish", "upper b", "lower b", "blank b", "M", None],
    }
    assert rows(survey_sheet_profiles(spark, sheet_path, tmp_path / "out")) == [
        (email, column_no, column_name, answer)
        for email, answers in answers_by_email.items()
        for column_no, (column_name, answer) in enumerate(zip(column_names, answers), 5)
        if answer
    ]


def test_preserves_duplicate_columns_and_infers_numeric_types_across_files(
    spark, tmp_path
):
    sheet_df = read_worksheet(
        spark,
        write_files(
            tmp_path, "x,x,n,price\na,b,1,2\n", "", "\nx,x,price,n\nc,4,2.5,,,\n"
        ),
    )
    assert get_exact_names(sheet_df) == ["x", "x", "n", "price"]
    assert [dtype for _, dtype in sheet_df.dtypes] == [
        "string",
        "string",
        "bigint",
        "double",
    ]
    assert rows(sheet_df) == [("a", "b", 1, 2.0), ("c", "4", None, 2.5)]


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        (",a,\n1,2,3\n", "headed '' in .*1.csv cannot be matched with .*0.csv"),
        ("A,,\n1,2,3\n", r"1.csv lacks the headings \['a'\]"),
        ("a\n1,2\n", "1.csv has a record with more cells than headings: '1,2'"),
        ('a\n5" disk\nmore\n', "1.csv has broken quoting: '5\" disk'"),
        ('a\n"cut\noff', "1.csv has broken quoting: 'off'"),
    ],
)
def test_mismatched_header_or_malformed_record_raises_schema_error(
    spark, tmp_path, second_file, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        read_cells(
            spark,
            write_files(tmp_path, "a,,\n1,2,3\n", second_file, 'a\n"fine"\n'),
            required=["a"],
        )


def test_reads_cells_that_span_input_splits(spark, tmp_path):
    rng = Random(0)
    tokens = ["a", "é🙂", " ", ",", '"', '""', "\n", "\n\n", "\r\n", "\r", "\\"]
    records = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 40]))) for _ in range(3)]
        for _ in range(300)
    ]
    records[100][1] = "longer than a block\n" * 500
    with open(tmp_path / "sheet.csv", "w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([["two\nlines", "b", "c"], *records])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        header, cells_df = read_cells(spark, tmp_path / "sheet.csv")
    assert header == ["two\nlines", "b", "c"]
    assert rows(cells_df) == [
        (row_no, [cell or None for cell in record])
        for row_no, record in enumerate(records, 1)
    ]
