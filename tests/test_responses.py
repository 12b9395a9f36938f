"""Tests for the survey profile table. All personal data is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tablemates.functions.dates import survey_time
from tablemates.functions.text import get_exact_names
from tablemates.operators.interests import find_frequent_itemsets
from tablemates.operators.responses import VocabularyTooLargeError
from tablemates.plans.predictions import interest_segments
from tablemates.plans.responses import all_responses, latest_responses, topics_multi_hot
from tablemates.plans.responses_sql import LATEST_RESPONSES
from tablemates.session import MAX_TOPIC_COLUMNS, session_settings
from tablemates.sources.output import OutputFolder
from tests.support import Tables, assert_same_rows, make_df, rows

TOPIC_COLUMNS = [
    "Topic: Fraud",
    "Topic: Fraud,Payments",
    "Topic: Payments",
    "Topic: U.S. `law`",
    "Topic: payments",
]


@pytest.fixture(scope="module")
def answers(tmp_path_factory):
    data = [
        (1, "9/3/2017 8:05:00", "Ada@Example.com", "Fraud"),
        (2, "10/1/2017 9:00:00", "ada@example.com", "payments"),
        (3, "10/2/2017 9:00:00", "bo@example.com", ""),
        (4, "10/2/2017 9:00:00", "bo@example.com", "Fraud,Payments"),
        (5, "10/3/2017 9:00:00", "cy@example.com", "U.S. `law`, Payments, Payments"),
        (6, "some day", "cy@example.com", None),
    ]
    columns = ("response_id", "submitted", "email_address", "topics")
    return Tables.write(
        tmp_path_factory.mktemp("answers"),
        survey_responses=[dict(zip(columns, row)) for row in data],
    )


def test_survey_timestamps_are_parsed_strictly(spark):
    expected = {
        "3/14/2021 2:30:00": datetime(2021, 3, 14, 2, 30),
        "01/02/2020 23:59:00": datetime(2020, 1, 2, 23, 59),
    }
    expected |= dict.fromkeys(
        [
            "2/30/2021 1:00:00",
            "1/2/2021 1:00:60",
            "1/2/21 1:00:00",
            "1/2/2021 1:00:00 ",
            "",
        ]
    )
    assert (
        dict(
            rows(
                make_df(spark, text=list(expected)).select("text", survey_time("text"))
            )
        )
        == expected
    )


def test_profile_table(spark, answers, tmp_path):
    for _ in range(2):
        latest_responses(spark, answers.path, tmp_path)
    (folder,) = OutputFolder(spark, tmp_path).folders("profiles")
    profiles = pq.read_table(folder)
    base_columns = [
        "Email Address",
        "First Name",
        "Last Name",
        "Survey Timestamp",
        "response_id",
        "remarks",
    ]
    assert profiles.column_names == base_columns + TOPIC_COLUMNS
    assert rows(profiles.select(["Email Address", "response_id", *TOPIC_COLUMNS])) == [
        ("ada@example.com", 2, 0, 0, 0, 0, 1),
        ("bo@example.com", 4, 0, 1, 0, 0, 0),
        ("cy@example.com", 5, 0, 0, 1, 1, 0),
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_columns_differing_only_by_case_are_disambiguated_on_read(
    spark, answers, tmp_path
):
    all_responses(spark, answers.path, tmp_path)
    df = OutputFolder(spark.newSession(), tmp_path).read("responses")
    assert df.columns[-5:] == [*TOPIC_COLUMNS[:-1], "Topic: payments (2)"]
    assert get_exact_names(df)[-5:] == TOPIC_COLUMNS
    assert rows(df.where("`Topic: payments (2)` = 1").select("response_id")) == [(2,)]
    assert rows(df.where("`Topic: Payments` = 1").select("response_id")) == [(5,)]


def test_large_vocabulary_is_not_truncated(spark, tmp_path):
    tokens = [f"write-in {i:04d}" for i in range(1500)]
    data = [
        ("old@example.com", ", ".join(tokens)),
        *((f"{token}@example.com", token) for token in tokens[-4:]),
    ]
    data.append(("old@example.com", tokens[700]))
    responses = [
        {"response_id": n, "email_address": email, "topics": text}
        for n, (email, text) in enumerate(data)
    ]
    tables = Tables.write(tmp_path, survey_responses=responses)
    columns = [f"Topic: {token}" for token in tokens]
    for job, table, expected_sum in (
        (all_responses, "responses", 1505),
        (latest_responses, "profiles", 5),
    ):
        job(spark, tables.path, tmp_path / table)
        written = pq.read_table(
            OutputFolder(spark, tmp_path / table).folders(table)[0], columns=columns
        )
        assert written.to_pandas().to_numpy().sum() == expected_sum
    assert topics_multi_hot(spark, tables.path).columns[2:] == columns
    assert rows(interest_segments(spark, tables.path).drop("email_address")) == [
        (n, 0) for n in range(1, 6)
    ]


def test_exceeding_topic_column_limit_raises_unless_using_long_layout(
    spark, answers, tmp_path
):
    with session_settings(spark, {MAX_TOPIC_COLUMNS: "3"}):
        with pytest.raises(VocabularyTooLargeError, match=MAX_TOPIC_COLUMNS):
            latest_responses(spark, answers.path, tmp_path)
        assert OutputFolder(spark, tmp_path).tables() == []
        assert_same_rows(
            latest_responses(spark, answers.path, tmp_path, long_layout=True),
            answers.sql(LATEST_RESPONSES),
        )
    profiles = OutputFolder(spark, tmp_path).read("profiles")
    assert rows(profiles.where("response_id = 2").select("topic_tokens")) == [
        (["payments"],)
    ]


def test_itemset_at_exactly_minimum_support_is_included(spark):
    people = make_df(spark, interests=[["a", "b"]] * 7 + [["a", "c"]] * 6 + [[]] * 337)
    assert rows(find_frequent_itemsets(people)) == [
        ("a, b", 2, 7, 0.02, pytest.approx(350 / 13))
    ]
