"""Tests for date parsing, title parsing and per-event orders. All personal data is synthetic."""

from datetime import date, datetime

import pytest

from tablemates.functions.dates import parse_calendar_date, date_label, parse_date
from tablemates.functions.titles import is_valid_title, parse_title
from tablemates.operators.calendar import label_events
from tablemates.operators.orders import assign_lines_to_events
from tablemates.plans.events import (
    orders_members_join,
    rsvp_without_survey,
    survey_reminder_list,
)
from tablemates.plans.orders import event_orders
from tablemates.sources.output import OutputFolder
from tests.support import Tables, make_df, rows, make_table_df

LABELS = {
    "2017-12-17": "SUN, DEC 17TH",
    "2023-12-17": "SUN, DEC 17TH",
    "2018-01-01": "MON, JAN 1ST",
    "2018-1-2": "TUE, JAN 2ND",
    "2018-01-03": "WED, JAN 3RD",
    "2018-01-11": "THU, JAN 11TH",
    "2018-01-12": "FRI, JAN 12TH",
    "2018-01-13": "SAT, JAN 13TH",
    "2018-01-21": "SUN, JAN 21ST",
    "2018-01-22": "MON, JAN 22ND",
    "2018-01-23": "TUE, JAN 23RD",
    "2018-01-31": "WED, JAN 31ST",
}
BAD_DATES = [
    "2017-02-30",
    "12/17/2017",
    "2017-12-17 ",
    "2017-12-17\n",
    "17-12-17",
    "0000-01-01",
    "",
]


def order(order_id, email, *titles, processed_at=None):
    lines = [{"product_title": title} for title in titles]
    return {
        "order_id": order_id,
        "customer": {"email_address": email},
        "lines": lines,
        "processed_at": processed_at,
    }


@pytest.fixture(scope="module")
def meetup(tmp_path_factory):
    survey_flags = {"ada": "yes", "bo": "no", "cy": "", "ed": None}
    return Tables.write(
        tmp_path_factory.mktemp("meetup"),
        list_members=[
            {
                "id": name,
                "email_address": f"{name}@x.example",
                "status": "subscribed",
                "merge_fields": {"TOPICSSURV": flag},
            }
            for name, flag in survey_flags.items()
        ],
        event_calendar=[
            {"event_id": 1, "event_date": "2017-12-17", "event_name": "Meetup"},
            {"event_id": 2, "event_date": "soon", "event_name": "Social"},
        ],
        ticket_orders=[
            order(1, "ada@x.example", "SUN, DEC 17TH - Meetup - General"),
            order(
                2,
                "bo@x.example",
                "MON, JAN 1ST - Social - General",
                None,
                "SUN, DEC 17TH - Meetup - VIP",
            ),
            order(3, "CY@x.example", "SUN, DEC 17TH - Meetup - General"),
            order(4, "bo@x.example", "SUN, DEC 17TH - Meetup - Early-bird"),
            order(5, "di@x.example", "SUN, DEC 17TH - Meetup - General"),
            order(6, "ed@x.example", "SUN, DEC 17TH - Meetup - Part 2 - VIP"),
            order(7, "ed@x.example"),
            order(8, "ed@x.example", "Donation"),
        ],
    )


def test_date_labels(spark):
    dates = make_df(spark, text=[*LABELS, *BAD_DATES])
    assert dict(
        rows(dates.select("text", date_label(parse_calendar_date("text"))))
    ) == LABELS | dict.fromkeys(BAD_DATES)


@pytest.mark.parametrize("text", BAD_DATES)
def test_invalid_date_argument_raises(text):
    with pytest.raises(ValueError, match="year-month-day"):
        parse_date(text)


def test_parse_title_extracts_fields(spark):
    expected = {
        "a - b - c": ("a", "b", "c"),
        "a - b - c - d-e": ("a", "b - c", "d-e"),
        "a - b - - c": ("a", "b -", "c"),
        " -  - ": ("", "", ""),
    } | dict.fromkeys(
        ["a - - b", "a-b - c - d", "a - b - c\n", "a - b", "", None], (None, None, None)
    )
    titles = make_df(spark, title=list(expected)).withColumns(
        parse_title("title", is_valid_title("title"))
    )
    assert {title: tuple(fields) for title, *fields in rows(titles)} == expected


def test_event_orders_include_all_product_titles(spark, meetup):
    actual = rows(event_orders(spark, meetup.path, "2017-12-17", "Meetup"))
    assert [row[0] for row in actual] == [1, 2, 3, 4, 5]
    assert (
        actual[1][2] == "MON, JAN 1ST - Social - General, SUN, DEC 17TH - Meetup - VIP"
    )
    assert actual[2][1] == "CY@x.example"


@pytest.mark.parametrize(
    ("event", "expected"),
    [
        ((None, None), [(1, 2, "bo"), (1, 3, "cy"), (1, 4, "bo")]),
        (("2017-12-17", "Meetup"), [(1, 2, "bo"), (1, 3, "cy"), (1, 4, "bo")]),
        (("2017-12-17", "Meetup", False), [(1, 2, "bo"), (1, 4, "bo")]),
        (("2018-1-1", "Social"), [(None, 2, "bo")]),
    ],
)
def test_finds_orders_without_completed_survey(
    spark, meetup, tmp_path, event, expected
):
    pending_df = rsvp_without_survey(spark, meetup.path, tmp_path, *event)
    assert rows(pending_df.select("event_id", "order_id", "member_id")) == expected
    assert rows(OutputFolder(spark, tmp_path).read("undated_events")) == [
        (2, "soon", "Social", "unreadable_date")
    ]


@pytest.mark.parametrize("event", [("2017-02-30", "Meetup"), ("2017-12-17", None)])
def test_invalid_event_argument_raises_before_writing(spark, meetup, tmp_path, event):
    with pytest.raises(ValueError):
        rsvp_without_survey(spark, meetup.path, tmp_path, *event)
    assert not list(tmp_path.iterdir())


def test_email_normalization_can_be_disabled(spark, meetup):
    joined = orders_members_join(spark, meetup.path, normalize_email=False)
    assert [row[0] for row in rows(joined)] == [1, 2, 4, 6, 7, 8]


def test_reminder_list_overwrites_only_its_run_date(spark, meetup, tmp_path):
    for run_date in ("2017-12-17", "2017-12-18", "2017-12-17"):
        survey_reminder_list(spark, meetup.path, tmp_path, run_date)
    output = OutputFolder(spark, tmp_path)
    counts = {table: output.read(table).count() for table in output.tables()}
    assert counts == {"reminders_2017_12_17": 2, "reminders_2017_12_18": 0}


def test_order_line_is_assigned_to_nearest_event_by_date(spark):
    dates = {7: "2017-12-17", 5: "2023-12-17", 6: "2023-12-17"}
    calendar = [
        {"event_id": event_id, "event_date": day, "event_name": "Meetup"}
        for event_id, day in dates.items()
    ]
    times = [datetime(2018, 1, 1), datetime(2023, 12, 7, 23, 59), None]
    orders = [
        order(i, "", "SUN, DEC 17TH - Meetup - General", processed_at=time)
        for i, time in enumerate(times)
    ]
    events = label_events(make_table_df(spark, "event_calendar", calendar))
    lines = assign_lines_to_events(
        make_table_df(spark, "ticket_orders", orders), events
    )
    assert rows(
        lines.select("order_id", "event_id", "event_day", "lead_days", "n_candidates")
    ) == [
        (0, 7, date(2017, 12, 17), -15, 3),
        (1, 5, date(2023, 12, 17), 10, 3),
        (2, 5, date(2023, 12, 17), None, 3),
    ]
