"""Tests for mailing list members and their survey flags. All people are fictional."""

import pytest

from tablemates.functions.text import make_unique_names
from tablemates.operators import flags
from tablemates.operators.members import (
    FieldCatalog,
    filter_survey_pending,
    build_subscriber_profiles,
    build_subscriber_table,
)
from tablemates.plans.identity import survey_flag_sync
from tablemates.plans.members import active_members, member_status_update
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    stopped_before_commit,
    make_table_df,
)

CATALOG = FieldCatalog(
    {
        "FNAME": "First Name",
        "TOPICSSURV": "Topics of interest survey?",
        "BIO": "About (max. 1)",
    }
)


@pytest.fixture
def members(spark):
    records = [
        (
            "m1",
            "Ada@Example.com",
            "subscribed",
            {"FNAME": "Ada", "TOPICSSURV": "yes", "STRAY": "x"},
        ),
        ("m2", "bo@example.com", "subscribed", {"FNAME": "Bo", "TOPICSSURV": "no"}),
        ("m3", "cy@example.com", "subscribed", {"FNAME": "", "TOPICSSURV": "Yes"}),
        ("m4", "di@example.com", "Subscribed", {"TOPICSSURV": "no"}),
        ("m5", "ed@example.com", "subscribed", None),
    ]
    columns = ("id", "email_address", "status", "merge_fields")
    return make_table_df(
        spark, "list_members", [dict(zip(columns, member)) for member in records]
    )


def test_subscriber_table_has_one_column_per_catalog_field(members):
    table = build_subscriber_table(members, CATALOG)
    assert table.columns == [
        "Member ID",
        "Email Address",
        "status",
        *sorted(CATALOG.names.values()),
    ]
    assert rows(table) == [
        ("m1", "ada@example.com", "subscribed", None, "Ada", "yes"),
        ("m2", "bo@example.com", "subscribed", None, "Bo", "no"),
        ("m3", "cy@example.com", "subscribed", None, "", "Yes"),
        ("m5", "ed@example.com", "subscribed", None, None, None),
    ]
    assert build_subscriber_table(members, CATALOG, by_tag=True).columns[3:] == [
        "BIO",
        "FNAME",
        "TOPICSSURV",
    ]


def test_last_tag_takes_precedence_on_display_name_collision():
    catalog = FieldCatalog({"COMPANY": "Company", "WORK": "Company", "STATE": "Status"})
    assert catalog.columns() == {
        "COMPANY": "Company (2)",
        "STATE": "Status (2)",
        "WORK": "Company",
    }
    assert (
        catalog.profile_tags()["company"] == "WORK"
        and catalog.profile_tags()["title"] is None
    )


def test_suffixed_names_do_not_collide_with_existing_names():
    assert make_unique_names(["a", "A", "a (2)"]) == ["a", "A (3)", "a (2)"]


def test_survey_is_pending_unless_flag_is_exactly_yes(members):
    assert rows(
        filter_survey_pending(build_subscriber_profiles(members)).select("member_id")
    ) == [("m2",), ("m3",), ("m5",)]


def test_setting_flag_preserves_other_fields_and_members(spark, members):
    updated = flags.set_flag_for(
        members, make_df(spark, member_id=["m2", "m5", "m5", "M1", None]), "yes"
    )
    before, after = (
        dict(table.select("id", "merge_fields").collect())
        for table in (members, updated)
    )
    assert after == before | {
        "m2": {"FNAME": "Bo", "TOPICSSURV": "yes"},
        "m5": {"TOPICSSURV": "yes"},
    }
    with pytest.raises(ValueError, match="maybe"):
        flags.set_flag_for(members, members, "maybe")


def test_rerun_overwrites_subscriber_table(spark, awkward, tmp_path):
    expected = active_members(spark, awkward.path, tmp_path).count()
    active_members(spark, awkward.path, tmp_path, by_tag=True)
    output = OutputFolder(spark, tmp_path)
    assert (
        output.read("subscribers").count() == expected
        and "FNAME" in output.read("subscribers").columns
    )
    assert rows(output.read("shared_field_names")) == [
        ("COMPANY", "Company", 2),
        ("WORK", "Company", 2),
    ]


def test_interrupted_update_preserves_previous_snapshot(
    spark, awkward, small, tmp_path
):
    member_status_update(spark, awkward.path, tmp_path)
    before = OutputFolder(spark, tmp_path).read("members")
    assert before.schema == read_table(spark, awkward.path, "list_members").schema
    with stopped_before_commit():
        member_status_update(spark, small.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(output.read("members"), before)
    invalid_updates_sql = """
        SELECT DISTINCT update_id, if(status IN ('yes', 'no'), 'unknown_member', 'invalid_status') FROM status_updates
        WHERE (status IN ('yes', 'no') AND member_id IN (SELECT id FROM list_members)) IS NOT TRUE"""
    assert_same_rows(
        output.read("quarantine").select("update_id", "reason"),
        awkward.sql(invalid_updates_sql),
    )


def test_survey_flag_sync_is_idempotent(spark, awkward, tmp_path):
    corrections = survey_flag_sync(spark, awkward.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert (
        output.read("status_updates").schema
        == read_table(spark, awkward.path, "status_updates").schema
    )
    assert output.read("status_updates").count() == corrections.count() > 0
    responses = read_table(spark, awkward.path, "survey_responses")
    assert flags.find_flag_corrections(
        build_subscriber_profiles(output.read("members")), responses
    ).isEmpty()
