"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tablemates import cli
from tablemates.jobs import load_jobs
from tablemates.plans.events_sql import RSVP_WITHOUT_SURVEY
from tablemates.sources.output import OutputFolder
from tablemates.sources.tables import SchemaError
from tests.support import assert_same_rows


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in load_jobs())


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    options = parse(
        "discussion_groups in --k 3 --spectral --groups-to-split 1 2 --ignored-topics".split()
    )
    assert (
        options.k,
        options.spectral,
        options.groups_to_split,
        options.ignored_topics,
    ) == (3, True, [1, 2], [])
    assert options.company_scaling == 0.1
    assert (
        parse("stream_topic_counts in --files-per-batch 2".split()).files_per_batch == 2
    )
    with pytest.raises(SystemExit):
        parse("group_sizes in --k 3".split())


def test_run_prints_and_writes_result(spark, small, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "rsvp_without_survey",
            small.path,
            "--output-dir",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert "survey_flag" in capsys.readouterr().out
    output = OutputFolder(spark, tmp_path)
    assert output.tables() == ["result", "undated_events"]
    assert_same_rows(output.read("result"), small.sql(RSVP_WITHOUT_SURVEY))


def test_missing_column_raises_unless_schema_checks_are_disabled(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    pq.write_table(
        small.sql("SELECT * EXCLUDE (room_id) FROM attendees"),
        tmp_path / "attendees.parquet",
    )
    with pytest.raises(SchemaError, match="attendees.room_id is missing"):
        cli.main(["group_sizes", str(tmp_path)])
    cli.main(["group_sizes", str(tmp_path), "--no-check-schemas"])
