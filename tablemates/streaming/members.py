"""Streaming jobs that apply survey-flag updates to the member list and match door sign-ins against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.operators import flags
from tablemates.operators.audience import filter_door_signins
from tablemates.operators.identity import (
    TABLE_KEYS,
    build_email_index,
    resolve_by_tier_priority,
    build_name_index,
    with_index_matches,
)
from tablemates.operators.members import build_member_profiles
from tablemates.plans.inputs import read_subscribers
from tablemates.sources.output import Commit, OutputFolder
from tablemates.sources.tables import read_table
from tablemates.streaming.runner import (
    CATCH_UP,
    MicroBatchConfig,
    bundle,
    part,
    relay,
    run_stream,
)
from tablemates.streaming.state import deduplicate_stream
from tablemates.streaming.state_tables import StateTable


def stream_status_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Apply survey-flag updates to ``members``, a copy of the member list, handling late and duplicate updates.

    ``applied_updates`` holds each member's latest valid update and original flag; invalid updates go to
    ``quarantine``. Member records are kept in the state store, so a batch reads only those it references.
    """
    members = read_table(spark, data_dir, "list_members")
    output = OutputFolder(spark, output_dir, "stream_status_updates")
    member_state = StateTable(output, "members", members, ["id"])

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        batch_members = member_state.rows(part(batch, "records"))
        commit.append(
            "quarantine",
            flags.validate_updates(part(batch, "updates"), batch_members).filter(
                "reason IS NOT NULL"
            ),
        )
        old_flags = build_member_profiles(batch_members).selectExpr(
            "member_id", "survey_flag AS old_flag"
        )
        applied_updates = old_flags.join(
            part(batch, "standing"), "member_id"
        ).selectExpr(
            "member_id",
            "old_flag",
            "status AS survey_flag",
            "update_id",
            "requested_at",
            "n_updates",
        )
        applied_updates = commit.upsert(
            "applied_updates", applied_updates, ["member_id"]
        )
        updated_members = batch_members.join(
            applied_updates.selectExpr("member_id AS id"), "id", "left_semi"
        )
        members_to_write = updated_members if "members" in output.tables() else members
        new_flags = applied_updates.selectExpr("member_id", "survey_flag AS status")
        commit.upsert("members", flags.set_flags(members_to_write, new_flags), ["id"])

    raw_updates = pace.read(spark, data_dir, "status_updates")
    updates = deduplicate_stream(raw_updates, "update_id")
    latest_updates = flags.get_latest_updates(
        updates.filter(~flags.has_invalid_status()), n_updates=F.count("*")
    )
    changes = bundle(
        updates=updates,
        standing=latest_updates,
        records=member_state.ask(raw_updates.selectExpr("member_id AS id")),
    )
    return run_stream(changes, output, apply_batch, pace).read("applied_updates")


def stream_door_checkins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = CATCH_UP,
) -> DataFrame:
    """Append each door sign-in with its member ID to ``signins``, and update ``head_counts`` per event.

    The first stream matches sign-ins to members by email and name. The second tracks each event's attendees in state.
    """
    subscribers = read_subscribers(spark, data_dir)
    output = OutputFolder(spark, output_dir, "stream_door_checkins")
    join_keys = {"addresses": TABLE_KEYS.address_key(), "names": TABLE_KEYS.name_key()}
    indexes = {
        "addresses": build_email_index(subscribers),
        "names": build_name_index(subscribers),
    }
    indexes = {
        tier: StateTable(output, tier, index, list(join_keys[tier]))
        for tier, index in indexes.items()
    }

    def match_guests(batch: DataFrame) -> DataFrame:
        guests = part(batch, "guests")
        for tier, index in indexes.items():
            guests = with_index_matches(
                guests, join_keys[tier], index.rows(part(batch, tier))
            )
        return resolve_by_tier_priority(guests)

    def apply_batch(batch: DataFrame, commit: Commit) -> None:
        commit.append("signins", part(batch, "signins"))
        commit.upsert("head_counts", part(batch, "head_counts"), ["event_id"])

    raw_signins = filter_door_signins(pace.read(spark, data_dir, "guest_rows"))
    lookups = {
        tier: index.ask(raw_signins.withColumns(join_keys[tier]))
        for tier, index in indexes.items()
    }
    with relay(
        bundle(guests=raw_signins, **lookups), output, match_guests, pace
    ) as signins:
        changes = bundle(
            signins=signins.rows, head_counts=_count_attendance(signins.rows)
        )
        return run_stream(changes, output, apply_batch, pace, fed_by=signins).read(
            "head_counts"
        )


def _count_attendance(signins: DataFrame) -> DataFrame:
    dedup_keys = ["event_id", "member_id"]
    distinct_members = deduplicate_stream(
        signins.filter("member_id IS NOT NULL").select(dedup_keys), *dedup_keys
    )
    return (
        signins.drop("member_id")
        .unionByName(distinct_members, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.expr("count(match_tier) AS n_signins"),
            F.expr("count(member_id) AS n_members"),
            F.expr("count_if(match_tier = 'ambiguous') AS n_ambiguous"),
            F.expr("count_if(match_tier = 'none') AS n_unknown"),
            F.expr("max(signed_at) AS last_signed_at"),
        )
    )
