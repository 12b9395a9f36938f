"""Tests for broadcast join selection in circle detection."""

from tablemates import session
from tablemates.models.circles import find_circles
from tests.support import recorded_plans, rows, make_table_df


def test_room_joins_do_not_broadcast_above_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(session, "SMALL_BROADCAST_BYTES", 1)
    visits = [
        (f"{team}-{member}", event, team)
        for team in range(2)
        for member in range(3)
        for event in range(2)
    ]
    attendees_df = make_table_df(
        spark,
        "attendees",
        [dict(zip(("email_address", "event_id", "room_id"), v)) for v in visits],
    )
    with recorded_plans() as plans:
        circles = rows(find_circles(attendees_df).select("email_address", "circle_id"))
    assert circles == [
        (f"{team}-{member}", f"{team}-0") for team in range(2) for member in range(3)
    ]
    joins = [
        line
        for plan in plans[spark]
        for line in plan.splitlines()
        if "Join" in line and "room#" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)
