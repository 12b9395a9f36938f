"""Tests for temporary overrides of Spark session settings."""

import pytest

from tablemates.session import session_settings, limit_broadcast_threshold


@pytest.mark.parametrize("prefix", ["spark.sql", "spark.sql.adaptive"])
@pytest.mark.parametrize(
    ("own", "inside"),
    [("10MB", "262144"), ("300000b", "262144"), ("64k", "64k"), ("-1", "-1")],
)
def test_broadcast_threshold_is_capped_and_restored(spark, prefix, own, inside):
    key = f"{prefix}.autoBroadcastJoinThreshold"
    with session_settings(spark, {key: own}):
        original_conf = spark.conf.getAll
        with limit_broadcast_threshold(spark):
            assert spark.conf.get(key) == inside
        assert spark.conf.getAll == original_conf
