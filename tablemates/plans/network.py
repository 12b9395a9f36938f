"""Graph analysis jobs for the network of attendees who have shared a room."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.models.balancing import balance_groups
from tablemates.models.circles import find_circles
from tablemates.operators import network
from tablemates.operators.features import FeatureSpec
from tablemates.scaling.joins import skew_join
from tablemates.scaling.lineage import materialize
from tablemates.sources.tables import read_table


def repeat_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendee pairs who shared a room at multiple events, so that hosts can separate them."""
    return network.find_repeated_meetings(read_table(spark, data_dir, "attendees"))


def connector_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each attendee's PageRank centrality to identify good discussion hosts."""
    return network.rank_connectors(read_table(spark, data_dir, "attendees"), iterations)


def contact_circles(
    spark: SparkSession, data_dir: str, min_events: int = 2, min_cohesion: float = 0.5
) -> DataFrame:
    """Detect circles (communities of regulars who mostly meet each other) for hosts to spread across groups."""
    return find_circles(
        read_table(spark, data_dir, "attendees"), min_events, min_cohesion
    )


def circle_mixed_groups(
    spark: SparkSession, data_dir: str, max_size: int = 8
) -> DataFrame:
    """Spread each circle across balanced groups by using ``circle_id`` as the company feature."""
    attendees = read_table(spark, data_dir, "attendees").withColumn(
        "email_address", F.lower("email_address")
    )
    circles = find_circles(attendees).select("email_address", "circle_id")
    attendees_with_circles = materialize(
        skew_join(attendees, circles, "email_address", "left")
    )
    groups = balance_groups(
        attendees_with_circles, max_size, FeatureSpec(company_column="circle_id")
    )
    return groups.join(
        attendees_with_circles.select("attendee_id", "circle_id"), "attendee_id"
    )
