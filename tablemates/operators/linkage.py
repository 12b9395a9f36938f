"""Record linkage and fuzzy matching for records without a single common join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.fields import FIELD_TAGS, field_value
from tablemates.functions.text import full_name, null_if_empty
from tablemates.scaling.components import with_component_id
from tablemates.scaling.edit_join import edit_join
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import materialize, write_scratch_table

LEGAL_SUFFIX = r", inc\.\z"
# Shorter company names that differ by one letter are usually different companies.
MIN_TYPO_LENGTH = 8
# Sort key for choosing a cluster's surviving record; the minimum is kept.
RECORD_RANK = (
    "struct(status != 'subscribed', TIMESTAMP_NTZ '1970-01-01' - last_changed, id)"
)


def find_fuzzy_name_matches(
    guests: DataFrame, profiles: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each ``(guest_id, member_id)`` pair whose lowercased full names are at most ``max_edits`` edits apart."""
    name = F.lower(full_name(null_if_empty("first_name"), null_if_empty("last_name")))
    guest_names = write_scratch_table(
        guests.select("guest_id", name.alias("guest_name")).dropna()
    )
    member_names = profiles.select("member_id", name.alias("member_name")).dropna()
    name_matches = edit_join(
        guest_names.select("guest_name"), member_names.select("member_name"), max_edits
    )
    candidates = skew_join(member_names, name_matches, "member_name")
    return skew_join(guest_names, candidates, "guest_name").select(
        "guest_id", "member_id", "edit_distance"
    )


def record_addresses() -> list[Column]:
    """Return a member's lowercased primary and secondary email addresses; values without ``@`` become null."""
    raw_addresses = F.col("email_address"), field_value(FIELD_TAGS["email_address_2"])
    return [
        F.when(address.contains("@"), F.lower(address)) for address in raw_addresses
    ]


def cluster_member_records(members: DataFrame) -> DataFrame:
    """Cluster records transitively linked by email address and choose a surviving record for each cluster.

    Subscribed records take priority, then the most recently changed, then the smallest id.
    """
    primary, secondary = record_addresses()
    records = members.select(
        "id", "status", "last_changed", primary.alias("a"), secondary.alias("b")
    )
    linked = with_component_id(
        records, F.coalesce("a", "b"), records.select("a", "b"), "component"
    )
    return with_group_aggregates(
        linked.withColumn("without_address", F.expr("if(component IS NULL, id, NULL)")),
        ["component", "without_address"],
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.expr(f"min_by(id, {RECORD_RANK}) AS keep_id"),
    ).selectExpr("id AS member_id", "cluster_id", "cluster_size", "keep_id")


def cluster_company_names(companies: DataFrame) -> DataFrame:
    """Map each spelling in the ``company`` column to the most frequent spelling in its cluster.

    Spellings are normalized by lowercasing, trimming and removing a trailing ", Inc.". They are linked if the
    results are equal, or at least ``MIN_TYPO_LENGTH`` long and one edit apart. Each connected component is a cluster.
    """
    spellings = materialize(
        companies.groupBy(F.col("company").alias("spelling"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "stem", F.regexp_replace(F.trim(F.lower("spelling")), LEGAL_SUFFIX, "")
        )
    ).filter("stem != ''")
    long_stems = spellings.select("stem").filter(F.length("stem") >= MIN_TYPO_LENGTH)
    typo_edges = edit_join(
        long_stems.toDF("a"), long_stems.toDF("b"), max_edits=1
    ).filter("a < b")
    return with_group_aggregates(
        with_component_id(spellings, F.col("stem"), typo_edges, "family"),
        "family",
        F.expr("min_by(spelling, struct(-n_rows, spelling)) AS canonical"),
        F.count("*").alias("n_spellings"),
    ).select("spelling", "n_rows", "canonical", "n_spellings")


def with_canonical_company(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace ``company`` with its canonical spelling, leaving unmatched values unchanged."""
    lookup = clusters.selectExpr("spelling AS company", "canonical AS _canonical")
    joined = skew_join(df, lookup, "company", "left")
    return joined.withColumn("company", F.coalesce("_canonical", "company")).drop(
        "_canonical"
    )
