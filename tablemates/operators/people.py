"""Entity resolution across guest rows and member records.

Records linked by a match key, directly or transitively, resolve to the same person. Each record is linked to
the first one with that key, which avoids generating all pairs. The match keys are:

- email address, unless it is an inbox shared by several people;
- employer and name, allowing for a shortened first name or one typo in the last name;
- name alone, if it occurs with at most one employer.

All records with the same personal address start as one ``node``, identified by a short hash of the address. Only
names and secondary addresses therefore need edges, and the addresses themselves are not shuffled with those edges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.functions.text import normalize_text, null_if_empty, normalize_email
from tablemates.scaling.components import connected_components, relabel
from tablemates.scaling.joins import skew_join, with_group_aggregates
from tablemates.scaling.lineage import Scratch, write_scratch_table
from tablemates.scaling.tasks import apply_in_one_shuffle, split_hot_keys

# Length of the first-name prefix used to match nicknames.
NICKNAME_PREFIX_LENGTH = 3
# Shorter last names that differ by one letter are usually different names; much longer strings are not names.
TYPO_LENGTH_RANGE = (6, 40)
# At this hash length, the probability of any collision among a billion nodes is below one in 10 ** 11.
NODE_ID_BYTES = 12
_RAW_IDENTITY_COLUMNS = ["email_address", "first_name", "last_name", "company"]
_RECORD_KEY_SQL = "concat_ws(':', record_kind, record_id)"


def link_people(guests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each guest row and member profile to a ``person_id``, with that person's ``n_records`` and ``n_events``.

    The id is the key of the person's last record by ``record_kind`` and ``record_id``, so member records take
    priority. Rows with the same email address and names always resolve to the same person.
    """
    guest_records = guests.selectExpr(
        "'guest' AS record_kind",
        "string(guest_id) AS record_id",
        *_RAW_IDENTITY_COLUMNS,
        "event_id"
    )
    members = profiles.selectExpr(
        "'member' AS record_kind",
        "member_id AS record_id",
        *_RAW_IDENTITY_COLUMNS,
        "email_address_2"
    )
    normalized = _normalize_records(
        guest_records.unionByName(members, allowMissingColumns=True)
    )

    with Scratch() as scratch:
        shared_addresses = scratch.write(_find_shared_addresses(normalized))
        records = scratch.write(_with_node_id(normalized, shared_addresses))
        edges = _build_secondary_address_edges(records, shared_addresses).union(
            _build_name_edges(_extract_name_variants(records, scratch), scratch)
        )
        labels = connected_components(edges.filter("a != b").distinct(), scratch.write)
        nodes = records.selectExpr(
            "record_kind", "record_id", "event_id", "node AS person"
        )
        people = write_scratch_table(relabel(nodes, "person", labels))
    return _with_person_totals(people)


def deduplicate_guests(directory: DataFrame, guests: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``guest_id`` per event and person, with the original row count as ``n_entries``."""
    guest_id = F.col("record_id").try_cast("long").alias("guest_id")
    people = directory.filter("record_kind = 'guest'").select(guest_id, "person_id")
    entry = F.struct("guest_id", "email_address", "first_name", "last_name", "company")
    by_person = guests.join(people, "guest_id").groupBy("event_id", "person_id")
    return by_person.agg(
        F.min(entry).alias("first"), F.count("*").alias("n_entries")
    ).select("event_id", "person_id", "first.*", "n_entries")


def _normalize_records(records: DataFrame) -> DataFrame:
    """Normalize email addresses and names, and reduce each employer to its first word to match its email domain.

    Records with the same ``signature`` are always one person; those with the same ``spelling`` have equal raw values.
    """
    has_address = F.col("email_address").contains("@")
    record_key = F.expr(_RECORD_KEY_SQL)
    identity_json = F.to_json(
        F.array(F.lower("email_address"), F.lower("first_name"), F.lower("last_name"))
    )
    fields = [
        F.struct(name, F.isnull(name))
        for name in (*_RAW_IDENTITY_COLUMNS, "email_address_2")
    ]
    return records.select(
        "record_kind",
        "record_id",
        "event_id",
        F.when(has_address, identity_json).otherwise(record_key).alias("signature"),
        F.xxhash64(F.when(has_address, "").otherwise(record_key), *fields).alias(
            "spelling"
        ),
        F.when(has_address, True)
        .otherwise(record_key.contains("@"))
        .alias("has_address"),
        normalize_email("email_address").alias("address"),
        normalize_email("email_address_2").alias("address_2"),
        normalize_text("first_name").alias("first"),
        normalize_text("last_name").alias("last"),
        normalize_text(
            F.regexp_substr(F.lower("company"), F.lit(r"(?<!\S)(?!the\b|n/a\b)\S+"))
        ).alias("employer"),
    )


def _explode_addresses(records: DataFrame, *columns: str) -> DataFrame:
    addresses = records.select(
        *columns, F.posexplode(F.array("address", "address_2")).alias("slot", "address")
    )
    return addresses.filter("address IS NOT NULL")


def _find_shared_addresses(records: DataFrame) -> DataFrame:
    """Find shared inboxes: addresses where no first or last name has a majority of the distinct ``spelling`` values."""

    def has_no_majority(name_part: int) -> Column:
        name_count = F.when(F.col("part") == name_part, F.col("count"))
        return 2 * F.max(name_count) <= F.sum(name_count)

    def find_shared(addresses: DataFrame, _: Callable) -> DataFrame:
        return (
            addresses.distinct()
            .select(
                "address", F.posexplode(F.array("first", "last")).alias("part", "name")
            )
            .dropna()
            .groupBy("address", "part", "name")
            .count()
            .groupBy("address")
            .agg((has_no_majority(0) & has_no_majority(1)).alias("is_shared"))
            .filter("is_shared")
        )

    return apply_in_one_shuffle(
        _explode_addresses(records, "spelling", "first", "last"),
        ["address"],
        find_shared,
    )


def _with_node_id(records: DataFrame, shared_addresses: DataFrame) -> DataFrame:
    """Add ``node``, a hash of the record's address, or of its signature if the address is null or shared."""
    signature_id = _node_id("signature")
    with_address = skew_join(
        records.filter("address IS NOT NULL"), shared_addresses, "address", "left"
    )
    with_address = with_address.withColumn(
        "node", F.when(F.col("is_shared"), signature_id).otherwise(_node_id("address"))
    )
    without_address = records.filter("address IS NULL").withColumn("node", signature_id)
    return (
        with_address.drop("is_shared")
        .unionByName(without_address)
        .drop("signature", "spelling")
    )


def _build_secondary_address_edges(
    records: DataFrame, shared_addresses: DataFrame
) -> DataFrame:
    secondary_addresses = records.selectExpr("node", "address_2 AS address").dropna()
    personal_addresses = skew_join(
        secondary_addresses, shared_addresses, "address", "left_anti"
    )
    return personal_addresses.select(
        F.col("node").alias("a"), _node_id("address").alias("b")
    )


def _extract_name_variants(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each node's names and employer, as entered and as parsed from emails like ``ada.king7@acme.example``."""
    entered = records.select("node", "has_address", "first", "last", "employer")
    addresses = _explode_addresses(records, *entered.columns).withColumn(
        "domain", F.regexp_extract("address", r"@([^.@]+)", 1)
    )
    non_employer_domains = scratch.write(
        addresses.select("domain")
        .distinct()
        .subtract(records.select("employer").distinct())
    )
    first, last = (
        null_if_empty(F.regexp_extract("address", r"^([a-z]{2,})\.([a-z]{2,})", group))
        for group in (1, 2)
    )
    employer = F.col("domain").alias("employer")
    variants = F.array(
        F.struct("first", "last", employer),
        F.struct(first.alias("first"), last.alias("last"), employer),
    )
    new_variants = F.array_except(
        variants, F.array(F.struct("first", "last", "employer"))
    )
    inferred = skew_join(addresses, non_employer_domains, "domain", "left_anti").select(
        "node", "has_address", F.inline(new_variants)
    )
    return inferred.union(entered).dropna(subset=["first", "last"])


def _build_name_edges(readings: DataFrame, scratch: Scratch) -> DataFrame:
    with_prefix = readings.withColumn(
        "short", F.col("first").substr(1, NICKNAME_PREFIX_LENGTH)
    )
    name_matches = scratch.write(
        apply_in_one_shuffle(with_prefix, ["short", "last"], _with_name_matches)
    )
    may_have_typo = F.col("employer").isNotNull() & F.length("last").between(
        *TYPO_LENGTH_RANGE
    )
    names = name_matches.filter(may_have_typo).selectExpr(
        "employer", "first", "last", "coalesce(by_nickname, node) AS a"
    )
    typo_edges = apply_in_one_shuffle(names, ["employer", "first"], _build_typo_edges)
    return name_matches.selectExpr(
        "node AS a", "explode(array(by_name, by_nickname)) AS b"
    ).union(typo_edges)


def _with_name_matches(readings: DataFrame, with_totals: Callable) -> DataFrame:
    """Match each name variant to a lower node id, if any, ``by_name`` alone and ``by_nickname`` within its employer.

    Name-only matches require at least one record with that name to have an email address, which excludes placeholders.
    """
    with_name_stats = with_totals(
        readings.distinct(),
        ["short", "last", "first"],
        lowest=F.min("employer"),
        highest=F.max("employer"),
        is_real=F.max("has_address"),
        namesake=F.min("node"),
    )
    return with_totals(
        with_name_stats, ["short", "last", "employer"], colleague=F.min("node")
    ).selectExpr(
        "node",
        "first",
        "last",
        "employer",
        "if(is_real AND lowest <=> highest AND namesake != node, namesake, NULL) AS by_name",
        "if(employer IS NOT NULL AND colleague != node, colleague, NULL) AS by_nickname",
    )


def _build_typo_edges(names: DataFrame, with_totals: Callable) -> DataFrame:
    """Link the nodes in ``a`` whose last names match after deleting at most one character from each."""
    deletions = names.distinct().withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("last") + 1))
    )
    variants = deletions.select(
        "employer",
        "first",
        F.overlay("last", F.lit(""), "cut", 1).alias("variant"),
        "a",
    )
    return with_totals(variants, ["employer", "first", "variant"], b=F.min("a")).select(
        "a", "b"
    )


def _with_person_totals(people: DataFrame) -> DataFrame:
    """Replace each record's ``person`` and ``event_id`` with ``person_id``, ``n_records`` and ``n_events``."""
    regular_rows, hot_key_rows = split_hot_keys(people, ["person"])
    person_window = Window.partitionBy("person")
    max_record_key = F.max(F.expr(_RECORD_KEY_SQL))
    event_no = F.dense_rank().over(person_window.orderBy(F.asc_nulls_last("event_id")))
    ranked = regular_rows.withColumn(
        "event_no", F.when(F.isnull("event_id"), 0).otherwise(event_no).cast("long")
    )
    windowed = ranked.select(
        "record_kind",
        "record_id",
        max_record_key.over(person_window).alias("person_id"),
        F.count("*").over(person_window).alias("n_records"),
        F.max("event_no").over(person_window).alias("n_events"),
    )
    joined = with_group_aggregates(
        hot_key_rows,
        "person",
        max_record_key.alias("person_id"),
        F.count("*").alias("n_records"),
        F.count_distinct("event_id").alias("n_events"),
    )
    return windowed.union(joined.select(windowed.columns))


def _node_id(column: str) -> Column:
    return F.unhex(F.sha2(F.concat_ws(" ", F.lit(column), column), 256)).substr(
        1, NODE_ID_BYTES
    )
