"""Identity resolution: match external records to members by primary email, secondary email, then name.

Keys are lowercased but not trimmed, and blank keys never match. The master list is aggregated to
one row per key before any join, so duplicate keys never cause join fan-out.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import match_key, quoted
from tablemates.scaling.joins import skew_join

# Materializes a DataFrame and returns the stored result, e.g. ``materialize`` or ``Scratch.write``.
Store = Callable[[DataFrame], DataFrame]

# Match tiers in descending priority, and the outcomes for rows that no tier resolves.
TIERS = ("email", "email2", "name")
UNDECIDED = ("ambiguous", "none")

_MATCH_TIER = """CASE
    WHEN n_email = 1 THEN 'email'
    WHEN n_email2 = 1 THEN 'email2'
    WHEN n_name = 1 THEN 'name'
    WHEN n_email + n_email2 + n_name > 0 THEN 'ambiguous'
    ELSE 'none' END"""


@dataclass(frozen=True)
class KeyColumns:
    """Key column names shared by the master list and the external list."""

    member_id: str = "member_id"
    email: str = "email_address"
    second_email: str = "email_address_2"
    first_name: str = "first_name"
    last_name: str = "last_name"

    def has_names(self, df: DataFrame) -> bool:
        """Return whether the DataFrame has both columns required for name matching."""
        return {self.first_name, self.last_name} <= set(df.columns)

    def address_key(self) -> dict[str, Column]:
        """Return the join key for email lookups."""
        return {"_address": match_key(quoted(self.email))}

    def name_key(self) -> dict[str, Column]:
        """Return the join key for name lookups."""
        return {
            "_last": match_key(quoted(self.last_name)),
            "_first": match_key(quoted(self.first_name)),
        }


TABLE_KEYS = KeyColumns()
DISPLAY_KEYS = KeyColumns(
    "Member ID", "Email Address", "Email Address 2", "First Name", "Last Name"
)


def with_match_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given columns, of any type, with their normalized match keys."""
    return df.withColumns({column: match_key(quoted(column)) for column in columns})


def build_email_index(master: DataFrame, keys: KeyColumns = TABLE_KEYS) -> DataFrame:
    """Build a lookup table of primary and secondary email matches, with one row per ``_address``."""
    emails = F.array(
        match_key(quoted(keys.email)), match_key(quoted(keys.second_email))
    )
    return (
        master.select(
            F.col(quoted(keys.member_id)).alias("id"),
            F.posexplode(emails).alias("slot", "_address"),
        )
        .filter("_address IS NOT NULL")
        .groupBy("_address")
        .agg(
            *_match_aggregates("email", "slot = 0"),
            *_match_aggregates("email2", "slot = 1"),
        )
    )


def build_name_index(master: DataFrame, keys: KeyColumns = TABLE_KEYS) -> DataFrame:
    """Build a lookup table of name matches, with one row per ``(_last, _first)``."""
    return (
        master.withColumns({**keys.name_key(), "id": F.col(quoted(keys.member_id))})
        .filter("_first IS NOT NULL AND _last IS NOT NULL")
        .groupBy("_last", "_first")
        .agg(*_match_aggregates("name", "true"))
    )


def with_index_matches(
    guests: DataFrame, key: Mapping[str, Column], index: DataFrame
) -> DataFrame:
    """Left join guests to ``index`` on ``key``, filling match counts with 0 for unmatched rows."""
    count_columns = [column for column in index.columns if column.startswith("n_")]
    return (
        skew_join(guests.withColumns(key), index, list(key), "left")
        .fillna(0, count_columns)
        .drop(*key)
    )


def with_address_matches(
    guests: DataFrame, master: DataFrame, keys: KeyColumns = TABLE_KEYS
) -> DataFrame:
    """Match each guest's email against members' primary and secondary emails in a single join.

    Adds the match counts ``n_email`` and ``n_email2``, plus ``id_email`` and ``id_email2`` for unique matches.
    """
    return with_index_matches(
        guests,
        _salt_blank_keys(keys.address_key(), guests, keys),
        build_email_index(master, keys),
    )


def with_name_matches(
    guests: DataFrame, master: DataFrame, keys: KeyColumns = TABLE_KEYS
) -> DataFrame:
    """Add ``n_name``, the number of members with the guest's name, and ``id_name`` for unique matches.

    No rows match if ``guests`` is missing either name column.
    """
    if not keys.has_names(guests):
        return _without_name_matches(guests, master, keys)
    return with_index_matches(
        guests,
        _salt_blank_keys(keys.name_key(), guests, keys),
        build_name_index(master, keys),
    )


def with_tier_matches(
    guests: DataFrame,
    master: DataFrame,
    keys: KeyColumns = TABLE_KEYS,
    store: Store | None = None,
) -> DataFrame:
    """Add ``n_<tier>``, the number of members matched by each tier, and ``id_<tier>`` for unique matches.

    If ``store`` is given, matches are materialized and names are only looked up for rows not resolved by email.
    This is sufficient for ``resolve_by_tier_priority`` and keeps the other rows out of the second shuffle.
    """
    by_email = with_address_matches(guests, master, keys)
    if store is None:
        return with_name_matches(by_email, master, keys)
    has_name = (
        F.concat(*keys.name_key().values()).isNotNull()
        if keys.has_names(guests)
        else F.lit(False)
    )
    by_email = store(
        by_email.withColumn(
            "_open", F.coalesce("id_email", "id_email2").isNull() & has_name
        )
    )
    by_name = store(
        with_name_matches(by_email.filter("_open").drop("_open"), master, keys)
    )
    return _without_name_matches(
        by_email.filter("NOT _open").drop("_open"), master, keys
    ).unionByName(by_name)


def resolve_by_tier_priority(
    matches: DataFrame, keys: KeyColumns = TABLE_KEYS, keep_counts: bool = False
) -> DataFrame:
    """Resolve tier matches to a member id (first column) and a ``match_tier`` (last column).

    Uses the highest-priority tier with exactly one match. If there is no such tier, ``match_tier``
    is ``ambiguous`` when any tier matched multiple members, and ``none`` otherwise.
    """
    drop_columns = [keys.member_id, "match_tier", *(f"id_{tier}" for tier in TIERS)]
    drop_columns += [] if keep_counts else [f"n_{tier}" for tier in TIERS]
    return matches.selectExpr(
        f"coalesce(id_email, id_email2, id_name) AS {quoted(keys.member_id)}",
        *(quoted(column) for column in matches.columns if column not in drop_columns),
        f"{_MATCH_TIER} AS match_tier",
    )


def resolve_members(
    guests: DataFrame,
    master: DataFrame,
    keys: KeyColumns = TABLE_KEYS,
    store: Store | None = None,
) -> DataFrame:
    """Return each guest row exactly once, unchanged except for a leading member id and a trailing ``match_tier``.

    Callers that would materialize the result anyway can pass ``store`` to get the same rows with less shuffling.
    """
    return resolve_by_tier_priority(
        with_tier_matches(guests, master, keys, store), keys
    )


def with_conflicts(matches: DataFrame) -> DataFrame:
    """Add ``has_conflict`` to tier matches: whether two tiers uniquely match different members."""
    id_columns = [f"id_{tier}" for tier in TIERS]
    return matches.withColumn(
        "has_conflict", ~F.least(*id_columns).eqNullSafe(F.greatest(*id_columns))
    )


def count_fanout(
    matches: DataFrame, group_keys: Sequence[str] = (), keys: KeyColumns = TABLE_KEYS
) -> DataFrame:
    """Use tier matches to compute the row count each list would have after a plain left join on each key.

    ``n_name`` is null for lists without names. ``exploded`` marks lists whose row count would increase.
    """
    return matches.groupBy(*group_keys).agg(*_fanout_aggregates(matches, keys))


def match_report(matches: DataFrame, keys: KeyColumns = TABLE_KEYS) -> DataFrame:
    """Summarize tier matches in one row, with fan-out metrics and a ``rows_<tier>`` count per ``match_tier``."""
    tier_counts = [
        F.expr(f"count_if({_MATCH_TIER} = '{tier}') AS rows_{tier}")
        for tier in TIERS + UNDECIDED
    ]
    return matches.agg(*_fanout_aggregates(matches, keys), *tier_counts)


def count_tiers(resolved: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count total rows, rows per ``match_tier`` and distinct matched members for each list."""
    return resolved.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        *(
            F.expr(f"count_if(match_tier = '{tier}') AS n_{tier}")
            for tier in TIERS + UNDECIDED
        ),
        F.count_distinct("member_id").alias("n_members"),
    )


def duplicate_keys(master: DataFrame, keys: KeyColumns = TABLE_KEYS) -> DataFrame:
    """Find emails, email pairs and names shared by multiple members.

    Nulls are treated as empty strings. A missing secondary email is normal and is not reported.
    """

    def build_key_sql(name: str, *columns: str) -> str:
        first, second, *_ = [
            f"lower(coalesce(string({quoted(column)}), ''))" for column in columns
        ] + ["''"]
        return (
            f"named_struct('key_name', '{name}', 'key_1', {first}, 'key_2', {second})"
        )

    key_structs = [
        build_key_sql("email", keys.email),
        build_key_sql("email2", keys.second_email),
        build_key_sql("email_pair", keys.email, keys.second_email),
    ]
    if keys.has_names(master):
        key_structs.append(build_key_sql("name", keys.first_name, keys.last_name))
    return (
        master.selectExpr(f"inline(array({', '.join(key_structs)}))")
        .filter("key_name != 'email2' OR key_1 != ''")
        .groupBy("key_name", "key_1", "key_2")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )


def _without_name_matches(
    guests: DataFrame, master: DataFrame, keys: KeyColumns
) -> DataFrame:
    null_id = F.lit(None).cast(master.schema[keys.member_id].dataType)
    return guests.withColumns({"n_name": F.lit(0).cast("long"), "id_name": null_id})


def _salt_blank_keys(
    key: Mapping[str, Column], guests: DataFrame, keys: KeyColumns
) -> dict[str, Column]:
    """Salt blank join keys with a hash of the row's other keys so they do not all land in one partition.

    The salt is uppercase, so it never matches a real (lowercased) key.
    """
    hash_columns = [
        quoted(name)
        for name in (keys.email, keys.first_name, keys.last_name)
        if name in guests.columns
    ]
    salt = F.concat(
        F.lit("BLANK"),
        F.hash(F.lit(0), *(F.col(name).cast("string") for name in hash_columns)).cast(
            "string"
        ),
    )
    return {name: F.coalesce(value, salt) for name, value in key.items()}


def _fanout_aggregates(matches: DataFrame, keys: KeyColumns) -> list[Column]:
    row_count_sql = {
        tier: f"count(*) + coalesce(sum(greatest(n_{tier} - 1, 0)), 0)"
        for tier in TIERS
    }
    has_names_sql = "false"
    if keys.has_names(matches):
        has_names_sql = f"count({quoted(keys.first_name)}) > 0 AND count({quoted(keys.last_name)}) > 0"
    return [
        F.expr("count(*) AS n_other"),
        F.expr(f"{row_count_sql['email']} AS n_email"),
        F.expr(f"{row_count_sql['email2']} AS n_email2"),
        F.expr(f"if({has_names_sql}, {row_count_sql['name']}, NULL) AS n_name"),
        F.expr("count_if(greatest(n_email, n_email2, n_name) > 1) > 0 AS exploded"),
    ]


def _match_aggregates(tier: str, condition: str) -> list[Column]:
    count_sql = f"count_if({condition})"
    unique_id_sql = f"if({count_sql} = 1, min(id) FILTER (WHERE {condition}), NULL)"
    return [
        F.expr(count_sql).alias(f"n_{tier}"),
        F.expr(unique_id_sql).alias(f"id_{tier}"),
    ]
