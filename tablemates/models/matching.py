"""Similarity features and match scoring for entity resolution between guests and members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import normalize_text, normalize_email
from tablemates.models.logistic import LogisticModel
from tablemates.scaling.joins import skew_join
from tablemates.scaling.ranking import latest_per_key


def _similarity_sql(left: str, right: str) -> str:
    """Build SQL for Levenshtein similarity from -1 (entirely different) to 1 (equal), or null if either is null."""
    return f"1 - 2 * levenshtein({left}, {right}) / greatest(length({left}), length({right}))"


def _agreement_sql(condition: str) -> str:
    """Build SQL that encodes a condition as 1 if true, -1 if false and null if unknown."""
    return f"2 * int({condition}) - 1"


MATCH_FEATURES = {
    "same_address": "guest.address IN (member.address, member.address_2)",
    "mailbox_likeness": f"""greatest(
        {_similarity_sql("guest.mailbox", "member.mailbox")}, {_similarity_sql("guest.mailbox", "member.mailbox_2")})""",
    "same_digits": _agreement_sql(
        "nullif(guest.digits, '') IN (member.digits, member.digits_2)"
    ),
    "same_domain": "substring_index(guest.address, '@', -1) = substring_index(member.address, '@', -1)",
    "first_name_likeness": _similarity_sql("guest.first_name", "member.first_name"),
    "first_name_shortened": _agreement_sql(
        "startswith(guest.first_name, member.first_name) OR startswith(member.first_name, guest.first_name)"
    ),
    "last_name_likeness": _similarity_sql("guest.last_name", "member.last_name"),
    "same_last_name": _agreement_sql("guest.last_name = member.last_name"),
    "company_likeness": _similarity_sql("guest.company", "member.company"),
}


def with_match_features(
    pairs: DataFrame, guests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add ``MATCH_FEATURES`` to (``guest_id``, ``member_id``) pairs, with nulls where either record is missing.

    Only records referenced by a pair are normalized, once each. This scans ``pairs`` three times, so
    materialize it first if it is expensive to compute.
    """

    def filter_to_paired(records: DataFrame, join_key: str) -> DataFrame:
        return skew_join(
            records, pairs.select(join_key).distinct(), join_key, "left_semi"
        )

    person_cols = [
        *_extract_email_parts(""),
        *(
            normalize_text(column).alias(column)
            for column in ("first_name", "last_name", "company")
        ),
    ]
    normalized_guests = filter_to_paired(guests, "guest_id").select(
        "guest_id", F.struct(*person_cols).alias("guest")
    )
    normalized_members = filter_to_paired(profiles, "member_id").select(
        "member_id", F.struct(*person_cols, *_extract_email_parts("_2")).alias("member")
    )
    joined = skew_join(
        skew_join(pairs, normalized_guests, "guest_id", "left"),
        normalized_members,
        "member_id",
        "left",
    )
    features = {name: F.expr(f"double({sql})") for name, sql in MATCH_FEATURES.items()}
    return joined.withColumns(features).drop("guest", "member")


def fit_match_model(labeled_pairs: DataFrame) -> LogisticModel:
    """Train a model to predict ``same_person`` from labeled pairs with match features."""
    return LogisticModel.fit(labeled_pairs, list(MATCH_FEATURES), "same_person")


def score_matches(pairs: DataFrame, model: LogisticModel) -> DataFrame:
    """Replace the match features with ``match_probability`` and the binary label ``predicted``."""
    scored = pairs.withColumn("match_probability", model.probability()).drop(
        *MATCH_FEATURES
    )
    return scored.withColumn("predicted", F.expr("int(match_probability >= 0.5)"))


def select_best_matches(pairs: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the most probable match for each guest, with the candidate count in ``n_candidates``."""
    scored = score_matches(pairs, model)
    return latest_per_key(
        scored,
        ["guest_id"],
        ["match_probability", "member_id"],
        n_candidates=F.count("*"),
    )


def _extract_email_parts(suffix: str) -> list[Column]:
    address = normalize_email(f"email_address{suffix}")
    return [
        address.alias(f"address{suffix}"),
        F.substring_index(address, "@", 1).alias(f"mailbox{suffix}"),
        F.regexp_extract(F.coalesce(address, F.lit("")), "[0-9]+", 0).alias(
            f"digits{suffix}"
        ),
    ]
