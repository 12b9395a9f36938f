"""Helpers for normalizing user input into join keys and using free text as column names."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Metadata key that stores the original name of a column renamed to avoid a collision.
EXACT_NAME_KEY = "exact_name"
# Accented Latin letters and their unaccented equivalents.
ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(names: Sequence[str]) -> list[str]:
    """Make column names unique, ignoring case, by adding a numeric suffix to later duplicates: ``Name (2)``."""
    reserved = {name.lower() for name in names}
    assigned = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in assigned or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name} ({suffix})"
        assigned[candidate.lower()] = candidate
    return list(assigned.values())


def with_exact_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns, resolving collisions with ``make_unique_names``.

    The result is unambiguous even in a case-insensitive session. Suffixed columns keep the requested name in metadata.
    """
    unique_names = make_unique_names(names)
    if unique_names == list(names):
        return df.toDF(*unique_names)
    columns = (
        (
            quoted(name)
            if name == exact_name
            else F.col(quoted(name)).alias(name, metadata={EXACT_NAME_KEY: exact_name})
        )
        for name, exact_name in zip(unique_names, names)
    )
    return df.toDF(*unique_names).select(*columns)


def get_exact_names(df_or_schema: DataFrame | StructType) -> list[str]:
    """Return the names originally passed to ``with_exact_names``, falling back to each column's current name."""
    schema = (
        df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
    )
    return [field.metadata.get(EXACT_NAME_KEY, field.name) for field in schema]


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, passing all values to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` for either a column or its name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def match_key(value: Column | str) -> Column:
    """Build a lowercase, untrimmed join key. Empty strings become null so that they never match."""
    text = as_column(value).cast("string")
    return F.when(text != "", F.lower(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Return null if nothing remains."""
    return null_if_empty(
        F.regexp_replace(
            F.translate(F.lower(text), ACCENTED_CHARS, UNACCENTED_CHARS),
            r"[^\p{L}\p{N}]",
            "",
        )
    )


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email address and remove whitespace and any ``+tag``. Return null if it has no ``@``."""
    return F.when(
        as_column(email).contains("@"),
        F.regexp_replace(F.lower(email), r"\s|\+[^@]*+", ""),
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """Concatenate first and last name with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)
