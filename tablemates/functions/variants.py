"""Strictly typed JSON accessors that return null on a type mismatch instead of coercing the value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemates.functions.text import as_column


def parse_json_strict(text: Column | str) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value and would accept trailing text. To detect this, the text is parsed
    as the first element of an array whose second and last element must be a sentinel: the text's own hash.
    """
    sentinel = F.md5(as_column(text))
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    # Filtering a one-element array binds the parsed value to a lambda variable, so the text is parsed only once.
    validated = F.filter(
        F.array(wrapped), lambda value: get_json_string(value, "$[1]") == sentinel
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def get_json_string(value: Column | str, path: str = "$") -> Column:
    """Return the JSON string at ``path``."""
    return _get_typed_value(value, path, "STRING")


def get_json_integer(value: Column | str, path: str) -> Column:
    """Return the JSON integer at ``path``, or null if it does not fit in 64 bits."""
    return _get_typed_value(value, path, "BIGINT")


def get_json_array(value: Column | str, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants."""
    return F.try_variant_get(value, path, "array<variant>")


def get_json_map(value: Column | str, path: str) -> Column:
    """Return the JSON object at ``path`` as a map from string to variant."""
    return F.try_variant_get(value, path, "map<string, variant>")


def _get_typed_value(value: Column | str, path: str, type_name: str) -> Column:
    extracted = F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(extracted) == type_name, extracted.try_cast(type_name)
    )
