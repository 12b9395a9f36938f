"""Text column expressions and helpers for adding columns to a DataFrame without name collisions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemates.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a 64-bit hash of the text. Combined with ``doc_id``, it distinguishes rows with duplicate IDs."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the ``words`` in ``text``."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = _unused_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``lookup_df`` and expand the struct that ``fields`` builds from the matched row (null if unmatched).

    ``join_keys`` maps columns of ``lookup_df`` to expressions on ``df``. The join is null-safe and structured
    so that adaptive query execution can split skewed keys.
    """
    # Compute the join keys first, so that text needed only for the keys is not shuffled.
    key_col = _unused_name(df)
    keyed_df = df.withColumn(key_col, record(**join_keys))
    match_col = _unused_name(keyed_df)
    condition = reduce(
        and_,
        (F.col(key_col)[key].eqNullSafe(F.col(match_col)[key]) for key in join_keys),
    )
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(match_col)), condition, "left"
    )
    return with_fields(joined_df, fields(F.col(match_col))).drop(key_col, match_col)


def apply_on_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``columns``, passing other columns through. It may filter, duplicate or modify rows."""
    other_cols = [name for name in df.columns if name not in columns]
    result = transform(
        df.select(
            *columns, F.struct(F.lit(0), *map(quoted, other_cols)).alias("_others")
        )
    )
    return result.select(
        [
            F.col("_others")[name].alias(name) if name in other_cols else name
            for name in df.columns
        ]
    )


def _unused_name(df: DataFrame) -> str:
    name = "_result"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
