"""Top-N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemates.functions.text import quoted


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order_by``; nulls sort first.

    Additional ``aggregates`` are computed over all rows for each key. Supports streaming DataFrames.
    """
    value_cols = [quoted(name) for name in df.columns if name not in key]
    latest = df.groupBy(*map(quoted, key)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_kept"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    columns = [
        quoted(name) if name in key else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return latest.select(*columns, *aggregates)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, ranked from 1.

    For ``n`` up to 1,000 Spark applies the limit before the shuffle, so a hot group shuffles at most
    ``n`` rows per task.
    """
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= n)
