"""Read and write Parquet tables whose column names may differ only in case, regardless of session settings.

In a DataFrame, such columns are numbered and carry their original names (``functions.text.with_exact_names``).
The files store each original name with a field ID, and the reader resolves columns by those IDs.
"""

from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablemates.functions.text import get_exact_names, quoted, with_exact_names
from tablemates.scaling.lineage import write_scratch_table

_FIELD_ID = "parquet.field.id"
_CASE_SENSITIVE = "spark.sql.caseSensitive"
_READ_BY_ID = "spark.sql.parquet.fieldId.read.enabled"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` with its original column names. Only exact (case-sensitive) duplicates stay numbered."""
    stored_names = _stored_names(df.schema)
    if stored_names != df.columns:
        columns = [
            F.col(quoted(column)).alias(name, metadata={_FIELD_ID: field_id})
            for field_id, (column, name) in enumerate(zip(df.columns, stored_names))
        ]
        df = _bind_to_session(
            _clone_session(df.sparkSession, _CASE_SENSITIVE), df
        ).select(columns)
    df.write.parquet(path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read files written by ``write_parquet`` from DataFrames with the given ``schema``."""
    if _stored_names(schema) == schema.names:
        return spark.read.schema(schema).parquet(*paths)
    fields = [
        StructField(field.name, field.dataType, True, {_FIELD_ID: index})
        for index, field in enumerate(schema)
    ]
    return _bind_to_session(
        spark,
        _clone_session(spark, _READ_BY_ID)
        .read.schema(StructType(fields))
        .parquet(*paths),
        schema,
    )


def read_parquet_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored schema, via a scratch copy if column names differ only in case."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    df = _clone_session(spark, _CASE_SENSITIVE).read.parquet(path)
    return _bind_to_session(
        spark, write_scratch_table(with_exact_names(df, df.columns))
    )


def _stored_names(schema: StructType) -> list[str]:
    name_counts = Counter(exact_names := get_exact_names(schema))
    return [
        name if name_counts[name] == 1 else column
        for name, column in zip(exact_names, schema.names)
    ]


def _clone_session(spark: SparkSession, config_key: str) -> SparkSession:
    """Create a session with the config of ``spark`` and ``config_key`` enabled, leaving ``spark`` unmodified."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    cloned_session.conf.set(config_key, True)
    return cloned_session


def _bind_to_session(
    spark: SparkSession, df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Lazily rebind ``df`` to ``spark``. A union uses its left side's session, while a scan keeps its own."""
    return spark.createDataFrame([], schema or df.schema).limit(0).union(df)
