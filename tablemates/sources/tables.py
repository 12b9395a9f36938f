"""Read and validate the input tables, each a file or folder named ``<table>.parquet`` in one input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tablemates.session import schema_checks_enabled
from tablemates.sources import files
from tablemates.sources.parquet import read_parquet_as_stored
from tablemates.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    if schema_checks_enabled(spark):
        check_schemas(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which may differ from the declared one."""
    return read_parquet_as_stored(spark, _table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files added to its folder."""
    path = _table_path(data_dir, name)
    # A file stream source requires a folder or a glob, so a single file is read through a glob matching only it.
    source = (
        path
        if files.is_folder(spark, path)
        else _table_path(data_dir, "{" + name + "}")
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def check_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate the named tables, raising a single ``SchemaError`` listing all missing columns and type mismatches.

    Without this check, reading with a declared schema would fill a missing column with nulls.
    Extra columns are allowed.
    """
    errors = []
    for name in names:
        path = _table_path(data_dir, name)
        if files.exists(spark, path):
            errors += _find_type_mismatches(
                name, StructType.fromDDL(SCHEMAS[name]), spark.read.parquet(path).schema
            )
        else:
            errors.append(f"{name} is missing from {data_dir}")
    if errors:
        raise SchemaError("; ".join(errors))


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _find_type_mismatches(
    name: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{name} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_type_mismatches(
                f"{name}.{field.name}", field.dataType, actual_types.get(field.name)
            )
        ]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_type_mismatches(name, expected.elementType, actual.elementType)
    if expected.simpleString() == actual.simpleString():
        return []
    return [f"{name} is {actual.simpleString()}, expected {expected.simpleString()}"]
