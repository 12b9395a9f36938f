"""Parse raw JSON responses from the list service API into member and order records.

The parsers return valid and rejected records in one DataFrame. A rejected row has a ``reason`` and its
``raw`` text; ``record_no`` is null if the whole page was rejected. A malformed page is never partially parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.functions.dates import parse_iso_time_utc
from tablemates.functions.text import null_if_empty
from tablemates.functions.variants import (
    get_json_array,
    get_json_integer,
    get_json_map,
    parse_json_strict,
    get_json_string,
)
from tablemates.sources.exports import read_whole_files

# JSON objects may contain duplicate keys, in which case the last value wins. Parse pages with these settings.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def read_page_files(spark: SparkSession, folder: str, resource: str) -> DataFrame:
    """Read a folder of ``<page id>.json`` files as pages of one resource, with modification time as ``fetched_at``."""
    return read_whole_files(spark, folder, "json").select(
        F.col("file_no").alias("page_id"),
        F.lit(resource).alias("resource"),
        F.col("modified_at").alias("fetched_at"),
        F.col("text").alias("body"),
        "path",
    )


def parse_member_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``members`` array into rows with the member table's columns."""
    return _parse_pages(
        pages,
        "members",
        id=null_if_empty(get_json_string("record", "$.id")),
        email_address=get_json_string("record", "$.email_address"),
        status=get_json_string("record", "$.status"),
        merge_fields=F.transform_values(
            get_json_map("record", "$.merge_fields"),
            lambda _, value: get_json_string(value),
        ),
        last_changed=parse_iso_time_utc(get_json_string("record", "$.last_changed")),
    )


def parse_order_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's ``orders`` array into rows with the order table's columns."""

    def parse_order_line(line: Column) -> Column:
        return F.struct(
            get_json_string(line, "$.product_title").alias("product_title"),
            get_json_integer(line, "$.quantity").try_cast("int").alias("quantity"),
            get_json_integer(line, "$.price_cents").alias("price_cents"),
        )

    customer = F.struct(
        get_json_string("record", "$.customer.email_address").alias("email_address")
    )
    return _parse_pages(
        pages,
        "orders",
        order_id=get_json_integer("record", "$.id"),
        processed_at=parse_iso_time_utc(get_json_string("record", "$.processed_at")),
        customer=F.when(get_json_map("record", "$.customer").isNotNull(), customer),
        lines=F.transform(get_json_array("record", "$.lines"), parse_order_line),
    )


def _parse_pages(pages: DataFrame, resource: str, **fields: Column) -> DataFrame:
    """Explode each page's array and extract ``fields`` from every ``record``. The first field is the record ID."""
    id_column = next(iter(fields))
    page_reject_reason = (
        F.when(null_if_empty("body").isNull(), "empty_body")
        .when(F.isnull("document"), "not_json")
        .when(F.isnull("records"), f"no_{resource}_array")
    )
    return (
        pages.filter(F.col("resource") == resource)
        .withColumn("document", parse_json_strict("body"))
        .withColumn("records", get_json_array("document", f"$.{resource}"))
        .withColumn("reason", page_reject_reason)
        .withColumn("raw", F.when(F.isnotnull("reason"), F.col("body")))
        .select(
            "page_id",
            "fetched_at",
            "reason",
            "raw",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .filter("reason IS NOT NULL OR position IS NOT NULL")
        .withColumns({"record_no": F.col("position") + 1, **fields})
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.isnull(id_column), "no_id"))
        )
        .withColumn("raw", F.expr("if(reason = 'no_id', to_json(record), raw)"))
        .select("page_id", "record_no", "fetched_at", *fields, "reason", "raw")
    )
