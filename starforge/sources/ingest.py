"""Ingestion, audit and schema inference jobs for landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, size

from starforge.files import new_folder_path
from starforge.functions.text import inferred_type
from starforge.operators.lookups import lookup
from starforge.operators.numbering import add_surrogate_key
from starforge.session import materialize, scratch_folder
from starforge.sinks import catalog
from starforge.sinks.landing import write_csv_extract
from starforge.sinks.store import TableStore
from starforge.sources.extracts import Extracts
from starforge.sources.landing import read_csv_extract, read_csv_inferred
from starforge.sources.layouts import DELIVERED, ESTIMATED, LAYOUTS, PURCHASED, ROW_NO
from starforge.sources.order_files import (
    REASONS,
    accepted_records,
    field_value,
    file_records,
    judge_records,
    rejected_records,
)

ORDER_DAYS_SCHEMA = {
    PURCHASED: "date",
    "order_id": "string",
    "order_status": "string",
    "customer_id": "string",
    ESTIMATED: "date",
    DELIVERED: "date",
}


def read_order_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid order file records into a typed table, and quarantine invalid ones with their rejection reason."""
    store = TableStore(spark, target)
    validated_df = materialize(judge_records(Extracts(spark, source)["order_files"]))
    store.save_all(
        {
            "order_records": accepted_records(validated_df),
            "rejected_order_records": rejected_records(validated_df),
        }
    )
    return store.read("order_records")


def order_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each order file's accepted and rejected records, and identify any earlier file it duplicates."""
    files_df = Extracts(spark, source)["order_files"]
    counts_df = (
        judge_records(files_df)
        .groupBy("file_no")
        .agg(
            count("*").alias("records"),
            expr("count_if(reason IS NULL) AS accepted"),
            *(expr(f"count_if(reason = '{reason}') AS {reason}") for reason in REASONS),
        )
    )
    # Compare files by SHA-256 digest to avoid shuffling their content.
    digests_df = files_df.selectExpr("file_no", "sha2(content, 256) AS digest")
    originals_df = digests_df.groupBy("digest").agg(F.min("file_no").alias("original"))
    resent_df = lookup(digests_df, originals_df, "digest").selectExpr(
        "file_no", "nullif(original, file_no) AS resent_of"
    )
    return (
        resent_df.join(counts_df, "file_no", "left")
        .fillna(0, counts_df.columns)
        .select(*counts_df.columns, "resent_of")
    )


def infer_order_file_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the type of every column found in any order file, using all values across all files."""
    positions_expr = "transform(array_distinct(header), name -> struct(name, int(array_position(header, name)) - 1))"
    records_df = file_records(
        Extracts(spark, source)["order_files"],
        width=size("header"),
        places=expr(positions_expr),
    )
    fields_df = records_df.selectExpr(
        "*", "inline_outer(places) AS (column_name, place)"
    ).selectExpr(
        "column_name",
        # Count each file once, on its first record or on its null placeholder row if it has no records.
        "coalesce(index, 0) = 0 AS opens_file",
        "IF(size(fields) = width, get(fields, place), NULL) AS field",
    )
    value = col("value")
    return (
        fields_df.withColumn("value", field_value(col("field")))
        .groupBy("column_name")
        .agg(
            count_if("opens_file").alias("files"),
            count(value).alias("filled"),
            (count("field") - count(value)).alias("missing"),
            F.max(length(value)).alias("max_length"),
            inferred_type(value).alias("inferred_type"),
        )
    )


def stage_csv(
    spark: SparkSession, source: str, table: str, target: str | None = None
) -> DataFrame:
    """Stage the CSV file or folder `source` as a table, with names from the header and types inferred from all values.

    `_record_no` is each record's 1-based position.
    """
    return store_csv(TableStore(spark, target), source, table)


def store_csv(store: TableStore, path: str, table: str) -> DataFrame:
    records_df = read_csv_inferred(store.spark, path)
    sort_column = records_df.columns[0]
    return store.save(
        table,
        add_surrogate_key(records_df, "_record_no", [sort_column]).drop(sort_column),
    )


def review_csv_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the reviews to CSV files in a new folder and read them back, adding each record's position."""
    folder = target or scratch_folder(spark, "reviews")
    num_files = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    write_csv_extract(Extracts(spark, source)["raw_reviews"], folder, num_files)
    records_df = materialize(read_csv_extract(spark, folder, LAYOUTS["raw_reviews"]))
    return add_surrogate_key(records_df, "position", [ROW_NO]).drop(ROW_NO)


def append_conformed_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Recreate the catalog table `order_days`, then append the order extract and the order files to it."""
    extracts = Extracts(spark, source)
    root = target or scratch_folder(spark, "orders")
    database = database or catalog.database_for(root)
    catalog.create_database(spark, database, root)
    catalog.drop_table(spark, database, "order_days")
    catalog.create_table(
        spark,
        database,
        "order_days",
        ORDER_DAYS_SCHEMA,
        new_folder_path(root, "order_days"),
    )
    for batch_df in (
        extracts["raw_orders"],
        accepted_records(judge_records(extracts["order_files"])),
    ):
        catalog.append_rows(batch_df, database, "order_days")
    return catalog.read_table(spark, database, "order_days")
