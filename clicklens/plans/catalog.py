"""The catalog tables that report jobs read by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.workspace import new_run_dir
from clicklens.sources.tables import PRODUCT_INFO_SCHEMA, USER_INFO_SCHEMA, USER_VISIT_ACTION_SCHEMA

CATALOG_TABLES = {
    "user_visit_action": USER_VISIT_ACTION_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "product_info": PRODUCT_INFO_SCHEMA,
}


def null_counts(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its rows, and those in which the column is NULL."""
    counts = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array(
            *(
                F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"))
                for c in table.columns
            )
        ).alias("columns"),
    )
    return counts.select("row_count", F.inline("columns")).select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count"
    )


def publish_table(table: DataFrame, name: str, folder: str) -> None:
    """Write ``table`` to ``folder`` and then point the catalog name to it.

    The name moves only once all files are there, so a failed write leaves the old table.
    """
    spark = table.sparkSession
    table.write.parquet(folder)
    written = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == written:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        # other columns need a new entry; the files of an external table stay
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, folder, "parquet")


def publish_catalog_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the catalog tables by those of ``base_dir`` and report what they hold.

    Rows, columns and values stay as they are.  Each run writes to a folder of its
    own before the name moves to it; the files of earlier runs stay.
    """
    folder = new_run_dir(spark, "catalog")
    for name in CATALOG_TABLES:
        publish_table(spark.read.parquet(f"{base_dir}/{name}.parquet"), name, f"{folder}/{name}")
    return reduce(DataFrame.unionByName, (null_counts(spark.table(name), name) for name in CATALOG_TABLES))


# Reference SQL (DuckDB) for the report above.
PUBLISH_CATALOG_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*)::BIGINT AS row_count, "
    f'(count(*) - count("{column}"))::BIGINT AS null_count FROM {name}'
    for name, schema in CATALOG_TABLES.items()
    for column in schema.fieldNames()
)
