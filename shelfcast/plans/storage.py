"""Jobs that import document store exports, export CSV files and compact tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfcast.frequency import FREQUENCIES, Frequency
from shelfcast.operators.presplit import pooled_periods
from shelfcast.runtime import map_concurrently, materialize
from shelfcast.schema import FREQUENCY, SITE, UPSERT_KEYS
from shelfcast.sources.csv_exports import EXPORT_TYPES, NAMED_EXPORTS
from shelfcast.sources.tables import read_files
from shelfcast.sources.versioned import VersionedTable
from shelfcast.workspace import Inputs, Workspace

STORE_EXPORTS = {
    frequency: f"{frequency.collection}_export" for frequency in FREQUENCIES
}


def import_collections(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Import both collections from document store exports into tables optimized for per-site reads.

    Reads daily_export and weekly_export, each a JSON Lines file or directory in which IDs, dates
    and numbers may have type wrappers. Falls back to the collection's table if its export is not
    given. Writes every row, unchanged, to `daily_features` and `weekly_features`.
    """
    workspace = Workspace(spark, inputs, output)

    def import_collection(frequency: Frequency) -> DataFrame:
        export_name = STORE_EXPORTS[frequency]
        if workspace.is_named(export_name):
            rows = read_files(
                spark, frequency.table, workspace.location(export_name), "json"
            )
        else:
            rows = workspace.read(frequency.table)
        target_table = workspace.written(frequency.table)
        written_rows = target_table.read_versions(target_table.replace(rows))
        return written_rows.select(
            lit(frequency.collection).alias("collection_name"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, import_collection, FREQUENCIES)
    )


def export_presplit_files(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Export the four CSV inputs of `presplit_forecast`, pooled across sites, and read them back.

    Reads both collections. Overwrites the exports at daily_full_csv, daily_train_csv,
    weekly_full_csv and weekly_train_csv, which default to output subdirectories with those names.
    Training files exclude the holdout (the last 10% of each series).
    """
    workspace = Workspace(spark, inputs, output)
    target_paths = {
        name: (
            workspace.location(name)
            if workspace.is_named(name)
            else f"{workspace.output}/{name}"
        )
        for name in NAMED_EXPORTS
    }
    pooled = materialize(workspace.per_collection(pooled_periods))

    def export_csv(name: str) -> None:
        frequency_code, role = NAMED_EXPORTS[name]
        rows = pooled.filter(
            (col(FREQUENCY) == frequency_code) & (~col("is_holdout") | (role == "full"))
        )
        target_table = VersionedTable(
            spark, target_paths[name], None, file_format="csv"
        )
        target_table.replace(rows.select(*EXPORT_TYPES))

    map_concurrently(spark, export_csv, NAMED_EXPORTS)
    exported = Workspace(spark, target_paths, workspace.output).export_rows()
    return exported.select(FREQUENCY, "file_role", *EXPORT_TYPES)


def compact_tables(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compact each changed output table into a single version and return row counts by site.

    Streaming and refresh jobs only append deltas, which are merged on read. Run this periodically,
    while no other job is writing to the output. Collections missing from the output are copied in.
    """
    workspace = Workspace(spark, inputs, output)
    collection_copies = {
        frequency.table: workspace.collection_copy(frequency)
        for frequency in FREQUENCIES
    }
    tables = {
        name: workspace.keyed_table(name, None) for name in UPSERT_KEYS
    } | collection_copies

    def compact_table(name: str) -> DataFrame:
        tables[name].compact()
        row_counts = tables[name].read().groupBy(SITE).agg(count("*").alias("n_rows"))
        return row_counts.select(lit(name).alias("table_name"), "*")

    existing_names = [name for name, table in tables.items() if table.live_versions()]
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, compact_table, existing_names)
    )
