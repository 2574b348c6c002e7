"""Access to the input and output tables of a job run."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shelfcast.frequency import FREQUENCIES, Frequency
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.registry import ModelRegistry, load_model
from shelfcast.operators.collection import with_load_id
from shelfcast.operators.covariates import RetailCalendar
from shelfcast.operators.distribution import repartition_if_few_files, deduplicate_by_id
from shelfcast.runtime import map_concurrently, new_scratch_path, run_concurrently
from shelfcast.schema import COLLECTION_ORDER, FREQUENCY, LOAD_ID, UPSERT_KEYS
from shelfcast.sources import csv_exports
from shelfcast.sources.tables import read_table, stream_table, open_versioned_table
from shelfcast.sources.versioned import VersionedTable

# A directory containing `<table>.parquet` for each table, or a mapping of table name to path.
Inputs = str | Mapping[str, str]


class Workspace:
    """A run's input tables and output directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, inputs: Inputs, output: str | None = None):
        self.spark = spark
        self.inputs = inputs
        self.output = str(output or new_scratch_path(spark, "output"))

    def is_named(self, table: str) -> bool:
        """Return whether an input table has an explicitly configured path."""
        return isinstance(self.inputs, Mapping) and table in self.inputs

    def location(self, table: str) -> str:
        """Return the path of an input table."""
        if not isinstance(self.inputs, Mapping):
            return f"{self.inputs}/{table}.parquet"
        if table not in self.inputs:
            raise ValueError(
                f"This job reads {table}, but no location was given for it"
            )
        return str(self.inputs[table])

    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, table, self.location(table))

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read several input tables concurrently."""
        return map_concurrently(self.spark, self.read, tables)

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, table, self.location(table))

    def messages(self, table: str, id_column: str) -> DataFrame:
        """Read JSON messages, deduplicate them by ID and repartition for parsing if needed."""
        return repartition_if_few_files(
            deduplicate_by_id(self.read(table).drop("sent_at"), id_column), id_column
        )

    def export_rows(self) -> DataFrame:
        """Parse the named CSV exports, falling back to csv_folder and then csv_files."""
        export_paths = {
            n: self.location(n) for n in csv_exports.NAMED_EXPORTS if self.is_named(n)
        }
        if export_paths:
            lines = csv_exports.read_named_export_lines(self.spark, export_paths)
        elif self.is_named("csv_folder"):
            lines = csv_exports.read_folder_lines(
                self.spark, self.location("csv_folder")
            )
        else:
            lines = csv_exports.explode_csv_lines(self.read("csv_files"))
        return csv_exports.parse_lines(lines)

    def calendar(self) -> RetailCalendar:
        """Build the retail calendar from the holiday and promotion inputs."""
        return RetailCalendar(*self.read_all("holiday_dates", "promotions"))

    def model(self, frequency: Frequency) -> TreeEnsemble:
        """Load the stored model for a frequency."""
        return load_model(self.spark, self.location("model_trees"), frequency)

    def prepared_with_model(
        self, prepare: Callable[[DataFrame, Frequency], DataFrame], frequency: Frequency
    ) -> tuple[DataFrame, TreeEnsemble]:
        """Prepare a frequency's collection for scoring and return it with the model.

        A registry model defines its own lags, so it must load first. A model in a tree table uses
        the frequency's lags, so it can load while the collection is prepared.
        """
        if ModelRegistry(self.spark, self.location("model_trees")).serving_version(
            frequency
        ):
            model = self.model(frequency)
            return (
                prepare(
                    self.read(frequency.table), frequency.with_lags(model.sales_lags)
                ),
                model,
            )
        prepared, model = run_concurrently(
            self.spark,
            lambda: prepare(self.read(frequency.table), frequency),
            lambda: self.model(frequency),
        )
        return prepared, model

    def registry(self) -> ModelRegistry:
        """Return the registry that this run saves models to."""
        return ModelRegistry(self.spark, f"{self.output}/models")

    def table(
        self, name: str, schema: StructType | str | None, **options
    ) -> VersionedTable:
        """Open an output table, passing `options` to `VersionedTable`."""
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, **options)

    def keyed_table(self, name: str, schema: StructType | str | None) -> VersionedTable:
        """Open an output table with its declared upsert key."""
        return self.table(name, schema, key=UPSERT_KEYS[name])

    def publish(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Replace an output table with `df` and read back the written rows."""
        table = self.table(name, df.schema, **options)
        return table.read_versions(table.replace(df))

    def publish_collection(self, name: str, features: DataFrame) -> DataFrame:
        """Publish feature rows as a collection that the forecast jobs can read."""
        return self.publish(
            name, with_load_id(features), sort_by=COLLECTION_ORDER
        ).drop(LOAD_ID)

    def publish_parsed(
        self, name: str, df: DataFrame, is_valid: Column, raw: str
    ) -> DataFrame:
        """Publish parsed rows to the `shelf=accepted` and `shelf=quarantine` partitions in one pass.

        Only quarantined rows keep the `raw` column, which holds the unparsed text.
        """
        classified = df.withColumns(
            {
                raw: when(~is_valid, col(raw)),
                "shelf": when(is_valid, "accepted").otherwise("quarantine"),
            }
        )
        return self.publish(name, classified, partition_by=["shelf"])

    def written(self, table: str) -> VersionedTable:
        """Open an output table using the name and schema of a declared table."""
        return open_versioned_table(self.spark, table, f"{self.output}/{table}")

    def collection_copy(self, frequency: Frequency) -> VersionedTable:
        """Return a writable copy of an input collection, created in the output on first use."""
        collection = self.written(frequency.table)
        if not collection.live_versions():
            collection.replace(self.read(frequency.table))
        return collection

    def per_frequency(
        self,
        build: Callable[[Frequency], DataFrame],
        frequencies: Sequence[Frequency] = FREQUENCIES,
    ) -> DataFrame:
        """Run `build` concurrently per frequency and union the results, tagged by frequency code."""

        def build_with_code(frequency: Frequency) -> DataFrame:
            return build(frequency).select(lit(frequency.code).alias(FREQUENCY), "*")

        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.spark, build_with_code, frequencies),
        )

    def per_collection(
        self, build: Callable[[DataFrame, Frequency], DataFrame]
    ) -> DataFrame:
        """Apply `build` to each frequency's input collection using `per_frequency`."""
        return self.per_frequency(
            lambda frequency: build(self.read(frequency.table), frequency)
        )
