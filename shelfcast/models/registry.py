"""Model persistence: tables with one row per tree, and a registry that versions them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.frequency import Frequency
from shelfcast.models.ensemble import Node, Tree, TreeEnsemble
from shelfcast.runtime import create_small_df
from shelfcast.schema import TABLE_SCHEMAS
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import VersionedTable

# The model is serialized with every scoring task, so its size is checked on load.
MAX_TREES = 10_000

SAVED_MODEL_SCHEMA = (
    f"{TABLE_SCHEMAS['model_trees']}, sales_lags array<int>, "
    "feature_order array<struct<feature: string, lag_periods: int>>"
)


def _model_from_table(trees: DataFrame, frequency: Frequency) -> TreeEnsemble:
    name = frequency.model_name
    rows = (
        trees.filter(col("model_name") == name).orderBy("tree_id").take(MAX_TREES + 1)
    )
    if not 0 < len(rows) <= MAX_TREES:
        raise ValueError(
            f"Expected 1 to {MAX_TREES} stored trees for the model {name!r}"
        )
    return TreeEnsemble(
        tuple(rows[0].asDict().get("sales_lags", frequency.sales_lags)),
        tuple(
            Tree(row.tree_weight, tuple(Node(*node) for node in row.nodes))
            for row in rows
        ),
    )


def _model_to_table(spark: SparkSession, model: TreeEnsemble, name: str) -> DataFrame:
    rows = (
        (tree_id, name, tree.weight, tree.nodes, model.sales_lags, model.inputs)
        for tree_id, tree in enumerate(model.trees)
    )
    return create_small_df(spark, rows, SAVED_MODEL_SCHEMA).coalesce(1)


@dataclass(frozen=True)
class ModelRegistry:
    """A store of all saved versions of each model, with a pointer to the serving version.

    A version is fully written before the pointer can reference it, so a failure at any point
    leaves a complete model serving.
    """

    spark: SparkSession
    path: str

    def save(
        self,
        frequency: Frequency,
        model: TreeEnsemble,
        sku_codes: DataFrame | None = None,
    ) -> str:
        """Save a model with its lags, feature order and optional SKU codes; return the version."""
        trees = _model_to_table(self.spark, model, frequency.model_name)
        version = self._versions(frequency).replace(trees)
        if sku_codes is not None:
            sku_codes.write.parquet(
                f"{self.path}/{frequency.model_name}/sku_codes/{version}"
            )
        return version

    def serve(self, frequency: Frequency, version: str) -> None:
        """Promote a saved version to serving. Pass an earlier version to roll back."""
        self._versions(frequency).bookmark("serving", version)

    def serving_version(self, frequency: Frequency) -> str | None:
        """Return the serving version, or None if no version has been promoted yet."""
        return self._versions(frequency).bookmarked("serving")

    def load(self, frequency: Frequency, version: str) -> TreeEnsemble:
        """Load a saved model version."""
        return _model_from_table(
            self._versions(frequency).read_versions(version), frequency
        )

    def release(
        self,
        frequency: Frequency,
        model: TreeEnsemble,
        sku_codes: DataFrame | None = None,
    ) -> TreeEnsemble:
        """Save a model, reload it and promote it to serving. Return the reloaded model."""
        version = self.save(frequency, model, sku_codes)
        reloaded = self.load(frequency, version)
        self.serve(frequency, version)
        return reloaded

    def _versions(self, frequency: Frequency) -> VersionedTable:
        table_path = f"{self.path}/{frequency.model_name}/trees"
        return VersionedTable(self.spark, table_path, SAVED_MODEL_SCHEMA)


def load_model(
    spark: SparkSession, location: str, frequency: Frequency
) -> TreeEnsemble:
    """Load the frequency's serving model from a registry, falling back to a table of trees.

    A registry model uses the lags it was saved with; a plain table uses the frequency's lags.
    """
    registry = ModelRegistry(spark, location)
    version = registry.serving_version(frequency)
    if version is not None:
        return registry.load(frequency, version)
    return _model_from_table(read_table(spark, "model_trees", location), frequency)
