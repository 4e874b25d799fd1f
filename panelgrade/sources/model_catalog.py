"""Model catalog backed by the saved_models, linear_weights and tree_nodes tables."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelgrade.errors import ModelError, StorageError
from panelgrade.models.classifiers import (
    MAX_NODES,
    BoostedModel,
    Classifier,
    ForestModel,
    LogisticModel,
)
from panelgrade.models.node_tables import (
    ALL_CLASSES,
    Record,
    collect_model_records,
    nodes_from_trees,
    trees_from_nodes,
)
from panelgrade.operators.scoring import MODELS_PER_SCAN
from panelgrade.schema import TABLE_SCHEMAS
from panelgrade.session import stage_table
from panelgrade.sources.inputs import read_table, create_small_df

CATALOG_TABLES = ("saved_models", "linear_weights", "tree_nodes")


@dataclass(frozen=True)
class CatalogEntry:
    """A model's catalog metadata, excluding its weights."""

    model_id: int
    kind: str
    saved_at: datetime
    classes: list[int]
    features: list[str]
    params: dict[str, Any]


class ModelCatalog:
    """Loads and publishes models. Tables are reread per call, so running jobs see new models."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def entries(self, kind: str | None = None) -> list[CatalogEntry]:
        """List entries, optionally filtered by kind, oldest first with ties broken by model_id."""
        models_df = self._table("saved_models")
        if kind is not None:
            models_df = models_df.filter(col("model_kind") == kind)
        records = sorted(
            collect_model_records(models_df), key=itemgetter("saved_at", "model_id")
        )
        return [_parse_catalog_entry(record) for record in records]

    def newest_entry(self, kind: str | None = None) -> CatalogEntry:
        """Return the entry for the most recently saved model."""
        entries = self.entries(kind)
        if not entries:
            raise ModelError(
                f"the catalog in {self._data_dir} has no {kind or 'saved'} model"
            )
        return entries[-1]

    def newest(self, kind: str | None = None) -> Classifier:
        """Load the most recently saved model."""
        entry = self.newest_entry(kind)
        return self.load([entry])[entry.model_id]

    def models(self, kind: str | None = None) -> dict[int, Classifier]:
        """Load models, optionally filtered by kind, keyed by model_id and ordered oldest first."""
        return self.load(self.entries(kind))

    def groups(self, entries: Sequence[CatalogEntry]) -> list[list[CatalogEntry]]:
        """Split entries, in order, into one or more groups small enough to load at once."""
        node_counts = {}
        if len(entries) > 1 and any(
            entry.kind != LogisticModel.kind for entry in entries
        ):
            node_counts = dict(
                self._table("tree_nodes").groupBy("model_id").count().collect()
            )
        groups, n_nodes = [[]], 0
        for entry in entries:
            size = node_counts.get(entry.model_id, 0)
            if groups[-1] and (
                n_nodes + size > MAX_NODES or len(groups[-1]) == MODELS_PER_SCAN
            ):
                groups.append([])
                n_nodes = 0
            groups[-1].append(entry)
            n_nodes += size
        return groups

    def map_groups(
        self,
        func: Callable[[dict[int, Classifier]], DataFrame],
        kind: str | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each model group, optionally filtered by kind, and union the results.

        Each result is staged before the next group is loaded, so this scales to any catalog size.
        """
        *earlier_groups, last_group = self.groups(self.entries(kind))
        results = [stage_table(func(self.load(group))) for group in earlier_groups]
        return reduce(DataFrame.unionByName, results, func(self.load(last_group)))

    def load(self, entries: Sequence[CatalogEntry]) -> dict[int, Classifier]:
        """Load the given models, scanning each required weights table once."""
        linear_ids = [
            entry.model_id for entry in entries if entry.kind == LogisticModel.kind
        ]
        ensemble_ids = [
            entry.model_id for entry in entries if entry.kind != LogisticModel.kind
        ]
        weights = defaultdict(list)
        for table, model_ids in (
            ("linear_weights", linear_ids),
            ("tree_nodes", ensemble_ids),
        ):
            if model_ids:
                weights_df = self._table(table).filter(col("model_id").isin(model_ids))
                for record in collect_model_records(weights_df):
                    weights[record["model_id"]].append(record)
        return {
            entry.model_id: _model(entry, weights[entry.model_id]) for entry in entries
        }

    def publish(self, model: Classifier, model_dir: str) -> int:
        """Register a model at the current time and return its id. Missing tables are created.

        The entry is written after the weights, so the model becomes visible atomically.
        If a crash leaves orphaned weights, their model id is never reused.
        """
        table, weight_rows = _serialize_model(model.for_declared_samples())
        for name in CATALOG_TABLES:
            self._write(name, [], "ignore")
            if any(
                uri.endswith(f"/{name}.parquet")
                for uri in self._table(name).inputFiles()
            ):
                raise StorageError(
                    f"{name} in {self._data_dir} must be a folder to be added to"
                )
        max_ids = (
            self._table(name).agg(F.max("model_id")).first()[0]
            for name in CATALOG_TABLES
        )
        model_id = max(max_id or 0 for max_id in max_ids) + 1
        self._write(table, [(model_id, *row) for row in weight_rows], "append")
        saved_at = datetime.now(UTC).replace(tzinfo=None)
        metadata = (model.classes, model.features, model.params)
        entry = (model_id, model_dir, model.kind, saved_at, *metadata)
        self._write("saved_models", [entry], "append")
        return model_id

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def _write(self, name: str, rows: list[tuple], mode: str) -> None:
        df = create_small_df(self._spark, rows, TABLE_SCHEMAS[name])
        df.write.mode(mode).parquet(f"{self._data_dir}/{name}.parquet")


def _parse_catalog_entry(record: Record) -> CatalogEntry:
    return CatalogEntry(
        model_id=record["model_id"],
        kind=record["model_kind"],
        saved_at=record["saved_at"],
        classes=record["class_values"],
        features=record["feature_names"],
        params={
            name: value for name, value in record["params"].items() if value is not None
        },
    )


def _model(entry: CatalogEntry, parts: list[Record]) -> Classifier:
    metadata = (entry.classes, entry.features, entry.params)
    match entry.kind:
        case LogisticModel.kind:
            weights = sorted(parts, key=itemgetter("class_index"))
            intercepts = [weight["intercept"] for weight in weights]
            coefficients = [weight["coefficients"] for weight in weights]
            return LogisticModel(*metadata, intercepts, coefficients)
        case ForestModel.kind:
            trees = [tree for group in trees_from_nodes(parts) for tree in group]
            return ForestModel(*metadata, trees)
        case BoostedModel.kind:
            return BoostedModel(*metadata, trees_from_nodes(parts))
    raise ModelError(f"model {entry.model_id} is of the unknown kind {entry.kind!r}")


def _serialize_model(model: Classifier) -> tuple[str, list[tuple]]:
    """Return the model's target table name and its rows for that table, without model_id."""
    if isinstance(model, LogisticModel):
        weights = zip(model.intercepts, model.coefficients, strict=True)
        return "linear_weights", [(index, *row) for index, row in enumerate(weights)]
    is_forest = isinstance(model, ForestModel)
    groups = (
        [(ALL_CLASSES, model.trees)] if is_forest else enumerate(model.trees_by_class)
    )
    return "tree_nodes", [
        row for index, trees in groups for row in nodes_from_trees(trees, index)
    ]
