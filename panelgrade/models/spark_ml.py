"""Convert Spark ML models to classifiers.

Spark ML models only store class and feature indices, so the caller supplies the corresponding
grades and column names.
"""

import json
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    OneVsRestModel,
    RandomForestClassificationModel,
)
from pyspark.ml.wrapper import JavaTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from panelgrade.errors import ModelError
from panelgrade.models.classifiers import (
    BoostedModel,
    Classifier,
    ForestModel,
    LogisticModel,
)
from panelgrade.models.node_tables import (
    ALL_CLASSES,
    collect_model_records,
    trees_from_nodes,
)
from panelgrade.models.tree_walk import LEAF, Tree
from panelgrade.sources.inputs import escape_glob, read_parquet

type BareModel = LogisticRegressionModel | RandomForestClassificationModel | OneVsRestModel

_BARE_MODELS = (
    LogisticRegressionModel,
    RandomForestClassificationModel,
    OneVsRestModel,
)

# The required subset of the schema that Spark ML uses to save an ensemble's nodes.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def load_bare_model(spark: SparkSession, model_path: str) -> BareModel:
    """Load a Spark ML classifier written by ``save``, detecting its type from the metadata."""
    return _read_model_class(spark, model_path).load(model_path)


def load_native_scorer(spark: SparkSession, model_path: str) -> JavaTransformer:
    """Load a model with Spark ML's native loader so that scoring runs in the JVM.

    PySpark's one-vs-rest model would send every row through Python once per class.
    """
    model_class = _read_model_class(spark, model_path)
    if model_class is OneVsRestModel:
        java_class = spark._jvm.org.apache.spark.ml.classification.OneVsRestModel
        return JavaTransformer(java_class.load(model_path))
    return model_class.load(model_path)


def _read_model_class(spark: SparkSession, model_path: str) -> type[BareModel]:
    try:
        metadata = spark.read.text(f"{escape_glob(model_path)}/metadata").first()
    except AnalysisException as error:
        raise ModelError(f"{model_path} holds no Spark ML model") from error
    saved_class = (
        json.loads(metadata.value)["class"] if metadata else "half-written model"
    )
    for model_class in _BARE_MODELS:
        if saved_class.endswith(f".{model_class.__name__}"):
            return model_class
    raise ModelError(f"{model_path} holds a {saved_class}, which cannot be imported")


def from_bare_model(
    spark: SparkSession,
    model: BareModel,
    model_path: str,
    classes: list,
    features: list[str],
) -> Classifier:
    """Convert a supported Spark ML model to a classifier, reading any trees from ``model_path``."""
    if isinstance(model, OneVsRestModel):
        if not all(
            isinstance(submodel, GBTClassificationModel) for submodel in model.models
        ):
            raise ModelError(
                "of one-vs-rest models, only boosted trees can be imported"
            )
        shape = (len(model.models), model.models[0].numFeatures)
        n_classes = len(classes)
    else:
        # These models report at least two classes, even when trained on only one.
        shape = (model.numClasses, model.numFeatures)
        n_classes = max(len(classes), 2)
    if shape != (n_classes, len(features)):
        raise ModelError(
            f"the model has {shape[0]} classes and {shape[1]} features, "
            f"but its training data has {len(classes)} and {len(features)}"
        )
    if isinstance(model, OneVsRestModel):
        classifier = _from_boosted(spark, model, model_path, classes, features)
    elif isinstance(model, RandomForestClassificationModel):
        classifier = _from_forest(spark, model, model_path, classes, features)
    else:
        classifier = _from_logistic(model, classes, features)
    return replace(classifier, spark_ml_folder=model_path)


def _from_logistic(
    model: LogisticRegressionModel, classes: list, features: list[str]
) -> LogisticModel:
    params = {"max_iter": model.getMaxIter()}
    if len(classes) == 1:
        # Spark returns an infinite intercept for a single class; any finite weights are equivalent.
        return LogisticModel(classes, features, params, [0.0], [[0.0] * len(features)])
    intercepts = model.interceptVector.toArray().tolist()
    coefficients = model.coefficientMatrix.toArray().tolist()
    if len(intercepts) < model.numClasses:
        # A binomial model treats the first class as the reference, with a score of 0.
        intercepts.insert(0, 0.0)
        coefficients.insert(0, [0.0] * model.numFeatures)
    return LogisticModel(classes, features, params, intercepts, coefficients)


def _from_forest(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    model_path: str,
    classes: list,
    features: list[str],
) -> ForestModel:
    leaf_counts = F.slice("nodeData.impurityStats", 1, len(classes))
    nodes_df = _read_saved_nodes(spark, model_path, ALL_CLASSES, lit(1.0), leaf_counts)
    (trees,) = _collect_trees(nodes_df)
    params = {"num_trees": len(trees), "max_depth": model.getMaxDepth()}
    return ForestModel(classes, features, params, trees)


def _from_boosted(
    spark: SparkSession,
    model: OneVsRestModel,
    model_path: str,
    classes: list,
    features: list[str],
) -> BoostedModel:
    node_dfs = []
    for idx, submodel in enumerate(model.models):
        weight = lit(submodel.treeWeights)[col("treeID")]
        value = array("nodeData.prediction")
        node_dfs.append(
            _read_saved_nodes(spark, f"{model_path}/model_{idx}", idx, weight, value)
        )
    first_model = model.models[0]
    params = {
        "max_depth": first_model.getMaxDepth(),
        "max_iter": first_model.getMaxIter(),
        "step_size": first_model.getStepSize(),
    }
    return BoostedModel(
        classes, features, params, _collect_trees(reduce(DataFrame.union, node_dfs))
    )


def _read_saved_nodes(
    spark: SparkSession,
    model_path: str,
    class_index: int,
    tree_weight: Column,
    leaf_values: Column,
) -> DataFrame:
    """Read a saved ensemble's nodes in the tree_nodes format, plus an is_categorical column."""
    node = col("nodeData")
    split = col("nodeData.split")
    return read_parquet(spark, _SAVED_NODES_SCHEMA, f"{model_path}/data").select(
        lit(class_index).alias("class_index"),
        col("treeID").alias("tree_no"),
        node["id"].alias("node_no"),
        tree_weight.alias("tree_weight"),
        split["featureIndex"].alias("feature_index"),
        coalesce(get(split["leftCategoriesOrThreshold"], 0), lit(0.0)).alias(
            "threshold"
        ),
        node["leftChild"].alias("left_node"),
        node["rightChild"].alias("right_node"),
        when(node["leftChild"] == LEAF, leaf_values)
        .otherwise(array())
        .alias("leaf_values"),
        (split["numCategories"] > 0).alias("is_categorical"),
    )


def _collect_trees(nodes_df: DataFrame) -> list[list[Tree]]:
    records = collect_model_records(nodes_df)
    if any(record["is_categorical"] for record in records):
        raise ModelError("trees that split on categories are not supported")
    return trees_from_nodes(records)
