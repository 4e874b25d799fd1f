"""Measure the F1 error caused by refitting the class index on the file being scored.

A model predicts indices into its training classes. If a test file's grades are indexed by their
frequency in that file instead, the same index can refer to different grades. This audit quantifies
the error to show which metrics previously reported that way are still reliable.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, when

from panelgrade.functions.scores import class_at, index_of
from panelgrade.models.classifiers import Classifier
from panelgrade.operators.labels import class_order
from panelgrade.operators.metrics import evaluate
from panelgrade.operators.scoring import stack_model_outputs
from panelgrade.session import materialize

_PAIR = ["model_id", "file_id"]


def audit_refit(lines: DataFrame, models: Mapping[int, Classifier]) -> DataFrame:
    """Compute n_rows, n_shifted, refit_f1 and true_f1 per model and file with labeled lines.

    n_shifted counts the lines whose per-file label index differs from the model's.
    """
    confusion_df = materialize(
        _with_per_file_label_index(_confusion_cells(lines, models))
    )
    n_shifted = when(~col("own_index").eqNullSafe(col("model_index")), col("n_lines"))
    audit_df = confusion_df.groupBy(*_PAIR).agg(
        F.sum("n_lines").alias("n_rows"),
        F.sum(n_shifted.otherwise(0)).alias("n_shifted"),
    )
    refit_metrics_df = evaluate(
        confusion_df, _PAIR, "own_index", "predicted_index", "n_lines"
    )
    true_metrics_df = evaluate(
        confusion_df, _PAIR, "quality", "predicted_quality", "n_lines"
    )
    for name, metrics_df in (
        ("refit_f1", refit_metrics_df),
        ("true_f1", true_metrics_df),
    ):
        audit_df = audit_df.join(
            metrics_df.select(*_PAIR, col("f1").alias(name)), _PAIR
        )
    return audit_df


def _confusion_cells(lines: DataFrame, models: Mapping[int, Classifier]) -> DataFrame:
    def build_outputs(model_id: int) -> list[Column]:
        classes = models[model_id].classes
        predicted = models[model_id].predicted_index()
        return [
            index_of(classes, col("quality")),
            predicted,
            class_at(classes, predicted),
        ]

    labeled_df = lines.filter(col("quality").isNotNull())
    schema = "model_index int, predicted_index int, predicted_quality int"
    scored_df = stack_model_outputs(
        labeled_df, ["file_id", "quality"], "model_id", models, schema, build_outputs
    )
    return scored_df.groupBy(*scored_df.columns).agg(count("*").alias("n_lines"))


def _with_per_file_label_index(confusion_df: DataFrame) -> DataFrame:
    """Index grades by per-file frequency. A window partition holds at most one confusion matrix."""
    grade_count = F.sum("n_lines").over(Window.partitionBy(*_PAIR, "quality"))
    frequency_window = Window.partitionBy(*_PAIR).orderBy(*class_order("quality"))
    return confusion_df.withColumn("n_rows", grade_count).withColumn(
        "own_index", dense_rank().over(frequency_window) - 1
    )
