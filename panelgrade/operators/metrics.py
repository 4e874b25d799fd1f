"""Classification metrics computed for any number of groups at once.

All metrics derive from sums per group and class, so partial aggregation runs before each shuffle
and a skewed group costs no more than scanning its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

# F1 scores equal to this many decimals differ only by floating-point summation order.
F1_DECIMALS = 9


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def class_f1(n_true_positives: Column, n_actual: Column, n_predicted: Column) -> Column:
    """Compute a class's F1 from its counts, returning 0 if the class does not occur."""
    return _safe_divide(2 * n_true_positives, n_actual + n_predicted)


def class_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    actual: str = "quality",
    predicted: str = "predicted_quality",
    weight: str | None = None,
) -> DataFrame:
    """Compute n_actual, n_predicted and n_hits (true positives) per group and ``class``.

    These counts cover rows with both a label and a prediction. Every row is also counted under its
    actual class (possibly null) in n_rows, and in n_scored if it has a prediction. ``weight`` names
    a column holding the number of samples each row represents.
    """
    row_weight = col(weight) if weight else lit(1)
    is_scored = col(predicted).isNotNull()
    is_evaluable = is_scored & col(actual).isNotNull()
    is_actual = col("class").eqNullSafe(col(actual))
    is_predicted = col("class") == col(predicted)
    row_classes = when(
        col(actual) != col(predicted), array(actual, predicted)
    ).otherwise(array(actual))

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, row_weight).otherwise(0))

    return (
        rows.withColumn("class", explode(row_classes))
        .groupBy(*group_cols, "class")
        .agg(
            weighted_count_if(is_actual).alias("n_rows"),
            weighted_count_if(is_actual & is_scored).alias("n_scored"),
            weighted_count_if(is_actual & is_evaluable).alias("n_actual"),
            weighted_count_if(is_predicted & is_evaluable).alias("n_predicted"),
            weighted_count_if(is_actual & is_predicted).alias("n_hits"),
        )
    )


def with_class_metrics(totals_df: DataFrame) -> DataFrame:
    """Add per-class precision, recall and F1 to ``class_totals``, using 0 on division by zero."""
    return totals_df.withColumns(
        {
            "class_precision": _safe_divide("n_hits", "n_predicted"),
            "class_recall": _safe_divide("n_hits", "n_actual"),
            "class_f1": class_f1(col("n_hits"), col("n_actual"), col("n_predicted")),
        }
    )


def evaluate(
    rows: DataFrame,
    group_cols: Sequence[str] = (),
    actual: str = "quality",
    predicted: str = "predicted_quality",
    weight: str | None = None,
) -> DataFrame:
    """Compute n_rows, n_scored, n_graded, n_correct, accuracy, weighted_precision and f1 per group.

    The three metrics cover the n_graded rows with both a label and a prediction, and are null if
    there are none. Classes are weighted by support, so one seen only in predictions has no weight.
    """
    per_class_df = with_class_metrics(
        class_totals(rows, group_cols, actual, predicted, weight)
    )

    def weighted_avg(metric: str) -> Column:
        return try_divide(F.sum(col("n_actual") * col(metric)), F.sum("n_actual"))

    return per_class_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_actual").alias("n_graded"),
        F.sum("n_hits").alias("n_correct"),
        try_divide(F.sum("n_hits"), F.sum("n_actual")).alias("accuracy"),
        weighted_avg("class_precision").alias("weighted_precision"),
        weighted_avg("class_f1").alias("f1"),
    )


def weighted_f1(rows: DataFrame, predicted: str = "predicted_quality") -> float | None:
    """Return the weighted F1 of rows with a label and a prediction, or None if there are none."""
    return evaluate(rows, predicted=predicted).select("f1").first().f1


def format_f1(set_name: str, f1: float | None) -> str:
    """Format the F1 summary line that jobs report."""
    if f1 is None:
        return f"{set_name} F1 is undefined: no graded rows"
    return f"{set_name} F1 score = {f1:.4f}"


def confusion_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    actual: str = "quality",
    predicted: str = "predicted_quality",
    weight: str | None = None,
) -> DataFrame:
    """Return each group's sparse confusion matrix with n_rows and row-normalized label_share."""
    count_expr = F.sum(weight) if weight else count("*")
    confusion_df = rows.groupBy(*group_cols, actual, predicted).agg(
        count_expr.alias("n_rows")
    )
    label_total = F.sum("n_rows").over(Window.partitionBy(*group_cols, actual))
    return confusion_df.withColumn("label_share", col("n_rows") / label_total)
