"""Train and score on named numeric columns of any table. String labels are supported."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import IntegerType, NumericType

from panelgrade.errors import InputError
from panelgrade.functions.samples import (
    is_complete,
    is_usable,
    feature_aliases,
    quote_column_name,
)
from panelgrade.functions.scores import best_index, class_at
from panelgrade.models.classifiers import Classifier
from panelgrade.models.trainers import Trainer
from panelgrade.models.training_set import TrainingSet
from panelgrade.operators.metrics import format_f1, weighted_f1
from panelgrade.operators.sample_sets import union_sets
from panelgrade.session import stage_table
from panelgrade.sources.model_store import save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableTrainingResult:
    """Result of ``train_on_tables``.

    Attributes:
        skipped: skipped row counts, keyed by set name and reason.
        f1: weighted F1 on the validation rows, or None if there are none.
    """

    model: Classifier
    training_rows: int
    skipped: dict[tuple[str, str], int]
    f1: float | None


def as_samples(df: DataFrame, features: Sequence[str], class_column: str) -> DataFrame:
    """Select the features as their ``feature_aliases`` and the label as quality (int or string)."""
    _require_features(df, features)
    if class_column not in df.columns or class_column in features:
        raise InputError(f"{class_column} must be a column other than the features")
    is_int = isinstance(df.schema[class_column].dataType, IntegerType)
    label_col = col(quote_column_name(class_column)).cast("int" if is_int else "string")
    feature_cols = (col(quote_column_name(name)).cast("double") for name in features)
    return df.select(*feature_cols, label_col).toDF(
        *feature_aliases(features), "quality"
    )


def train_on_tables(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    class_column: str,
    trainer: Trainer,
    model_dir: str,
) -> TableTrainingResult:
    """Fit on labelled rows with finite features, saving the model only after validation.

    Duplicates are kept, string labels are compared exactly, and unseen labels count as errors.
    """
    aliases = feature_aliases(features)
    splits = (
        as_samples(df, features, class_column) for df in (train_df, validation_df)
    )
    samples = stage_table(
        union_sets(*splits).withColumn("row_no", monotonically_increasing_id())
    )
    reason_col = when(~is_complete(aliases), "invalid_feature").otherwise(
        "missing_class"
    )
    skip_counts = (
        samples.filter(~is_usable(aliases)).groupBy("set_name", reason_col).count()
    )
    skipped = {
        (set_name, reason): n_rows
        for set_name, reason, n_rows in sorted(skip_counts.collect())
    }
    for (set_name, reason), n_rows in skipped.items():
        log.info("skipping %d rows of the %s set: %s", n_rows, set_name, reason)

    training_set = TrainingSet.from_samples(
        samples.filter("set_name = 'train'"), ["row_no"], aliases
    )
    fitted_model = trainer.fit(training_set)
    holdout_df = samples.filter("set_name = 'validation'")
    f1 = weighted_f1(
        holdout_df.withColumn("predicted_quality", fitted_model.prediction())
    )
    log.info(format_f1("Validation", f1))
    model = replace(fitted_model, features=list(features), class_column=class_column)
    save_model(training_set.spark, model, model_dir)
    return TableTrainingResult(model, training_set.n_rows, skipped, f1)


def score_table(df: DataFrame, model: Classifier) -> DataFrame:
    """Return rows with finite features, adding predicted_class and its probability.

    No label column is required. The probability is null for models that only output margins.
    """
    _require_features(df, model.features)
    scores = model.scores()
    return df.filter(is_complete(model.features)).withColumns(
        {
            "predicted_class": class_at(model.classes, best_index(scores)),
            "probability": model.top_probability(scores),
        }
    )


def _require_features(df: DataFrame, features: Sequence[str]) -> None:
    if not features:
        raise InputError("name at least one feature column")
    for name in features:
        if name not in df.columns:
            raise InputError(f"the table lacks the feature column {name}")
        if not isinstance(dtype := df.schema[name].dataType, NumericType):
            raise InputError(
                f"the feature {name} is {dtype.simpleString()}, but must be a number"
            )
