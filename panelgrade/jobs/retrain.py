"""Retrain with newly labeled samples and replace the served model only if F1 improves."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelgrade.functions.samples import is_usable
from panelgrade.models.trainers import Trainer
from panelgrade.models.training_set import TrainingSet
from panelgrade.operators.metrics import format_f1, weighted_f1
from panelgrade.operators.revisions import latest_samples
from panelgrade.operators.sample_sets import SampleSets
from panelgrade.session import materialize
from panelgrade.sources.model_store import load_model, save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrainingResult:
    """Validation results for the served model and the retrained model.

    Attributes:
        predictions: sample_id, quality, old_quality and new_quality of each validation sample.
    """

    predictions: DataFrame
    training_rows: int
    old_f1: float | None
    new_f1: float | None

    @property
    def replaced(self) -> bool:
        """Whether the new model has a higher F1. False on a tie or without validation rows."""
        return self.new_f1 is not None and self.new_f1 > self.old_f1


def retrain(
    sets: SampleSets, feed: DataFrame, trainer: Trainer, model_dir: str
) -> RetrainingResult:
    """Fit on the training set plus the feed's latest revisions, and promote the model if better.

    The class index is refitted, so the served and retrained models may have different classes. Both
    are evaluated on all usable validation samples; an unseen grade counts as a misclassification.
    """
    spark = feed.sparkSession
    served_model = load_model(spark, model_dir)
    new_samples = materialize(
        latest_samples(feed).filter(is_usable()).select(*sets.train.columns)
    )
    training_set = TrainingSet.from_samples(sets.train.unionByName(new_samples))
    retrained_model = trainer.fit(training_set)
    predictions = materialize(
        sets.validation.filter(is_usable()).select(
            "sample_id",
            "quality",
            served_model.prediction().alias("old_quality"),
            retrained_model.prediction().alias("new_quality"),
        )
    )
    old_f1, new_f1 = (
        weighted_f1(predictions, column) for column in ("old_quality", "new_quality")
    )
    log.info("%s; %s", format_f1("Served", old_f1), format_f1("Retrained", new_f1))
    result = RetrainingResult(predictions, training_set.n_rows, old_f1, new_f1)
    if result.replaced:
        save_model(spark, retrained_model, model_dir)
    return result
