"""Infer feature columns from delimited files and train one model per distinct feature set."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array

from panelgrade.functions.samples import feature_aliases
from panelgrade.models.trainers import Trainer
from panelgrade.models.training_set import TrainingSet
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.metrics import evaluate
from panelgrade.operators.own_columns import NumericCells
from panelgrade.schema import LINE_KEY
from panelgrade.session import map_concurrently, materialize
from panelgrade.sources.model_store import load_model, save_model

log = logging.getLogger(__name__)

# Most feature sets have few files, so fitting one at a time would underutilize the cluster.
MAX_CONCURRENT_FEATURE_SETS = 4


@dataclass(frozen=True)
class FeatureSetModel:
    """A saved model, identified by the minimum file id of its training files."""

    model_file_id: int
    folder: str
    features: list[str]
    training_rows: int


def train_per_feature_set(
    parsed: NumericCells, trainer: Trainer, output_dir: str, report_dir: str
) -> Iterator[FeatureSetModel]:
    """Fit one model per feature set in the training files and save each under ``output_dir``.

    A file's features are its non-label columns with at least one numeric value. The Parquet table
    ``columns`` in ``report_dir`` lists the used and excluded columns. Feature sets with no
    complete, labelled rows are skipped.
    """
    column_report = materialize(parsed.training_columns())
    column_report.write.parquet(f"{report_dir}/columns")
    file_features = materialize(
        column_report.filter("use = 'feature'")
        .groupBy("file_id")
        .agg(sort_array(collect_list("column_name")).alias("features"))
    )

    def train(feature_set: Row) -> FeatureSetModel | None:
        features, model_file_id = feature_set
        file_ids = file_features.filter(col("features") == lit(features)).select(
            "file_id"
        )
        samples = join_lookup(
            parsed.samples(features), file_ids, ["file_id"], "left_semi"
        )
        if samples.filter("reason IS NULL AND quality IS NOT NULL").isEmpty():
            log.warning("no complete, graded line has the features %s", features)
            return None
        training_set = TrainingSet.from_samples(
            samples, LINE_KEY, feature_aliases(features)
        )
        model_dir = f"{output_dir}/{model_file_id}"
        save_model(
            training_set.spark,
            replace(trainer.fit(training_set), features=features),
            model_dir,
        )
        return FeatureSetModel(model_file_id, model_dir, features, training_set.n_rows)

    feature_sets = (
        file_features.groupBy("features")
        .agg(F.min("file_id").alias("first"))
        .orderBy("first")
    )
    for batch in batched(feature_sets.toLocalIterator(), MAX_CONCURRENT_FEATURE_SETS):
        yield from filter(
            None,
            map_concurrently(
                file_features.sparkSession, train, batch, MAX_CONCURRENT_FEATURE_SETS
            ),
        )


def score_by_name(parsed: NumericCells, model_dir: str, report_dir: str) -> DataFrame:
    """Score the complete rows of every file whose header contains the saved model's features.

    Writes two Parquet tables to a new ``report_dir``: ``quarantine`` with these files' rejected
    lines, and ``files`` with each file's status, n_scored, n_graded and f1 to four decimal places.
    """
    model = load_model(parsed.files.sparkSession, model_dir)
    samples = parsed.samples(model.features)
    rejected_df = samples.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )
    rejected_df.write.parquet(f"{report_dir}/quarantine")
    prediction_col = replace(
        model, features=feature_aliases(model.features)
    ).prediction()
    predictions = samples.filter("reason IS NULL").select(
        *LINE_KEY, "quality", prediction_col.alias("predicted_quality")
    )
    f1 = col("f1").cast("decimal(5, 4)")
    report = (
        parsed.statuses(model.features)
        .join(evaluate(predictions, ["file_id"]), "file_id", "left")
        .select("file_id", "file_path", "status", "n_scored", "n_graded", f1)
    )
    report.fillna(0, ["n_scored", "n_graded"]).write.parquet(f"{report_dir}/files")
    return predictions
