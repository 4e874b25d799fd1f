"""Score delimited test files with saved models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from panelgrade.functions.scores import best_index, class_at
from panelgrade.jobs.load import parse_and_commit
from panelgrade.jobs.screening import report_rejections
from panelgrade.models.classifiers import Classifier
from panelgrade.operators import records
from panelgrade.operators.headers import file_layouts
from panelgrade.operators.metrics import evaluate, format_f1
from panelgrade.operators.scoring import predict_with_models
from panelgrade.schema import LINE_KEY
from panelgrade.session import materialize, stage_table
from panelgrade.sources.delimited import DelimitedFileSet, list_files, read_files
from panelgrade.sources.inputs import create_small_df
from panelgrade.sources.model_store import load_model
from panelgrade.sources.per_file import PerFileOutput

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = "file_id bigint, line_no bigint, quality int, predicted_quality int, probability double"

# An interrupted run loses progress on at most this many files.
FILES_PER_COMMIT = 1000


@dataclass(frozen=True)
class EvaluationResult:
    """Evaluation results for one or more models on a set of test files.

    Attributes:
        models: the loaded models, keyed by id.
        samples: the lines that could be scored.
        f1: each model's weighted F1 over all files, or None if no lines are labeled.
        by_file: model_id, file_id, n_scored, n_graded and f1 for every readable file.
    """

    models: dict[int, Classifier]
    samples: DataFrame
    f1: dict[int, float | None]
    by_file: DataFrame


def evaluate_files(
    file_set: DelimitedFileSet,
    model_dirs: Mapping[int, str],
    report_dir: str,
    strict: bool = False,
) -> EvaluationResult:
    """Score the 'test' files with each model in a single pass and report F1 on the labeled lines.

    Predictions are decoded to grades using each model's own class order. A grade that is not among
    a model's classes counts as a misclassification.
    """
    spark = file_set.files.sparkSession
    models = {
        model_id: load_model(spark, model_dir).for_declared_samples()
        for model_id, model_dir in model_dirs.items()
    }
    parsed = stage_table(records.parse_lines(file_set))
    report_rejections(file_set.files, parsed, report_dir, strict)
    samples = records.usable_lines(parsed, "test")
    predictions = predict_with_models(samples, models, ["file_id", "quality"])
    confusion_counts = materialize(predictions.groupBy(*predictions.columns).count())

    overall_f1 = evaluate(confusion_counts, ["model_id"], weight="count").select(
        "model_id", "f1"
    )
    f1 = dict.fromkeys(models) | dict(overall_f1.collect())
    for model_id, model_dir in model_dirs.items():
        log.info("%s (%s)", format_f1("Test", f1[model_id]), model_dir)

    join_keys = ["model_id", "file_id"]
    model_ids = explode(lit(list(models)).cast("array<bigint>"))
    by_file = (
        file_layouts(file_set.files)
        .filter("is_standard")
        .select(model_ids.alias("model_id"), "file_id")
        .join(evaluate(confusion_counts, join_keys, weight="count"), join_keys, "left")
        .fillna(0, ["n_scored", "n_graded"])
        .select(*join_keys, "n_scored", "n_graded", "f1")
    )
    return EvaluationResult(models, samples, f1, by_file)


def write_predictions(
    file_set: DelimitedFileSet, model: Classifier, output_dir: str
) -> PerFileOutput:
    """Write a prediction for every complete line of the 'test' files not yet in ``output_dir``.

    Previously rejected files are reprocessed.
    probability refers to the predicted grade, and is null for models that only output margins.
    """
    output = PerFileOutput(file_set.files.sparkSession, output_dir, PREDICTION_SCHEMA)
    pending_files = file_set.without(output.finished_files())
    parse_and_commit(
        output, pending_files, partial(_predict_lines, model), records.rejected_lines
    )
    return output


def _predict_lines(model: Classifier, parsed: DataFrame) -> DataFrame:
    lines = records.usable_lines(parsed, "test")
    scores = col("scores")
    return lines.withColumn("scores", model.scores()).select(
        *LINE_KEY,
        "quality",
        class_at(model.classes, best_index(scores)).alias("predicted_quality"),
        model.top_probability(scores).alias("probability"),
    )


def predict_path(
    spark: SparkSession,
    path: str,
    sep: str,
    model_dir: str,
    output_dir: str,
    files_per_commit: int = FILES_PER_COMMIT,
) -> PerFileOutput:
    """Run ``write_predictions`` on the files at ``path`` without opening already processed ones."""
    model = load_model(spark, model_dir).for_declared_samples()
    output = PerFileOutput(spark, output_dir, PREDICTION_SCHEMA)
    files = create_small_df(
        spark, [(uri,) for uri in list_files(spark, path)], "file_path string"
    )
    pending_files = files.join(
        output.finished_files(), "file_path", "left_anti"
    ).collect()
    for uris in batched(sorted(uri for (uri,) in pending_files), files_per_commit):
        write_predictions(read_files(spark, uris, "test", sep), model, output_dir)
    return output
