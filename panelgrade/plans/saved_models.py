"""Batch scoring and model comparison for the models in the catalog."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from panelgrade.functions.samples import is_sampled, is_usable
from panelgrade.jobs.merge_predictions import merge_predictions
from panelgrade.jobs.predict import PREDICTION_SCHEMA, evaluate_files, write_predictions
from panelgrade.models.classifiers import MODEL_KINDS, Classifier
from panelgrade.operators import metrics, records, scoring
from panelgrade.operators.metrics import F1_DECIMALS, evaluate
from panelgrade.operators.refit_audit import audit_refit
from panelgrade.operators.revisions import latest_samples
from panelgrade.operators.sample_sets import read_samples
from panelgrade.schema import SAMPLE_KEY
from panelgrade.session import make_work_path
from panelgrade.sources.delimited import read_landed_file_set
from panelgrade.sources.inputs import read_table, create_small_df
from panelgrade.sources.model_catalog import ModelCatalog
from panelgrade.sources.model_store import load_model, save_model, save_models

QUICK_CHECK_FRACTION = 0.1


def score_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logistic model's class probabilities for complete validation samples."""
    return _score_validation(spark, data_dir, "logistic", "probability")


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each random forest's class probabilities for complete validation samples."""
    return _score_validation(spark, data_dir, "forest", "probability")


def score_saved_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boosted model's class margins for complete validation samples."""
    return _score_validation(spark, data_dir, "boosted", "margin")


def boosted_f1_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boosted model's validation F1 per iteration to tune the iteration count."""
    evaluate_fn = partial(
        scoring.evaluate_by_iteration, read_samples(spark, data_dir, "validation")
    )
    scores = ModelCatalog(spark, data_dir).map_groups(evaluate_fn, "boosted")
    n_rounds = col("n_iterations").alias("n_rounds")
    return scores.select("model_id", n_rounds, "n_rows", "n_correct", "f1")


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by weighted F1 on the usable validation samples."""
    confusion_df = _validation_confusion_counts(spark, data_dir)
    scores = evaluate(confusion_df, ["model_id", "model_kind"], weight="count")
    # An unpartitioned window is safe here: there is only one row per model.
    rank = (
        F.rank()
        .over(Window.orderBy(F.round("f1", F1_DECIMALS).desc()))
        .alias("f1_rank")
    )
    return scores.select("model_id", "model_kind", "n_rows", "accuracy", "f1", rank)


def saved_model_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation precision, recall and F1 per model and class to find missed classes."""
    totals = metrics.class_totals(
        _validation_confusion_counts(spark, data_dir), ["model_id"], weight="count"
    )
    class_metrics = metrics.with_class_metrics(totals).drop("n_rows", "n_scored")
    return class_metrics.withColumnRenamed("class", "quality")


def saved_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation confusion matrix to show how grades are misclassified."""
    confusion_df = _validation_confusion_counts(spark, data_dir)
    return metrics.confusion_counts(confusion_df, ["model_id"], weight="count")


def sampled_f1_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's F1 on one deterministic 10% validation sample, as a quick check."""
    usable_df = read_samples(spark, data_dir, "validation").filter(is_usable())
    confusion_df = _validation_confusion_counts(
        spark, data_dir, is_sampled(SAMPLE_KEY, QUICK_CHECK_FRACTION)
    )
    scores = evaluate(confusion_df, ["model_id"], weight="count")
    return (
        read_table(spark, data_dir, "saved_models")
        .join(scores, "model_id", "left")
        .select(
            "model_id",
            lit(usable_df.count()).cast("bigint").alias("n_rows"),
            coalesce("n_graded", lit(0)).alias("n_sampled"),
            col("f1").alias("f1_estimate"),
        )
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model over an existing one, reload it, and count changed predictions."""
    samples = read_samples(spark, data_dir, "validation")
    return ModelCatalog(spark, data_dir).map_groups(partial(_save_and_reload, samples))


def _save_and_reload(samples: DataFrame, originals: dict[int, Classifier]) -> DataFrame:
    spark = samples.sparkSession
    models = list(originals.values())
    models_to_overwrite = dict(zip(originals, models[-1:] + models[:-1], strict=True))
    model_dirs = save_models(
        spark, models_to_overwrite, make_work_path(spark, "models")
    )
    model_pairs = {}
    for model_id, model_dir in model_dirs.items():
        save_model(spark, originals[model_id], model_dir)
        model_pairs[model_id] = (originals[model_id], load_model(spark, model_dir))

    n_changed = when(col("old_quality") != col("new_quality"), col("n_samples"))
    counts = (
        scoring.count_prediction_changes(samples, model_pairs, "model_id")
        .groupBy("model_id", col("new_quality").alias("class_quality"))
        .agg(
            F.sum("n_samples").alias("n_predicted"), F.sum(n_changed).alias("n_changed")
        )
    )
    classes = create_small_df(
        spark,
        [
            (model_id, class_index, reloaded_model.kind, quality)
            for model_id, (_, reloaded_model) in model_pairs.items()
            for class_index, quality in enumerate(reloaded_model.classes)
        ],
        "model_id bigint, class_index int, model_kind string, class_quality int",
    )
    class_counts = classes.join(counts, ["model_id", "class_quality"], "left").fillna(0)
    return class_counts.select(*classes.columns, "n_predicted", "n_changed")


def model_swap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes on the feed between the two latest models of each kind."""
    catalog = ModelCatalog(spark, data_dir)
    entries = catalog.entries()
    latest_two = [
        [entry for entry in entries if entry.kind == kind][-2:] for kind in MODEL_KINDS
    ]
    entry_pairs = [pair for pair in latest_two if len(pair) == 2]
    groups = catalog.groups([entry for pair in entry_pairs for entry in pair])
    models = reduce(dict.__or__, map(catalog.load, groups))
    model_pairs = {
        new.kind: (models[old.model_id], models[new.model_id])
        for old, new in entry_pairs
    }
    samples = latest_samples(read_table(spark, data_dir, "incoming_samples"))
    return scoring.count_prediction_changes(samples, model_pairs, "model_kind")


def f1_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy and F1 per lab to find where it underperforms."""
    feed = read_table(spark, data_dir, "incoming_samples")
    model = ModelCatalog(spark, data_dir).newest()
    # Score before deduplicating to shuffle one prediction column instead of eleven features.
    samples = latest_samples(feed.withColumn("predicted_quality", model.prediction()))
    scores = evaluate(samples, ["lab_id"])
    n_samples = col("n_rows").alias("n_samples")
    return scores.select("lab_id", n_samples, "n_scored", "n_graded", "accuracy", "f1")


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logistic model's predictions for the feed in daily batches."""
    model = ModelCatalog(spark, data_dir).newest("logistic")
    feed = read_table(spark, data_dir, "incoming_samples")
    return merge_predictions(feed, model, make_work_path(spark, "predictions")).read()


def predict_f1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model, then compute its weighted F1 on each readable test file."""
    test_files = read_landed_file_set(spark, data_dir).only("test")

    def save_and_evaluate(models: dict[int, Classifier]) -> DataFrame:
        model_dirs = save_models(spark, models, make_work_path(spark, "models"))
        return evaluate_files(
            test_files, model_dirs, make_work_path(spark, "screening")
        ).by_file

    return ModelCatalog(spark, data_dir).map_groups(save_and_evaluate)


def predict_to_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest logistic model's predictions for the test files."""
    catalog = ModelCatalog(spark, data_dir)
    if not catalog.entries("logistic"):
        return create_small_df(spark, [], PREDICTION_SCHEMA)
    test_files = read_landed_file_set(spark, data_dir).only("test")
    output_dir = make_work_path(spark, "predictions")
    return write_predictions(test_files, catalog.newest("logistic"), output_dir).rows()


def label_refit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logistic model's true F1 with its F1 under a label index refit per test file."""
    parsed_df = records.parse_lines(read_landed_file_set(spark, data_dir).only("test"))
    audit_fn = partial(audit_refit, records.usable_lines(parsed_df, "test"))
    return ModelCatalog(spark, data_dir).map_groups(audit_fn, "logistic")


def _validation_confusion_counts(
    spark: SparkSession, data_dir: str, is_wanted: Column | bool = True
) -> DataFrame:
    """Count usable validation samples by model, quality and predicted_quality."""
    usable_df = read_samples(spark, data_dir, "validation").filter(
        is_usable() & is_wanted
    )

    def count_predictions(models: dict[int, Classifier]) -> DataFrame:
        predictions = scoring.predict_with_models(usable_df, models, ["quality"])
        kind_cols = [
            when(col("model_id") == model_id, model.kind)
            for model_id, model in models.items()
        ]
        confusion_df = predictions.groupBy(*predictions.columns).count()
        return confusion_df.withColumn("model_kind", concat_ws("", *kind_cols))

    return ModelCatalog(spark, data_dir).map_groups(count_predictions)


def _score_validation(
    spark: SparkSession, data_dir: str, kind: str, column: str
) -> DataFrame:
    samples = read_samples(spark, data_dir, "validation")
    score_fn = partial(scoring.score_by_class, samples, value_column=column)
    return ModelCatalog(spark, data_dir).map_groups(score_fn, kind)
