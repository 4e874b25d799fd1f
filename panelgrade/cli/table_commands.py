"""Commands that read the Parquet input tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelgrade.cli.commands import (
    Commands,
    add_interval_argument,
    add_model_kind_argument,
)
from panelgrade.errors import InputError
from panelgrade.jobs import any_table
from panelgrade.jobs.compare import compare_models
from panelgrade.jobs.merge_predictions import merge_predictions
from panelgrade.jobs.prepare import PreparedSets, prepare_sets
from panelgrade.jobs.retrain import retrain
from panelgrade.jobs.run_metrics import record_run_metrics
from panelgrade.jobs.tune import refit_logged_winner
from panelgrade.models.trainers import PRODUCTION_TRAINERS, LogisticTrainer
from panelgrade.operators.metrics import format_f1
from panelgrade.operators.sample_sets import SampleSets
from panelgrade.plans import (
    files,
    fits,
    preparation,
    runs,
    saved_models,
    searches,
    streams,
    training,
)
from panelgrade.sources.inputs import read_table, stream_table
from panelgrade.sources.model_catalog import ModelCatalog
from panelgrade.sources.model_store import load_model, save_models
from panelgrade.sources.outputs import OutputTable
from panelgrade.sources.per_file import PerFileOutput
from panelgrade.streaming.feed_monitors import DailyF1Monitor, ClassIndexMonitor
from panelgrade.streaming.ingest import IngestJob, make_line_batch_reader
from panelgrade.streaming.job import StreamJob
from panelgrade.streaming.log_monitors import RunF1Monitor, SearchProgressMonitor
from panelgrade.streaming.scoring import ScoreAsOfArrival, ScoreWithNewest

_DATA_HELP = "the folder of input tables"
_PER_FILE_PARTS = {
    "rows": PerFileOutput.rows,
    "quarantine": PerFileOutput.quarantine,
    "files": PerFileOutput.files,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            fits,
            preparation,
            runs,
            saved_models,
            searches,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write them all as Parquet."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args)


def read(spark: SparkSession, args: Namespace) -> None:
    """Show the first committed rows of a job's output, or write them all as plain Parquet."""
    if args.part:
        df = _PER_FILE_PARTS[args.part](PerFileOutput.open(spark, args.folder))
    else:
        df = OutputTable.open(spark, args.folder).read()
    _write_or_show(df, args)


def train_table(spark: SparkSession, args: Namespace) -> None:
    """Train, validate and save a model on named columns of any two Parquet tables."""
    tables = spark.read.parquet(args.train), spark.read.parquet(args.validate)
    result = any_table.train_on_tables(
        *tables,
        args.features,
        args.class_column,
        PRODUCTION_TRAINERS[args.kind],
        args.output,
    )
    print(format_f1("Validation", result.f1))


def score_table(spark: SparkSession, args: Namespace) -> None:
    """Predict the class of each complete row of a Parquet table that has the model's features."""
    df = spark.read.parquet(args.input)
    _write_or_show(any_table.score_table(df, load_model(spark, args.model)), args)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Index and assemble the training and validation sets, and store them."""
    sample_sets = SampleSets.read(spark, args.data)
    if args.strict:
        sample_sets.require_clean()
    prepare_sets(sample_sets, args.output)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Fit all three model families on prepared sets and rank them."""
    comparison = compare_models(
        PreparedSets.read(spark, args.prepared).as_samples(), args.output
    )
    for model in (
        comparison.select("f1_rank", "model_kind", "f1").distinct().sort(1, 2).collect()
    ):
        print(f"{model.f1_rank}. {format_f1(model.model_kind, model.f1)}")


def refit_winner(spark: SparkSession, args: Namespace) -> None:
    """Refit, validate and save the boosted model with the best logged hyperparameters."""
    trials = read_table(spark, args.data, "search_trials")
    result = refit_logged_winner(trials, SampleSets.read(spark, args.data), args.output)
    if result is None:
        raise InputError("no logged search has a score on the grid")
    print(f"{format_f1('Validation', result.f1)} with {result.model.params}")


def retrain_logistic(spark: SparkSession, args: Namespace) -> None:
    """Retrain with the feed's labelled samples; replace the served model only if F1 improves."""
    feed = read_table(spark, args.data, "incoming_samples")
    result = retrain(
        SampleSets.read(spark, args.data), feed, LogisticTrainer(), args.model
    )
    print("Replaced the served model" if result.replaced else "Kept the served model")


def export_models(spark: SparkSession, args: Namespace) -> None:
    """Export each catalog model to its own folder."""
    catalog = ModelCatalog(spark, args.data)
    for group in catalog.groups(catalog.entries()):
        for model_dir in save_models(spark, catalog.load(group), args.output).values():
            print(model_dir)


def publish_model(spark: SparkSession, args: Namespace) -> None:
    """Publish a saved model to the catalog, making it available to running streams."""
    model_id = ModelCatalog(spark, args.data).publish(
        load_model(spark, args.model), args.model
    )
    print(f"Published as model {model_id}")


def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert the feed's new and changed days into the current predictions table."""
    feed = read_table(spark, args.data, "incoming_samples")
    merge_predictions(feed, load_model(spark, args.model), args.output)


def record_runs(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the logged validation runs and write the results to a metrics table."""
    log_tables = (
        read_table(spark, args.data, name) for name in ("scored_rows", "scoring_runs")
    )
    record_run_metrics(*log_tables, args.output)


def stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Stream csv_lines into a typed table."""
    _run_stream(
        IngestJob(spark, args.output, make_line_batch_reader(spark, args.data)),
        "csv_lines",
        args,
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score the sample feed with the catalog's models."""
    job_class = ScoreAsOfArrival if args.as_of_arrival else ScoreWithNewest
    _run_stream(
        job_class(spark, args.output, ModelCatalog(spark, args.data)),
        "incoming_samples",
        args,
    )


def stream_daily_f1(spark: SparkSession, args: Namespace) -> None:
    """Monitor a model's F1 by measurement date."""
    _run_stream(
        DailyF1Monitor(spark, args.output, load_model(spark, args.model)),
        "incoming_samples",
        args,
    )


def stream_classes(spark: SparkSession, args: Namespace) -> None:
    """Monitor the feed's class counts and class order."""
    job = ClassIndexMonitor(spark, args.output, ModelCatalog(spark, args.data))
    _run_stream(job, "incoming_samples", args)


def stream_runs(spark: SparkSession, args: Namespace) -> None:
    """Monitor the F1 of validation runs as they are logged."""
    _run_stream(RunF1Monitor(spark, args.output), "scored_rows", args)


def stream_searches(spark: SparkSession, args: Namespace) -> None:
    """Monitor grid search progress as trials are logged."""
    _run_stream(SearchProgressMonitor(spark, args.output), "search_trials", args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _run_stream(job: StreamJob, table_name: str, args: Namespace) -> None:
    job.start(
        stream_table(job.spark, args.data, table_name), args.interval
    ).awaitTermination()


def register(commands: Commands) -> None:
    """Register this module's subcommands."""
    query_parser = commands.add(query, data=_DATA_HELP)
    query_names = sorted(get_named_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="NAME", help="one of %(choices)s"
    )
    read_parser = commands.add(read)
    read_parser.add_argument(
        "folder", help="a table, or the output folder of predict or load"
    )
    read_parser.add_argument(
        "--part", choices=_PER_FILE_PARTS, help="needed for predict and load"
    )
    train_parser = commands.add(
        train_table,
        train="the training table",
        validate="the held-out table",
        output="the model",
    )
    train_parser.add_argument("--features", required=True, nargs="+", metavar="COLUMN")
    train_parser.add_argument("--class-column", required=True, metavar="COLUMN")
    add_model_kind_argument(train_parser)
    score_parser = commands.add(
        score_table, input="the table", model="the model folder"
    )
    for parser in (query_parser, read_parser, score_parser):
        parser.add_argument(
            "--output", metavar="PATH", help="a new folder for the result"
        )

    prepare_parser = commands.add(
        prepare, data=_DATA_HELP, output="the folder of the prepared sets"
    )
    prepare_parser.add_argument(
        "--strict", action="store_true", help="stop at any unusable sample"
    )

    commands.add(
        compare, prepared="the output of prepare", output="the comparison table"
    )
    commands.add(refit_winner, data=_DATA_HELP, output="the model folder")
    commands.add(
        retrain_logistic, data=_DATA_HELP, model="the folder of the served model"
    )
    commands.add(
        export_models, data=_DATA_HELP, output="the parent of the model folders"
    )
    commands.add(publish_model, data=_DATA_HELP, model="the model folder")
    commands.add(
        merge_feed,
        data=_DATA_HELP,
        model="the model folder",
        output="the prediction table",
    )
    commands.add(record_runs, data=_DATA_HELP, output="the metrics table")

    paths = {
        "data": _DATA_HELP,
        "output": "the stream's own folder, from which a restart goes on",
    }
    stream_scores_parser = commands.add(stream_scores, **paths)
    stream_scores_parser.add_argument(
        "--as-of-arrival",
        action="store_true",
        help="use the model in force when each row was received, instead of the newest",
    )
    add_interval_argument(stream_scores_parser)
    add_interval_argument(
        commands.add(stream_daily_f1, model="the model folder", **paths)
    )
    for handler in (stream_lines, stream_classes, stream_runs, stream_searches):
        add_interval_argument(commands.add(handler, **paths))
