"""Commands that read delimited files. A path may be a file, a directory or a glob pattern."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from panelgrade.cli.commands import (
    Commands,
    add_interval_argument,
    add_model_kind_argument,
)
from panelgrade.jobs.import_model import TrainingEvidence, import_bare_model
from panelgrade.jobs.load import load_files
from panelgrade.jobs.own_columns import score_by_name, train_per_feature_set
from panelgrade.jobs.predict import evaluate_files, predict_path
from panelgrade.jobs.train import train_on_files
from panelgrade.jobs.tune import GridSearch
from panelgrade.models.trainers import (
    PRODUCTION_TRAINERS,
    BoostedTrainer,
    ForestTrainer,
    LogisticTrainer,
    Trainer,
)
from panelgrade.operators.metrics import format_f1
from panelgrade.operators.own_columns import NumericCells
from panelgrade.operators.searches import Grid
from panelgrade.session import ensure_shared_dir, make_unique_name
from panelgrade.sources.delimited import ROLES, SEPARATOR_CHOICES, read_file_set
from panelgrade.sources.inputs import escape_glob
from panelgrade.streaming.ingest import IngestJob, make_file_batch_reader, watch_folder

_TRAINING_PATHS = {
    "train": "the training files",
    "validate": "the validation files",
    "output": "the model folder; a model already there is replaced",
}
_PRODUCTION_PATHS = {
    "train": "data/train",
    "validate": "data/validate",
    "output": "models/boosted",
}


def train_logistic(spark: SparkSession, args: Namespace) -> None:
    """Train, validate and save a logistic regression model."""
    _train(spark, args, LogisticTrainer(args.max_iter))


def train_forest(spark: SparkSession, args: Namespace) -> None:
    """Train, validate and save a random forest."""
    _train(spark, args, ForestTrainer(args.num_trees, args.max_depth))


def train_boosted(spark: SparkSession, args: Namespace) -> None:
    """Train, validate and save one-vs-rest boosted trees, the production model."""
    _train(spark, args, BoostedTrainer(args.max_depth, args.max_iter, args.step_size))


def tune_boosted(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a grid of boosted models, then refit, validate and save the best."""
    grid = Grid(tuple(args.max_depths), tuple(args.max_iters), tuple(args.step_sizes))
    results_dir = args.results or f"{args.output.rstrip('/')}-search"
    _train(spark, args, GridSearch(results_dir, grid, args.parallelism))


def train_own_columns(spark: SparkSession, args: Namespace) -> None:
    """Train and save one model per distinct set of numeric columns in the training files."""
    parsed = NumericCells.parse(read_file_set(spark, args.train, "train", args.sep))
    report_dir = _report_folder(spark, args)
    for model in train_per_feature_set(
        parsed, PRODUCTION_TRAINERS[args.kind], args.output, report_dir
    ):
        print(
            f"{model.folder}: fitted on {model.training_rows} lines of {', '.join(model.features)}"
        )
        _score_by_name(parsed, model.folder, f"{report_dir}/{model.model_file_id}")
    print(f"The columns used and left out are listed in {report_dir}/columns")


def score_own_columns(spark: SparkSession, args: Namespace) -> None:
    """Write predictions from a train-own-columns model for files that have its feature columns."""
    parsed = NumericCells.parse(read_file_set(spark, args.input, "test", args.sep))
    _score_by_name(parsed, args.model, _report_folder(spark, args)).write.parquet(
        args.output
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report the weighted F1 of a saved model of any kind on test files."""
    file_set = read_file_set(spark, args.test, "test", args.sep)
    result = evaluate_files(
        file_set, {0: args.model}, _report_folder(spark, args), args.strict
    )
    print(format_f1("Test", result.f1[0]))


def predict(spark: SparkSession, args: Namespace) -> None:
    """Write predicted grades incrementally, skipping files already in the output."""
    predict_path(spark, args.input, args.sep, args.model, args.output)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load files into a typed table; reloading a file replaces its rows."""
    load_files(read_file_set(spark, args.input, args.role, args.sep), args.output)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load files into a typed table as they appear in a landing folder."""
    job = IngestJob(
        spark, args.output, make_file_batch_reader(spark, args.role, args.sep)
    )
    job.start(watch_folder(spark, args.input), args.interval).awaitTermination()


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a native Spark ML model, adding class and feature metadata."""
    evidence = TrainingEvidence.from_files(
        read_file_set(spark, args.train, "train", args.sep)
    )
    model = import_bare_model(args.bare, evidence, args.output)
    print(f"Imported a {model.kind} model with the classes {model.classes}")


def _train(spark: SparkSession, args: Namespace, trainer: Trainer) -> None:
    file_set = read_file_set(spark, args.train, "train", args.sep).union(
        read_file_set(spark, args.validate, "validate", args.sep)
    )
    report_dir = _report_folder(spark, args)
    result = train_on_files(file_set, trainer, args.output, report_dir, args.strict)
    print(format_f1("Validation", result.f1))


def _score_by_name(parsed: NumericCells, model_dir: str, report_dir: str) -> DataFrame:
    predictions = score_by_name(parsed, model_dir, report_dir)
    file_report = predictions.sparkSession.read.parquet(
        f"{escape_glob(report_dir)}/files"
    )
    for row in file_report.orderBy("file_path").toLocalIterator():
        is_ok = row.status == "ok"
        print(
            format_f1(row.file_path, row.f1)
            if is_ok
            else f"{row.file_path}: {row.status}"
        )
    return predictions


def _report_folder(spark: SparkSession, args: Namespace) -> str:
    return f"{args.reports or ensure_shared_dir(spark)}/{make_unique_name('screening')}"


def register(commands: Commands) -> None:
    """Register this module's subcommands."""
    logistic_parser = commands.add(train_logistic, **_TRAINING_PATHS)
    _add_dataclass_arguments(logistic_parser, LogisticTrainer, "max_iter")

    forest_parser = commands.add(train_forest, **_TRAINING_PATHS)
    _add_dataclass_arguments(forest_parser, ForestTrainer, "num_trees", "max_depth")

    boosted_parser = commands.add(train_boosted)
    for option, path in _PRODUCTION_PATHS.items():
        help_text = f"{_TRAINING_PATHS[option]} (default: {path})"
        boosted_parser.add_argument(
            f"--{option}", default=path, metavar="PATH", help=help_text
        )
    _add_dataclass_arguments(
        boosted_parser, BoostedTrainer, "max_depth", "max_iter", "step_size"
    )

    tune_parser = commands.add(tune_boosted, **_TRAINING_PATHS)
    tune_parser.add_argument(
        "--results",
        metavar="PATH",
        help="the table of fold scores, from which a restart goes on (default: <output>-search)",
    )
    _add_dataclass_arguments(tune_parser, Grid, "max_depths", "max_iters", "step_sizes")
    _add_dataclass_arguments(tune_parser, GridSearch, "parallelism")

    evaluate_parser = commands.add(evaluate)
    evaluate_parser.add_argument("test", help="the test files")
    evaluate_parser.add_argument("model", help="the model folder")

    train_columns_parser = commands.add(
        train_own_columns,
        train="the training files",
        output="the parent of the model folders",
    )
    add_model_kind_argument(train_columns_parser)
    score_columns_parser = commands.add(
        score_own_columns,
        input="the files",
        model="the model folder",
        output="a new folder",
    )

    report_parsers = [
        logistic_parser,
        forest_parser,
        boosted_parser,
        tune_parser,
        evaluate_parser,
    ]
    for parser in report_parsers:
        parser.add_argument(
            "--strict",
            action="store_true",
            help="stop at any refused file or unusable line",
        )
    report_parsers += [train_columns_parser, score_columns_parser]
    for parser in report_parsers:
        parser.add_argument(
            "--reports",
            metavar="PATH",
            help="where runs leave their quarantine and file report (default: the shared folder)",
        )

    load_parser = commands.add(
        load, input="the files", output="the folder of the typed table"
    )
    watch_parser = commands.add(
        watch, input="the landing folder", output="the stream's own folder"
    )
    add_interval_argument(watch_parser)
    for parser in (load_parser, watch_parser):
        parser.add_argument(
            "--role", required=True, choices=ROLES, help="what the files are for"
        )

    predict_parser = commands.add(
        predict,
        input="the files",
        model="the model folder",
        output="the prediction folder",
    )
    import_parser = commands.add(
        import_model,
        bare="the folder written by Spark ML",
        train="the files that the model was trained on",
        output="the new model folder",
    )
    for parser in (
        *report_parsers,
        load_parser,
        watch_parser,
        predict_parser,
        import_parser,
    ):
        parser.add_argument(
            "--sep",
            default=";",
            choices=SEPARATOR_CHOICES,
            metavar="SEP",
            help="';' (default), ',' or 'auto' to go by each file's header",
        )


def _add_dataclass_arguments(
    parser: ArgumentParser, config_cls: type, *field_names: str
) -> None:
    """Add an option for each named dataclass field, using the field's default value."""
    for name in field_names:
        default = getattr(config_cls, name)
        is_list = isinstance(default, tuple)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            type=type(default[0] if is_list else default),
            nargs="+" if is_list else None,
            metavar="N",
            help=f"default: {default}",
        )
