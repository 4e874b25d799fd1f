"""Score samples with multiple models in a single scan, without a join or a shuffle."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from panelgrade.functions.samples import is_complete, is_usable
from panelgrade.functions.scores import best_index
from panelgrade.models.classifiers import BoostedModel, Classifier
from panelgrade.operators.metrics import evaluate

# More models in one scan would make its generated code too large to compile.
MODELS_PER_SCAN = 16


def stack_model_outputs[Name](
    samples: DataFrame,
    passthrough_cols: Sequence[str],
    name_column: str,
    model_names: Collection[Name],
    output_schema: str,
    build_outputs: Callable[[Name], list[Column]],
) -> DataFrame:
    """Return one row per sample and model with the passthrough columns, model name and outputs.

    The columns from ``build_outputs`` are cast to the DDL ``output_schema``. Model names are
    bigints if ``name_column`` is model_id and strings otherwise. ``model_names`` may be empty.
    """
    name_type = "bigint" if name_column == "model_id" else "string"
    row_type = StructType.fromDDL(f"{name_column} {name_type}, {output_schema}")
    output_structs = {
        f"_variant_{i}": struct(lit(name), *build_outputs(name)).cast(row_type)
        for i, name in enumerate(model_names)
    }
    # Project the structs first: subexpression elimination applies to projections, not generators.
    exploded_outputs = inline(array(*output_structs).cast(ArrayType(row_type)))
    return samples.withColumns(output_structs).select(
        *passthrough_cols, exploded_outputs
    )


def predict_with_models[Name](
    samples: DataFrame,
    models: Mapping[Name, Classifier],
    passthrough_cols: Sequence[str],
    name_column: str = "model_id",
) -> DataFrame:
    """Return the passthrough columns, model name and predicted_quality per sample and model."""
    return stack_model_outputs(
        samples,
        passthrough_cols,
        name_column,
        models,
        "predicted_quality int",
        lambda name: [models[name].prediction()],
    )


def predict_with_selected_model(
    models: Mapping[int, Classifier], selected_id: Column
) -> Column:
    """Return the grade predicted by each row's ``selected_id`` model, or null if none matches."""
    predictions = [
        model.prediction(where=selected_id == model_id)
        for model_id, model in models.items()
    ]
    return array_max(array(*predictions).cast("array<int>"))


def score_by_class(
    samples: DataFrame, models: Mapping[int, Classifier], value_column: str
) -> DataFrame:
    """Compute confidence scores, with one row per model, complete sample and class.

    Returns model_id, sample_id, class_quality, the model's confidence in that class as
    ``value_column``, and is_predicted.
    """

    def build_outputs(model_id: int) -> list[Column]:
        model = models[model_id]
        confidences = model.confidences(col(f"scores_{model_id}"))
        return [lit(model.classes), confidences, col(f"best_{model_id}")]

    score_cols = {}
    for model_id, model in models.items():
        scores = model.scores()
        score_cols |= {
            f"scores_{model_id}": scores,
            f"best_{model_id}": best_index(scores),
        }
    scored_df = samples.filter(is_complete()).withColumns(score_cols)
    schema = "classes array<int>, confidences array<double>, best int"
    stacked_df = stack_model_outputs(
        scored_df, ["sample_id"], "model_id", models, schema, build_outputs
    )
    return stacked_df.select(
        "*", posexplode("confidences").alias("index", value_column)
    ).select(
        "model_id",
        "sample_id",
        get("classes", col("index")).alias("class_quality"),
        value_column,
        (col("index") == col("best")).alias("is_predicted"),
    )


def evaluate_by_iteration(
    samples: DataFrame,
    models: Mapping[int, BoostedModel],
    stops: Sequence[int] | None = None,
) -> DataFrame:
    """Run ``evaluate`` on the staged boosting predictions per model_id and n_iterations.

    If ``stops`` is given, evaluate only at those iteration counts, which every model must reach.
    """

    def build_outputs(model_id: int) -> list[Column]:
        return [lit(models[model_id].classes), models[model_id].staged_indices(stops)]

    valid_df = samples.filter(is_usable())
    schema = "classes array<int>, indices array<int>"
    staged_df = stack_model_outputs(
        valid_df, ["quality"], "model_id", models, schema, build_outputs
    )
    stage = col("stage")
    predictions_df = staged_df.select(
        "*", posexplode("indices").alias("stage", "index")
    ).select(
        "model_id",
        (stage + 1 if stops is None else get(lit(list(stops)), stage)).alias(
            "n_iterations"
        ),
        "quality",
        get("classes", col("index")).alias("predicted_quality"),
    )
    return evaluate(predictions_df, ["model_id", "n_iterations"])


def count_prediction_changes[Name](
    samples: DataFrame,
    model_pairs: Mapping[Name, tuple[Classifier, Classifier]],
    name_column: str,
) -> DataFrame:
    """Cross-tabulate the old and new predictions of each model pair on the complete samples.

    Returns the pair's name, old_quality, new_quality and the sample counts for each combination.
    """

    def build_outputs(name: Name) -> list[Column]:
        return [model.prediction() for model in model_pairs[name]]

    complete_df = samples.filter(is_complete())
    schema = "old_quality int, new_quality int"
    predictions_df = stack_model_outputs(
        complete_df, ["quality"], name_column, model_pairs, schema, build_outputs
    )
    return predictions_df.groupBy(name_column, "old_quality", "new_quality").agg(
        count("*").alias("n_samples"),
        count("quality").alias("n_graded"),
        count_if(col("quality") == col("old_quality")).alias("n_old_right"),
        count_if(col("quality") == col("new_quality")).alias("n_new_right"),
    )
