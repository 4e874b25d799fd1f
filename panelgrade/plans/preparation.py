"""Profile, index and assemble the typed training and validation sets."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, posexplode

from panelgrade.functions.samples import NUM_FOLDS, fold_number, is_usable
from panelgrade.jobs.prepare import prepare_sets
from panelgrade.operators import features, labels
from panelgrade.operators.labels import ClassIndex
from panelgrade.operators.revisions import latest_samples
from panelgrade.operators.sample_sets import SampleSets, read_samples, union_sets
from panelgrade.schema import SAMPLE_KEY
from panelgrade.session import make_work_path
from panelgrade.sources.inputs import read_table
from panelgrade.sources.outputs import OutputTable


def strict_input_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the violations that would fail a strict training run, or raise if ``strict``."""
    sample_sets = SampleSets.read(spark, data_dir)
    if strict:
        sample_sets.require_clean()
    return sample_sets.faults()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each grade occurs in the training set and in the validation set."""
    sample_sets = SampleSets.read(spark, data_dir)
    return labels.compare_class_distributions(sample_sets.train, sample_sets.validation)


def label_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the training label index; the most frequent grade gets index 0."""
    index_df = labels.build_label_index(
        read_samples(spark, data_dir, "train"), "quality"
    )
    table = OutputTable(spark, make_work_path(spark, "index"), index_df.schema)
    table.replace(index_df)
    return table.read()


def label_index_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label index for a string column, the order priority."""
    orders = read_table(spark, data_dir, "orders")
    priorities = orders.select(orders.o_orderpriority.alias("class_value"))
    return labels.build_label_index(priorities, "class_value")


def label_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode validation labels with the training index.

    Unseen labels share one extra index.
    """
    sample_sets = SampleSets.read(spark, data_dir)
    encoded_df = labels.index_and_restore(sample_sets.validation, sample_sets.train)
    return encoded_df.select("sample_id", "quality", "label_index", "restored_quality")


def label_index_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index validation labels, keeping only samples whose label was seen in training."""
    seen_df = label_index_apply(spark, data_dir).filter(
        col("restored_quality").isNotNull()
    )
    return seen_df.drop("restored_quality")


def feature_vectors_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exploded feature vectors for all validation samples, with nulls as NaN."""
    vectors = features.assemble_features(
        read_samples(spark, data_dir, "validation"), "keep"
    )
    return features.explode_feature_vectors(vectors, SAMPLE_KEY)


def feature_vectors_skip_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exploded validation feature vectors, skipping samples with invalid features."""
    vectors = features.assemble_features(
        read_samples(spark, data_dir, "validation"), "skip"
    )
    return features.explode_feature_vectors(vectors, SAMPLE_KEY)


def prepared_sets_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, assemble and write both sets; return them with features as columns x0, x1, ..."""
    prepared = prepare_sets(
        SampleSets.read(spark, data_dir), make_work_path(spark, "prepared")
    )
    feature_array = vector_to_array("features")
    feature_cols = [
        feature_array[i].alias(f"x{i}") for i in range(len(prepared.features))
    ]
    return prepared.rows.select("set_name", "sample_id", "label_index", *feature_cols)


def one_vs_rest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary one-vs-rest target for each usable training sample and class."""
    train_df = read_samples(spark, data_dir, "train")
    targets = ClassIndex.fit(train_df).binary_targets(train_df.filter(is_usable()))
    return targets.select("sample_id", "class_index", "class_quality", "target")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean and standard deviation to compare the two sets."""
    sample_sets = SampleSets.read(spark, data_dir)
    return union_sets(
        *map(features.profile_features, (sample_sets.train, sample_sets.validation))
    )


def feature_shift_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each lab's feature mean shift from the training set to detect instrument bias."""
    samples = latest_samples(read_table(spark, data_dir, "incoming_samples"))
    return features.mean_shifts(
        samples, ["lab_id"], read_samples(spark, data_dir, "train")
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each training feature, using the tree models' bin count."""
    return features.quantile_cuts(read_samples(spark, data_dir, "train"))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable training sample to a cross-validation fold."""
    usable_df = read_samples(spark, data_dir, "train").filter(is_usable())
    return usable_df.select(
        "sample_id", "quality", fold_number(SAMPLE_KEY).alias("fold_no")
    )


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out and training rows per class and fold.

    Helps identify classes that are too rare for cross-validation.
    """
    sizes = array(
        *(count_if(col("fold_no") == fold_no) for fold_no in range(NUM_FOLDS))
    )
    return (
        fold_assignment(spark, data_dir)
        .groupBy("quality")
        .agg(sizes.alias("sizes"), count("*").alias("n_rows"))
        .select("quality", "n_rows", posexplode("sizes").alias("fold_no", "n_held_out"))
        .withColumn("n_fitted", col("n_rows") - col("n_held_out"))
        .drop("n_rows")
    )
