"""Schema validation and data quality checks for the training and validation sets."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnan, lit, struct, when
from pyspark.sql.types import IntegralType, NumericType

from panelgrade.errors import InputError
from panelgrade.functions.samples import is_finite, is_usable
from panelgrade.operators.joins import join_lookup
from panelgrade.schema import FEATURES
from panelgrade.session import materialize
from panelgrade.sources.inputs import read_table

# Column name -> (accepted source type, target type).
_COLUMN_TYPES = {
    "sample_id": (IntegralType, "bigint"),
    **dict.fromkeys(FEATURES, (NumericType, "double")),
    "quality": (IntegralType, "int"),
}


def conform_to_schema(samples: DataFrame, set_name: str) -> DataFrame:
    """Validate the required columns and cast them to the declared types."""
    for name, (accepted_type, target_type) in _COLUMN_TYPES.items():
        if name not in samples.columns:
            raise InputError(f"the {set_name} set lacks the column {name}")
        actual_type = samples.schema[name].dataType
        if not isinstance(actual_type, accepted_type):
            raise InputError(
                f"{name} is {actual_type.simpleString()} in the {set_name} set, but must be {target_type}"
            )
    return samples.selectExpr(
        *(
            f"CAST({name} AS {target_type}) AS {name}"
            for name, (_, target_type) in _COLUMN_TYPES.items()
        )
    )


def read_samples(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the 'train' or 'validation' table and conform it to the declared schema."""
    return conform_to_schema(
        read_table(spark, data_dir, f"{set_name}_samples"), set_name
    )


@dataclass(frozen=True)
class SampleSets:
    """Training and validation samples with the same schema."""

    train: DataFrame
    validation: DataFrame

    @classmethod
    def checked(cls, train: DataFrame, validation: DataFrame) -> Self:
        """Create a validated pair of sets, rejecting mismatched or non-numeric columns."""
        unmatched_cols = sorted(set(train.columns) ^ set(validation.columns))
        if unmatched_cols:
            raise InputError(
                f"only one of the two sets has the columns {', '.join(unmatched_cols)}"
            )
        return cls(
            conform_to_schema(train, "train"),
            conform_to_schema(validation, "validation"),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the train_samples and validation_samples tables and validate their schemas."""
        return cls.checked(
            read_table(spark, data_dir, "train_samples"),
            read_table(spark, data_dir, "validation_samples"),
        )

    def faults(self) -> DataFrame:
        """Report violations by set_name, column_name and fault, with n_rows and first_sample_id."""
        checks = [
            _violation_struct(name, _classify_feature_violation(col(name)))
            for name in FEATURES
        ]
        checks.append(
            _violation_struct("quality", when(col("quality").isNull(), "null"))
        )
        agg_exprs = [
            count("*").alias("n_rows"),
            F.min("sample_id").alias("first_sample_id"),
        ]
        invalid_df = (
            union_sets(self.train, self.validation)
            .filter(~is_usable())
            .select("set_name", "sample_id", inline(array(*checks)))
            .filter(col("fault").isNotNull())
        )
        train_labels_df = materialize(self.train.select("quality").distinct())
        labeled_df = self.validation.filter(col("quality").isNotNull())
        unseen_df = join_lookup(
            labeled_df, train_labels_df, ["quality"], "left_anti"
        ).select(
            lit("validation").alias("set_name"),
            "sample_id",
            lit("quality").alias("column_name"),
            lit("unseen").alias("fault"),
        )
        return (
            invalid_df.unionByName(unseen_df)
            .groupBy("set_name", "column_name", "fault")
            .agg(*agg_exprs)
        )

    def require_clean(self) -> None:
        """Raise InputError listing each column and violation if either set has invalid rows."""
        violations = [
            f"{row.set_name}.{row.column_name} is {row.fault} in {row.n_rows} rows, "
            f"first in sample {row.first_sample_id}"
            for row in sorted(self.faults().collect())
        ]
        if violations:
            raise InputError("; ".join(violations))


def union_sets(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, tagging each row's source in set_name."""
    return train.select(lit("train").alias("set_name"), "*").unionByName(
        validation.select(lit("validation").alias("set_name"), "*")
    )


def _violation_struct(column_name: str, violation: Column) -> Column:
    return struct(lit(column_name).alias("column_name"), violation.alias("fault"))


def _classify_feature_violation(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(isnan(value), "nan")
        .when(~is_finite(value), "infinite")
    )
