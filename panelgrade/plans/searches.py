"""Reports on the grid searches logged in search_trials."""

from pyspark.sql import DataFrame, SparkSession

from panelgrade.operators import searches
from panelgrade.sources.inputs import read_table


def search_grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of F1 across folds per search and grid point."""
    return searches.point_scores(_read_trials(spark, data_dir))


def search_pick_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best grid point, breaking ties by grid order."""
    return searches.best_points(search_grid_results(spark, data_dir))


def search_pending_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fits in the default grid that each interrupted search must run on restart."""
    return searches.pending_fits(_read_trials(spark, data_dir), searches.Grid())


def search_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize F1 for each max_depth, max_iter and step_size value to narrow the next grid."""
    return searches.parameter_effects(
        searches.fit_scores(_read_trials(spark, data_dir))
    )


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_trials")
