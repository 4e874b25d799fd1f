"""Write summary metrics for logged validation runs to a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelgrade.operators.runs import run_scores
from panelgrade.sources.outputs import OutputTable

RUN_METRICS_SCHEMA = (
    "run_id bigint, n_rows bigint, accuracy double, weighted_precision double, f1 double, "
    "reported_f1 decimal(5, 4)"
)


def record_run_metrics(
    scored_rows: DataFrame, runs: DataFrame, output_dir: str
) -> OutputTable:
    """Evaluate ``runs`` and upsert one row of metrics per run.

    reported_f1 is the F1 rounded to four decimals. A run with no logged results has null metrics.
    """
    table = OutputTable(runs.sparkSession, output_dir, RUN_METRICS_SCHEMA, ["run_id"])
    table.upsert(
        runs.select("run_id")
        .join(run_scores(scored_rows), "run_id", "left")
        .fillna(0, "n_rows")
        .withColumn("reported_f1", col("f1").cast("decimal(5, 4)"))
    )
    return table
