"""An output store that overwrites rows independently for each delimited source file."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelgrade.operators.joins import join_lookup
from panelgrade.schema import FILE_REPORT_SCHEMA, QUARANTINE_SCHEMA
from panelgrade.session import make_unique_name
from panelgrade.sources.outputs import OutputTable


class PerFileOutput:
    """Stores output rows, quarantined lines and a report for delimited files in one directory.

    Rows and quarantined lines are appended with a load id. They become visible once the report,
    written last, references that load for their file. A partial load is therefore never visible,
    and reloading a file replaces all of its rows without rewriting those of other files.
    """

    def __init__(self, spark: SparkSession, folder: str, row_schema: str):
        def make_table(
            name: str, schema: str, key: tuple[str, ...] = ()
        ) -> OutputTable:
            return OutputTable(
                spark, f"{folder}/{name}", f"{schema}, load_id string", key
            )

        self.folder = folder
        self._rows = make_table("rows", row_schema)
        self._quarantine = make_table("quarantine", QUARANTINE_SCHEMA)
        self._files = make_table("files", FILE_REPORT_SCHEMA, ("file_id",))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing output store."""
        stored_schema = OutputTable.open(spark, f"{folder}/rows").schema
        return cls(spark, folder, StructType(stored_schema.fields[:-1]).toDDL())

    def commit(self, report: DataFrame, rows: DataFrame, quarantine: DataFrame) -> None:
        """Commit the results for the files in ``report`` under a new load id."""
        load_id = lit(make_unique_name("load"))
        self._rows.append(rows.withColumn("load_id", load_id))
        self._quarantine.append(quarantine.withColumn("load_id", load_id))
        self._files.upsert(report.withColumn("load_id", load_id))

    def files(self) -> DataFrame:
        """Return the report for all processed files."""
        return self._files.read().drop("load_id")

    def finished_files(self) -> DataFrame:
        """Return the report for accepted files. Rejected files may still be fixed and reloaded."""
        return self.files().filter(col("status") == "ok")

    def rows(self) -> DataFrame:
        """Return the rows from each file's latest load."""
        return self._of_last_loads(self._rows)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines from each file's latest load."""
        return self._of_last_loads(self._quarantine)

    def _of_last_loads(self, table: OutputTable) -> DataFrame:
        latest_loads = self._files.read().select("file_id", "load_id")
        current_rows = join_lookup(
            table.read(), latest_loads, latest_loads.columns, "left_semi"
        )
        return current_rows.drop("load_id")
