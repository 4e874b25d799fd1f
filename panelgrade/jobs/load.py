"""Load delimited files into a typed table, tracking output per source file."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelgrade.jobs.screening import flag_faulty_files
from panelgrade.operators import records
from panelgrade.schema import RECORD_SCHEMA
from panelgrade.session import cached, materialize
from panelgrade.sources.delimited import DelimitedFileSet
from panelgrade.sources.per_file import PerFileOutput

type FromParsed = Callable[[DataFrame], DataFrame]


def load_files(file_set: DelimitedFileSet, output_dir: str) -> PerFileOutput:
    """Write well-formed records, with nulls for missing cells, and quarantine malformed lines."""
    store = PerFileOutput(file_set.files.sparkSession, output_dir, RECORD_SCHEMA)
    parse_and_commit(store, file_set, records.typed_records, records.unreadable_lines)
    return store


def parse_and_commit(
    store: PerFileOutput,
    file_set: DelimitedFileSet,
    build_rows: FromParsed,
    build_quarantine: FromParsed,
) -> None:
    """Parse the files once, commit the report, rows and quarantine, and warn about invalid files."""
    with cached(records.parse_lines(file_set)) as parsed:
        report = materialize(records.file_report(file_set.files, parsed))
        store.commit(report, build_rows(parsed), build_quarantine(parsed))
    flag_faulty_files(report, store.folder)
