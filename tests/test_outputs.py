"""Tests for atomic commits to JSON documents and output tables."""

import pytest

from panelgrade.errors import StorageError
from panelgrade.sources import outputs
from panelgrade.sources.documents import STAGED_SUFFIX, JsonDocument
from panelgrade.sources.inputs import create_small_df
from panelgrade.sources.outputs import OutputTable
from tests.helpers import SimulatedCrash, collect_sorted_rows, settings, stop_at_commit

SCHEMA = "id bigint, version int, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/odd [name] {{1}}/table"


def test_document_write_replaces_entire_content(spark, tmp_path):
    document = JsonDocument(spark, f"{tmp_path}/new/doc.json")
    assert document.read() is None
    document.write({"text": "long" * 100})
    document.write({"text": "é"})
    assert document.read() == {"text": "é"}
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["doc.json"]


def test_partial_write_is_ignored(spark, tmp_path):
    document = JsonDocument(spark, f"{tmp_path}/doc")
    staged_path = tmp_path / f"doc{STAGED_SUFFIX}"
    # Simulate a truncated staging file left by an interrupted write.
    staged_path.write_text('{"n": ')
    assert document.read() is None
    document.write({"n": 1})
    staged_path.write_text('{"n": ')
    assert document.read() == {"n": 1}


def test_crash_during_non_atomic_rename_preserves_new_content(spark, tmp_path):
    (tmp_path / f"doc{STAGED_SUFFIX}").write_text('{"n": 2}')
    assert JsonDocument(spark, f"{tmp_path}/doc").read() == {"n": 2}


def test_document_is_replaced_on_non_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.lab.link./models", tmp_path.as_uri())
    document = JsonDocument(session, "viewfs://lab/models/served/doc.json")
    for n in range(3):
        document.write({"n": n})
        assert document.read() == {"n": n}


def test_replace_updates_rows_and_properties_atomically(spark, folder, frame):
    table = OutputTable(spark, folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(frame((1, 1, "old")), {"made": 1})
    snapshot_df = table.read()
    with stop_at_commit("table"), pytest.raises(SimulatedCrash):
        table.replace(frame((2, 1, "lost")), {"made": 2})
    assert (collect_sorted_rows(table.read()), table.properties) == (
        [(1, 1, "old")],
        {"made": 1},
    )
    table.replace(frame((3, 1, "new")), {"made": 3})
    assert (collect_sorted_rows(table.read()), table.properties) == (
        [(3, 1, "new")],
        {"made": 3},
    )
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "old")]


def test_append_skips_replayed_position(spark, folder, frame):
    table = OutputTable(spark, folder, SCHEMA)
    for position in (0, 0, 1, 0):
        table.append(frame((position, 1, "x")), position)
    assert collect_sorted_rows(OutputTable.open(spark, folder).read()) == [
        (0, 1, "x"),
        (1, 1, "x"),
    ]


def test_latest_upsert_is_preserved_across_compaction(
    spark, folder, frame, monkeypatch
):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 3)
    table = OutputTable(spark, folder, SCHEMA, ["id"])
    table.upsert(frame((1, 9, "a"), (2, 9, "kept")))
    for value in ("b", None, "d", None, "f"):
        table.upsert(frame((1, 0, value)))
        assert collect_sorted_rows(table.read()) == [(1, 0, value), (2, 9, "kept")]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) < 3
    assert collect_sorted_rows(table.lookup(spark.range(2, 5))) == [(2, 9, "kept")]
    assert collect_sorted_rows(table.lookup(spark.range(0))) == []


def test_small_commits_do_not_rewrite_large_part(spark, folder, frame, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 3)
    table = OutputTable(spark, folder, SCHEMA, ["id"])
    table.upsert(
        spark.range(400_000).selectExpr("id", "1 AS version", "string(id) AS value")
    )
    initial_files = set(table.read().inputFiles())
    for version in range(2, 9):
        table.upsert(frame((7, version, "corrected")))
    assert initial_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) < len(initial_files) + 3
    assert collect_sorted_rows(table.lookup(spark.range(7, 9))) == [
        (7, 8, "corrected"),
        (8, 1, "8"),
    ]


def test_appended_parts_are_compacted(spark, folder, frame, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 3)
    table = OutputTable(spark, folder, SCHEMA)
    for _ in range(7):
        table.append(frame((1, 1, "copy")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "copy")] * 7
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) < 3


def test_lookup_with_outlier_key_scans_only_matching_ranges(spark, folder):
    table = OutputTable(spark, folder, SCHEMA, ["id"])
    table.upsert(
        spark.range(1_000_000).selectExpr("id", "1 AS version", "'x' AS value")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(
            spark.range(999_000, 1_001_000).union(spark.range(5, 6))
        )
        assert len(matched_df.collect()) == 1001
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1001 <= scan.metrics().apply("numOutputRows").value() < 50_000


def test_staged_parts_are_visible_only_after_commit(spark, folder, frame):
    table = OutputTable(spark, folder, SCHEMA, ["id"], newest_by="version")
    df = frame((1, 2, "high"), (1, 1, "low"), (2, 1, "other"))
    parts = table.stage_by("day", df.withColumn("day", -df.version))
    assert collect_sorted_rows(table.read()) == []
    table.commit(parts[-2], -2)
    assert collect_sorted_rows(table.read()) == [(1, 2, "high")]
    table.commit(parts[-1], -1)
    assert collect_sorted_rows(table.read()) == [(1, 2, "high"), (2, 1, "other")]


def test_rejects_missing_table_and_schema_mismatch(spark, folder, frame):
    with pytest.raises(StorageError, match="holds no table"):
        OutputTable.open(spark, folder)
    OutputTable(spark, folder, SCHEMA).append(frame((1, 1, "x")))
    with pytest.raises(StorageError, match="holds another table"):
        OutputTable(spark, folder, "id bigint").append(spark.range(1))
