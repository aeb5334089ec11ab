"""Tests for warehouse commits, file layout, compaction and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse import filesystem, scratch
from tallyhouse.concurrency import map_concurrently
from tallyhouse.filesystem import SharedPath
from tallyhouse.jobs.compaction import compact
from tallyhouse.jobs.importing import import_tables
from tallyhouse.sources.dataset import Export
from tallyhouse.warehouse import manifest
from tallyhouse.warehouse.manifest import ConcurrentModificationError
from tallyhouse.warehouse.store import MANIFESTS, Warehouse
from tallyhouse.warehouse.tables import (
    RAW_TABLES,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
    Table,
)
from tests.builders import utc_time
from tests.compare import assert_rows, physical_plan

NOTES = Table(
    "notes",
    "id int, version int, time timestamp",
    month_of="time",
    sort_by=("id",),
    key=("id",),
    precedence=("version",),
)
APRIL, MAY = utc_time("04-01"), utc_time("05-01")


def local(url: str) -> Path:
    return Path(unquote(urlparse(url).path))


def append(warehouse, *rows, job="writer"):
    with warehouse.commit(job) as commit:
        commit.append(NOTES, warehouse.spark.createDataFrame(rows, NOTES.schema))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(NOTES)
    assert df.dtypes == [("id", "int"), ("version", "int"), ("time", "timestamp")]
    assert df.collect() == []


def test_created_tables_are_visible_to_other_applications(spark, warehouse):
    for _ in range(2):
        with warehouse.commit("setup") as commit:
            commit.create(NOTES)
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert (snapshot.tables, snapshot.manifest.version) == ([NOTES], 1)


def test_failed_run_leaves_table_unchanged(spark, warehouse):
    append(warehouse, (1, 1, MAY))
    with pytest.raises(KeyboardInterrupt), warehouse.commit("writer") as commit:
        commit.replace(NOTES, spark.createDataFrame([(2, 1, MAY)], NOTES.schema))
        raise KeyboardInterrupt
    assert_rows(warehouse.read(NOTES), [(1, 1, MAY)])
    assert len(warehouse.unused_folders()) == 1


@pytest.mark.parametrize("whole", [False, True])
def test_upserts_respect_precedence_across_partitions_and_compactions(warehouse, whole):
    append(warehouse, (1, 5, APRIL), (2, 5, APRIL), (3, 5, APRIL))
    compact(warehouse, [NOTES], whole=True)
    append(warehouse, (1, 6, MAY), (2, 4, MAY))
    append(warehouse, (4, 1, MAY), (4, 2, MAY))
    expected = [(1, 6, MAY), (2, 5, APRIL), (3, 5, APRIL), (4, 2, MAY)]
    pre_compaction_df = warehouse.read(NOTES)

    compact(warehouse, [NOTES], whole)
    assert_rows(warehouse.read(NOTES), expected)
    assert_rows(pre_compaction_df, expected)
    folders = warehouse.snapshot().folders(NOTES)
    assert len(folders) == (1 if whole else 2)

    compact(warehouse, [NOTES])
    assert warehouse.snapshot().folders(NOTES) == folders


def test_compaction_retains_superseded_rows_when_history_is_enabled(warehouse):
    append(warehouse, (1, 1, MAY))
    append(warehouse, (1, 2, MAY))
    compact(warehouse, [replace(NOTES, keeps_history=True)], whole=True)
    assert len(warehouse.snapshot().folders(NOTES)) == 1
    assert_rows(warehouse.snapshot().scan(NOTES), [(1, 1, MAY), (1, 2, MAY)])
    assert_rows(warehouse.read(NOTES), [(1, 2, MAY)])


def test_different_jobs_can_commit_concurrently(spark, warehouse):
    def append_row(writer_id):
        append(
            Warehouse(spark, warehouse.root),
            (writer_id, 1, MAY),
            job=f"writer_{writer_id}",
        )

    map_concurrently(spark, append_row, range(6))
    assert warehouse.read(NOTES).count() == 6


def test_concurrent_renames_do_not_overwrite_target(spark, tmp_path):
    sources = [
        SharedPath(spark, str(tmp_path / f"draft-{index}")) for index in range(8)
    ]
    for source in sources:
        source.write_text(str(source))
    target = SharedPath(spark, str(tmp_path / "target"))
    rename_results = map_concurrently(
        spark, lambda source: source.rename_if_free(target), sources
    )
    assert rename_results.count(True) == 1
    assert target.read_text() == str(sources[rename_results.index(True)])


def test_writers_serialize_or_fail_when_filesystem_rename_overwrites(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(filesystem, "_LINKING_SCHEMES", ())
    writers = [Warehouse(spark, warehouse.root) for _ in range(8)]
    sequence_numbers = map_concurrently(spark, Warehouse.draw_number, writers)
    assert sorted(sequence_numbers) == list(range(1, 9))

    monkeypatch.setattr(manifest, "PUBLISH_ATTEMPTS", 2)
    SharedPath(
        spark, f"{warehouse.root}/{MANIFESTS}/{1:012d}.json.claims/rival"
    ).write_text("")
    with pytest.raises(ConcurrentModificationError):
        append(warehouse, (1, 1, MAY))


def test_rewrite_preserves_concurrently_appended_rows(warehouse):
    append(warehouse, (1, 1, MAY))
    with warehouse.commit("rewriter") as commit:
        commit.replace(NOTES, commit.before.read(NOTES))
        append(warehouse, (1, 2, MAY), (2, 1, MAY))
    assert_rows(warehouse.read(NOTES), [(1, 2, MAY), (2, 1, MAY)])


def test_later_commit_fails_for_concurrent_runs_of_same_job(spark, warehouse):
    with pytest.raises(ConcurrentModificationError), warehouse.commit(
        "writer"
    ) as commit:
        commit.append(NOTES, spark.createDataFrame([(1, 1, MAY)], NOTES.schema))
        append(warehouse, (2, 1, MAY))
    assert_rows(warehouse.read(NOTES), [(2, 1, MAY)])


def test_later_commit_fails_for_concurrent_rewrites(warehouse):
    append(warehouse, (1, 1, MAY))
    with pytest.raises(ConcurrentModificationError), warehouse.commit(
        "rewriter"
    ) as commit:
        commit.replace(NOTES, commit.before.read(NOTES))
        compact(warehouse, [NOTES])
    assert_rows(warehouse.read(NOTES), [(1, 1, MAY)])


def test_compaction_preserves_rows_in_sorted_monthly_files(
    spark, warehouse, awkward_export
):
    export = Export(spark, awkward_export)
    for _ in range(2):
        import_tables(warehouse, export, [*RAW_TABLES, TRANSACTIONS_CLEAN])
        compact(warehouse, RAW_TABLES, whole=True)
    for table in RAW_TABLES:
        assert_rows(warehouse.read(table), export.read(table).collect())

    sort_keys = {
        TRANSACTIONS_RAW: lambda row: (row["created_at"].date(), row["transaction_id"]),
        TRANSACTIONS_CLEAN: lambda row: row["transaction_id"],
    }
    for table, sort_key in sort_keys.items():
        paths = [local(url) for url in warehouse.read(table).inputFiles()]
        assert len({path.parent for path in paths}) == 3
        for path in paths:
            rows = pq.ParquetFile(path).read().to_pylist()
            assert {f"yyyymm={row['created_at']:%Y%m}" for row in rows} == {
                path.parent.name
            }
            assert rows == sorted(rows, key=sort_key)


def test_month_filter_prunes_partitions(warehouse):
    append(warehouse, (1, 1, APRIL), (2, 1, MAY))
    may_df = warehouse.snapshot().scan(NOTES, with_month=True).filter("yyyymm = 202605")
    assert_rows(may_df, [(2, 1, MAY, 202605)])
    assert "PartitionFilters: [isnotnull(yyyymm" in physical_plan(may_df)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3))
        assert scoped_df.count() == 3
    assert not any(local(url).exists() for url in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}))
