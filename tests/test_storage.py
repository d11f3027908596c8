"""Tests for atomic warehouse loads and staging intermediate results in shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwatch.schemas import Table
from shelfwatch.storage import filesystem, scratch
from shelfwatch.storage.warehouse import (
    StaleSnapshotError,
    TableNotBuiltError,
    Warehouse,
)
from tests.support import stages_run, to_sorted_tuples

NOTES_TABLE = Table(
    "notes", {"k": "string", "v": "int"}, key=("k",), internal={"seen": "boolean"}
)
OTHER_TABLE = Table("other", NOTES_TABLE.columns)


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT *, true AS seen FROM VALUES {values} AS (k, v)"
    )


@pytest.fixture
def filled(warehouse, rows):
    warehouse.replace(NOTES_TABLE, rows("('a', 1), ('a', 2), ('b', 3), (NULL, 4)"))
    return warehouse


def test_internal_columns_are_hidden_by_default(filled):
    assert filled.read(NOTES_TABLE).columns == ["k", "v"]
    assert filled.read(NOTES_TABLE, internal=True).columns == ["k", "v", "seen"]


def test_upserts_replace_and_delete_by_key_and_survive_compaction(filled, rows):
    with filled.load() as load:
        load.upsert(
            NOTES_TABLE,
            rows("('a', 5), (NULL, 6)"),
            rows("('a', 0), ('b', 0), (NULL, 0)"),
        )
    with filled.load() as load:
        load.upsert(NOTES_TABLE, rows("('a', 7), ('b', 8)"), rows("('a', 0)"))
    for value in (8, 9, 10):
        expected = [(None, 6), ("a", 7), ("b", value)]
        assert to_sorted_tuples(filled.read(NOTES_TABLE)) == expected
        filled.compact(NOTES_TABLE)
        assert filled.snapshot().is_compact(NOTES_TABLE)
        assert to_sorted_tuples(filled.read(NOTES_TABLE)) == expected
        with filled.load() as load:
            load.upsert(NOTES_TABLE, rows(f"('b', {value + 1})"), rows("('b', 0)"))


def test_reader_is_isolated_from_later_commit(filled):
    before_df = filled.read(NOTES_TABLE)
    with filled.load() as load:
        load.rewrite(NOTES_TABLE, load.read(NOTES_TABLE, internal=True).filter("v = 1"))
    assert (before_df.count(), filled.read(NOTES_TABLE).count()) == (4, 1)


def test_aborted_load_is_not_visible(filled, rows):
    with pytest.raises(InterruptedError), filled.load() as load:
        load.upsert(NOTES_TABLE, rows("('a', 5)"), rows("('a', 0)"))
        load.create(OTHER_TABLE, rows("('x', 1)"))
        raise InterruptedError
    with filled.load() as load:
        load.append(NOTES_TABLE, rows("('c', 9)"))
    assert [value for (value,) in to_sorted_tuples(filled.read(NOTES_TABLE), "v")] == [
        1,
        2,
        3,
        4,
        9,
    ]
    assert not filled.snapshot().has(OTHER_TABLE)


def test_read_after_aborted_replace_raises_table_not_built(filled):
    with pytest.raises(InterruptedError), filled.load(replacing=[NOTES_TABLE]):
        raise InterruptedError
    with pytest.raises(TableNotBuiltError):
        filled.read(NOTES_TABLE)


def test_concurrent_loads_fail_on_second_commit(filled, rows):
    with pytest.raises(FileExistsError), filled.load():
        filled.replace(OTHER_TABLE, rows("('x', 1)"))


@pytest.mark.parametrize("write", ["append", "rewrite"])
def test_rejected_load_cannot_alter_committed_rows(filled, rows, write):
    with pytest.raises(FileExistsError), filled.load() as rejected_load:
        with filled.load() as committed_load:
            getattr(committed_load, write)(NOTES_TABLE, rows("('committed', 5)"))
        getattr(rejected_load, write)(NOTES_TABLE, rows("('refused', 6)"))
    assert to_sorted_tuples(filled.read(NOTES_TABLE).filter("v > 4")) == [
        ("committed", 5)
    ]


def test_rejected_create_cannot_alter_committed_rows(filled, rows):
    with pytest.raises(FileExistsError), filled.load() as rejected_load:
        filled.replace(OTHER_TABLE, rows("('committed', 5)"))
        rejected_load.create(OTHER_TABLE, rows("('refused', 6)"))
    assert to_sorted_tuples(filled.read(OTHER_TABLE)) == [("committed", 5)]


def test_old_snapshot_reads_its_version_or_raises_when_stale(filled, rows):
    snapshots = []
    for value in range(3):
        with filled.load() as load:
            load.rewrite(NOTES_TABLE, rows(f"('a', {value})"))
        snapshots.append(filled.snapshot())
    assert [snapshot.read(NOTES_TABLE).first().v for snapshot in snapshots] == [0, 1, 2]
    for value in range(2):
        snapshot = filled.snapshot()
        filled.replace(NOTES_TABLE, rows(f"('b', {value})"))
        with pytest.raises(StaleSnapshotError):
            snapshot.read(NOTES_TABLE)


def test_load_cleanup_bounds_folder_count_and_preserves_previous_runs(
    spark, filled, rows
):
    with filled.load() as load:
        load.append(NOTES_TABLE, rows("('earlier run', 0)"))
    loads_dir = Path(filled.path(NOTES_TABLE.name, "_loads"))
    [previous_run_dir] = loads_dir.iterdir()
    expected = {"earlier run": 0}
    warehouse = Warehouse(spark, filled.location, kept_loads=1)
    for value in range(20):
        key = ("a", "b", None, f"new {value}")[value % 4]
        expected[key] = value
        with warehouse.load() as load:
            update_df = rows(f"({key!r}, {value})" if key else f"(NULL, {value})")
            load.upsert(NOTES_TABLE, update_df, update_df)
        assert len(warehouse.snapshot().paths()) <= 13
    assert dict(to_sorted_tuples(warehouse.read(NOTES_TABLE))) == expected
    assert warehouse.read(NOTES_TABLE).count() == len(expected)
    assert previous_run_dir.exists() and len(list(loads_dir.iterdir())) <= 8


@pytest.mark.parametrize("count, most_read", [(0, 0), (12, 10_000), (3000, 10_000)])
def test_sorted_table_lookup_avoids_full_scan(spark, warehouse, count, most_read):
    table = Table("sorted", NOTES_TABLE.columns, key=("k",), is_sorted=True)
    source_df = spark.range(100_000).selectExpr(
        "'it\\'s ' || nullif(id + 100000, 100000) k", "id v"
    )
    warehouse.replace(table, source_df.repartition(8))
    lookup_ids = range(0, 96_000, 8000) if count == 12 else range(count)
    keys = [(f"it's {row_id + 100_000}" if row_id else None,) for row_id in lookup_ids]
    with stages_run(spark) as stages:
        actual = to_sorted_tuples(
            warehouse.snapshot().lookup(table, spark.createDataFrame(keys, "k string"))
        )
    assert [value for _, value in actual] == list(lookup_ids)
    assert sum(stage.inputRecords() for stage in stages) <= most_read


def test_load_cannot_overwrite_its_own_rows(filled, rows):
    with pytest.raises(ValueError, match="already written"), filled.load() as load:
        load.append(NOTES_TABLE, rows("('c', 5)"))
        load.append(NOTES_TABLE, rows("('d', 6)"))


def test_scratch_paths_use_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://shared/app"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://shared"}
    )
    assert scratch.new_scratch_path(session, "step").startswith("hdfs://shared/step-")


def test_only_staged_tables_can_be_discarded(spark, filled):
    staged_df = scratch.stage(filled.read(NOTES_TABLE), "notes")
    files = staged_df.inputFiles()
    scratch.discard(staged_df)
    assert files and not any(filesystem.exists(spark, file) for file in files)
    with pytest.raises(ValueError, match="this run has staged"):
        scratch.discard(filled.read(NOTES_TABLE))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
