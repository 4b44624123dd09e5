"""Tests for warehouse commits and their visibility to readers."""

from contextlib import suppress
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import VarcharType

from starload.operators.constraints import ConstraintError
from starload.operators.relational import literal_table
from starload.plans.compaction import compact
from starload.plans.loading import EMPTY_WATERMARK, get_high_watermark
from starload.plans.upkeep import preview, find_unreferenced_folders
from starload.scratch import materialize, get_shared_folder, temp_folder
from starload.session import run_in_parallel
from starload.sources.schemas import INT, LONG
from starload.sources.tables import Table
from starload.sources.warehouse import Warehouse, WriteConflict
from tests.support import sorted_rows

SALES = Table(
    "sales",
    {"id": LONG, "day": INT, "note": VarcharType(3)},
    key="id",
    dated_by="day",
    monthly=True,
)
RETURNS = replace(SALES, name="returns")


def add(warehouse: Warehouse, table: Table, *days: int) -> None:
    keyed_days = enumerate(days, start=warehouse.contents(table).last_key + 1)
    df = literal_table(
        warehouse.spark, [(key, day, "ok") for key, day in keyed_days], table.schema
    )
    warehouse.append(table, df.select("note", "day", "id"))


def published_days(warehouse: Warehouse, table: Table = SALES) -> list[int]:
    reader = Warehouse(warehouse.spark, warehouse.root.path)
    days = [day for (day,) in sorted_rows(reader.read(table), "day")]
    assert reader.contents(table).rows == len(days)
    return days


def test_transaction_commits_atomically(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.all_or_nothing() as txn:
        add(txn, SALES, 20240101)
        assert txn.read(SALES).count() == 1
        raise ZeroDivisionError
    with warehouse.all_or_nothing() as txn:
        add(txn, SALES, 20240102)
        add(txn, RETURNS, 20240103)
        assert published_days(warehouse) == []
    assert (published_days(warehouse), published_days(warehouse, RETURNS)) == (
        [20240102],
        [20240103],
    )


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    second_writer, third_writer = (
        Warehouse(spark, warehouse.root.path) for _ in range(2)
    )
    add(warehouse, SALES, 20240101)
    add(second_writer, RETURNS, 20240102)
    with pytest.raises(WriteConflict, match="sales"):
        add(third_writer, SALES, 20240103)
    assert (published_days(warehouse), published_days(warehouse, RETURNS)) == (
        [20240101],
        [20240102],
    )


@pytest.mark.parametrize(
    ("note", "rule"), [("long", "too_long:note"), (None, "missing:note")]
)
def test_rows_violating_column_constraints_are_not_committed(
    spark, warehouse, note, rule
):
    with pytest.raises(ConstraintError, match=rule):
        warehouse.append(
            SALES, literal_table(spark, [(1, 20240101, note)], SALES.schema)
        )
    assert published_days(warehouse) == []


def test_truncating_by_date_does_not_rewrite_files_or_reuse_keys(warehouse):
    assert get_high_watermark(warehouse, SALES) == EMPTY_WATERMARK
    add(warehouse, SALES, -1)
    assert get_high_watermark(warehouse, SALES) == -1
    add(warehouse, SALES, 20240131, 20240220, 20240301)
    original_files = set(warehouse.read(SALES).inputFiles())

    warehouse.publish({SALES: warehouse.through(SALES, 20240210)})
    assert set(warehouse.read(SALES).inputFiles()) < original_files
    assert get_high_watermark(warehouse, SALES) == 20240131
    add(warehouse, SALES, 20240220)
    assert published_days(warehouse) == [-1, 20240131, 20240220]
    assert sorted_rows(warehouse.read(SALES), "id") == [(1,), (2,), (5,)]


def test_compaction_preserves_rows_and_retains_old_files(warehouse):
    add(warehouse, SALES, 20240101, 20240201, 20240225)
    warehouse.publish({SALES: warehouse.through(SALES, 20240201)})
    add(warehouse, SALES, 20240202)
    add(warehouse, SALES, 20240203)
    pre_compaction_df = warehouse.read(SALES)

    assert compact(warehouse, SALES) == 3
    assert published_days(warehouse) == [20240101, 20240201, 20240202, 20240203]
    assert sorted_rows(warehouse.read(SALES)) == sorted_rows(pre_compaction_df)
    assert len(warehouse.read(SALES, shards=[202402]).inputFiles()) == 1
    assert len(find_unreferenced_folders(warehouse, [SALES])) == 2
    add(warehouse, SALES, 20240204)
    assert compact(warehouse, SALES) == 0
    add(warehouse, SALES, 20240202)
    assert compact(warehouse, SALES) == 3
    assert compact(warehouse, SALES) == 0
    assert (
        warehouse.contents(SALES).last_key,
        get_high_watermark(warehouse, SALES),
    ) == (7, 20240204)


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, warehouse):
    def try_create(name: str, writer_id: int) -> bool:
        with suppress(FileExistsError):
            warehouse.root.create_text(name, str(writer_id))
            return True
        return False

    for name in map(str, range(20)):
        created = run_in_parallel(
            spark, (partial(try_create, name, i) for i in range(8))
        )
        assert sum(created) == 1 and created[int(warehouse.root.read_text(name))]


def test_tables_can_be_previewed_and_queried_by_name(spark, warehouse):
    add(warehouse, SALES, 20240103, 20240102, 20240101)
    warehouse.create_views(SALES)
    assert sorted_rows(spark.sql("SELECT max(day) AS day FROM sales")) == [(20240103,)]
    assert sorted_rows(preview(warehouse, SALES, 2), "id") == [(1,), (2,)]


def test_temp_folder_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with temp_folder(spark) as folder:
        assert materialize(spark.range(3), folder).count() == 3
        assert Path(folder.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder.path).exists()
    assert Path(get_shared_folder(spark)).exists()
