from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from skymart.schemas import Table
from skymart.session import SPARK_EXCEPTIONS
from skymart.sources.catalog import open_tables, open_working_copy
from skymart.sources.scratch import SCRATCH_DIR_CONF_KEY, scratch_path
from skymart.sources.store import Store
from tests.support import (
    fail_first_task_attempt,
    physical_plan,
    collect_sorted_rows,
    write_table,
)

SALES = Table("sales", "id bigint, source_year int", "source_year")
NOTES = Table("notes", "id bigint")


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    store.create(SALES, NOTES)
    return store


def sales(spark, year: int, *ids: int):
    return spark.sql(
        f"select explode(array({', '.join(map(str, ids))})) as id, {year} as source_year"
    )


def list_data_files(root) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))


def test_tables_start_empty_and_create_is_idempotent(spark, store):
    assert store.scan(SALES).dtypes == [("id", "bigint"), ("source_year", "int")]
    assert store.append(SALES, sales(spark, 2022, 1, 2)) == 2
    reopened = open_tables(spark, store.root)
    reopened.create(SALES)
    assert collect_sorted_rows(reopened.scan(SALES)) == [(1, 2022), (2, 2022)]


def test_failed_transaction_commits_nothing(spark, store):
    failing_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('lost'), id) as id"
    )
    with pytest.raises(SPARK_EXCEPTIONS), store.change() as txn:
        txn.append(SALES, sales(spark, 2022, 1))
        txn.mark("done", True)
        txn.append(NOTES, failing_df)
    reopened = Store(spark, store.root)
    assert (
        reopened.scan(SALES).count(),
        reopened.scan(NOTES).count(),
        reopened.marks,
    ) == (0, 0, {})
    assert len(reopened.unused_folders()) == 2


def test_task_retry_writes_and_counts_rows_exactly_once(spark, store):
    assert (
        store.append(
            NOTES, fail_first_task_attempt(spark.range(0, 50_000, numPartitions=2))
        )
        == 50_000
    )
    assert store.scan(NOTES).count() == 50_000


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, store):
    store.append(
        SALES,
        sales(spark, 2022, 1).union(sales(spark, 2023, 2)).union(sales(spark, 22, 3)),
    )
    snapshot = Store(spark, store.root)
    files_before = list_data_files(store.root)
    with store.change() as txn:
        txn.clear_partitions(SALES, [22, 2023])
        txn.append(SALES, sales(spark, 2023, 9))
    assert collect_sorted_rows(store.scan(SALES)) == [(1, 2022), (9, 2023)]
    assert store.partitions(SALES) == [2022, 2023]
    assert collect_sorted_rows(snapshot.scan(SALES)) == [(1, 2022), (2, 2023), (3, 22)]
    assert files_before < list_data_files(store.root)


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, store):
    store.append(NOTES, spark.range(3))
    assert collect_sorted_rows(
        store.save("notes", store.scan(NOTES).selectExpr("id * 2 as id"))
    ) == [(0,), (2,), (4,)]


def test_concurrent_writer_is_rejected(spark, store):
    stale_writer = Store(spark, store.root)
    store.append(NOTES, spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(NOTES, spark.range(5))
    assert Store(spark, store.root).scan(NOTES).count() == 1


def test_scan_years_prunes_partitions(spark, store):
    store.append(
        SALES, sales(spark, 2022, 1, 2, 3).union(sales(spark, 2023, 4)), rows_per_file=1
    )
    assert len(list_data_files(store.root)) == 4
    for file in list_data_files(store.root):
        if "source_year=2022" in str(file):
            # Corrupt the file so the scan fails if this partition is not pruned.
            file.write_bytes(b"not parquet")
    pruned_df = store.scan_years(SALES, [2023])
    assert collect_sorted_rows(pruned_df) == [(4, 2023)]
    assert "PartitionFilters: []" not in physical_plan(pruned_df)


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source_path = tmp_path / "source" / "sales.parquet"
    write_table(
        source_path,
        SALES,
        [{"id": 1, "source_year": 2022}, {"id": 2, "source_year": 2023}],
    )
    original_bytes = source_path.read_bytes()
    working_copy = open_working_copy(
        spark, open_tables(spark, str(source_path.parent)), [SALES]
    )
    working_copy.append(SALES, sales(spark, 2024, 3))
    assert working_copy.scan(SALES).count() == 3
    with working_copy.change() as txn:
        txn.clear_partitions(SALES, [2022])
    assert collect_sorted_rows(working_copy.scan(SALES)) == [(2, 2023), (3, 2024)]
    assert source_path.read_bytes() == original_bytes


def test_overlapping_transactions_on_linked_table_do_not_duplicate_or_restore_rows(
    spark, tmp_path
):
    rows = [{"id": year, "source_year": year} for year in (1, 2, 3)]
    write_table(tmp_path / "sales.parquet", SALES, rows)
    working_copy = open_working_copy(spark, open_tables(spark, str(tmp_path)), [SALES])
    with working_copy.change() as outer_txn, working_copy.change() as inner_txn:
        outer_txn.clear_partitions(SALES, [1])
        inner_txn.clear_partitions(SALES, [2])
    assert collect_sorted_rows(working_copy.scan(SALES)) == [(3, 3)]


def mock_cluster_session(**conf: str):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_directory():
    session = mock_cluster_session(**{SCRATCH_DIR_CONF_KEY: "hdfs:///shared/"})
    assert scratch_path(session, "step").startswith("hdfs:///shared/skymart/step-")


def test_scratch_path_raises_on_cluster_without_shared_directory():
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        scratch_path(mock_cluster_session(), "step")
