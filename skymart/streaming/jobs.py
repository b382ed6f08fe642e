"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from skymart.schemas import Table
from skymart.sources.scratch import materialize, materialize_with
from skymart.sources.store import Transaction, Store

# State is never evicted, so keep it on disk rather than on the heap. Session settings override these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write and is only used for a progress metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job that applies ``transform`` to the ``source`` stream and saves each batch to ``outputs`` via ``write``."""

    name: str
    source: Table
    outputs: Sequence[Table]
    write: Callable[[Transaction, DataFrame], object]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    output_mode: str = "append"

    @property
    def progress_mark(self) -> str:
        """The store metadata key for the last committed batch ID."""
        return f"stream/{self.name}"

    def _checkpoint(self, store: Store) -> str:
        """Return the checkpoint directory, using a fresh one if the job has no committed batch (e.g. after a reset)."""
        checkpoint_key = f"{self.progress_mark}/checkpoint"
        default_dir = f"_checkpoints/{self.name}"
        checkpoint_dir = store.marks.get(checkpoint_key, default_dir)
        is_resuming = self.progress_mark in store.marks
        if is_resuming and not store.folder.exists(checkpoint_dir):
            raise RuntimeError(
                f"{store.root}/{checkpoint_dir} is gone, so new batches could not be told from old ones"
            )
        if not is_resuming and store.folder.exists(checkpoint_dir):
            checkpoint_dir = f"{default_dir}-{uuid4().hex}"
            with store.change() as txn:
                txn.mark(checkpoint_key, checkpoint_dir)
        return checkpoint_dir

    def start(
        self,
        store: Store,
        input_path: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``input_path`` every ``trigger_interval``, or with ``availableNow`` if it is unset.

        The checkpoint is kept in the store, so restarting on the same store resumes the query. Each batch ID is
        committed with its rows, so a batch that Spark replays after a crash is not written twice.
        """
        spark = store.spark
        checkpoint_dir = self._checkpoint(store)
        store.create(*self.outputs)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.marks.get(self.progress_mark, -1):
                # An already committed batch must still run so that Spark updates its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.change() as txn:
                self.write(txn, batch_df)
                txn.mark(self.progress_mark, batch_id)

        reader = spark.readStream.schema(self.source.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(input_path))
            .writeStream.foreachBatch(write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/{checkpoint_dir}")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _query_start_lock, _temporary_conf(spark, settings):
            return writer.start()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def upsert(
    txn: Transaction,
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``updates_df`` into the table on ``keys``. Rows that do not satisfy ``keep`` are treated as deletes.

    Key comparison is null-safe. Only the affected partitions are read and rewritten.
    """
    existing_df = txn.store.scan(table)
    # Materialize the updates: they are used twice, and recomputing a stateful batch would update Spark's state again.
    if table.partition_by:
        updates_df, metrics = materialize_with(
            updates_df, touched=collect_set(table.partition_by)
        )
        existing_df = existing_df.where(
            col(table.partition_by).isin(metrics["touched"])
        )
        txn.clear_partitions(table, metrics["touched"])
    else:
        updates_df = materialize(updates_df)
        txn.clear(table)
    unchanged_df = existing_df.join(
        updates_df,
        [existing_df[key].eqNullSafe(updates_df[key]) for key in keys],
        "left_anti",
    )
    merged_df = unchanged_df.unionByName(
        table.shape(updates_df if keep is None else updates_df.where(keep))
    )
    txn.append(table, merged_df.hint("rebalance", *filter(None, [table.partition_by])))
