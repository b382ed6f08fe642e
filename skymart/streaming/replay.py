"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from skymart.sources.files import Folder
from skymart.sources.scratch import scratch_path
from skymart.sources.store import Store
from skymart.sources.tables import Tables
from skymart.streaming.jobs import StreamJob


def replay(
    job: StreamJob, source: Tables, store: Store, num_batches: int = 3
) -> tuple[Store, DataFrame]:
    """Stream the job's source table, split into ``num_batches`` directories, and return the store and input rows.

    The job stops after the first directory and then resumes using only its persisted state.
    """
    if job.progress_mark in store.marks:
        raise ValueError(
            f"{job.name} has already run on {store.root}; a replay would count its rows again"
        )
    spark = store.spark
    replay_dir = Folder(spark, scratch_path(spark, "replay"))
    batched_df = job.source.shape(source.scan(job.source)).withColumn(
        "batch", monotonically_increasing_id() % num_batches
    )
    batched_df.write.parquet(f"{replay_dir.path}/outbox", partitionBy="batch")
    batch_dirs = replay_dir.names("outbox")
    files_per_batch = len(replay_dir.names("outbox/batch=0")) or 1
    state_partitions = max(files_per_batch, spark.sparkContext.defaultParallelism)

    input_path = f"{replay_dir.path}/inbox"
    replay_dir.make("inbox")
    for dirs_to_publish in (batch_dirs[:1], batch_dirs[1:]):
        for name in dirs_to_publish:
            replay_dir.publish(f"outbox/{name}", f"inbox/{name}")
        store = Store(spark, store.root)
        job.start(
            store, input_path, files_per_batch, state_partitions=state_partitions
        ).awaitTermination()
    return store, spark.read.schema(job.source.schema).parquet(
        input_path, recursiveFileLookup=True
    )
