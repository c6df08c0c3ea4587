"""Exactly-once delivery of streaming micro-batches to a database."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkdrift.frames import bind_to_session
from linkdrift.session import default_settings
from linkdrift.sources.database import Database, Draft
from linkdrift.sources.scratch import materialize_if_large, scratch_scope

# State has one row per page or link, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

type BatchHandler = Callable[[Draft, DataFrame], None]


def checkpoint_folder(root: str, job_name: str) -> str:
    return f"{root}/checkpoints/{job_name}"


def create_checkpointed_writer(
    stream_df: DataFrame, root: str, job_name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under `root`, alongside its output tables.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it processes
    all available data and terminates, resuming from the checkpoint on the next run.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_folder(root, job_name)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def commit_batches(
    stream_df: DataFrame,
    database: Database,
    job_name: str,
    apply_batch: BatchHandler,
    interval: str | None = None,
    mode: str = "append",
    apply_first: BatchHandler | None = None,
) -> StreamingQuery:
    """Commit one version per micro-batch using `apply_batch`, or `apply_first` (if given) for the first batch.

    The batch ID is committed along with the tables, so a batch that Spark replays after a crash is
    detected and skipped. Batch IDs are tracked per query ID because a new checkpoint restarts them at 0.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = database.begin()
        last_batch_ids = draft.notes.setdefault("last_batch", {})
        query_id = (
            database.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or job_name
        )
        if batch_id <= last_batch_ids.get(query_id, -1):
            # Spark commits a stateful operator's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        handler = (
            apply_batch if query_id in last_batch_ids else apply_first or apply_batch
        )
        with scratch_scope():
            handler(draft, bind_to_session(database.spark, batch_df))
        last_batch_ids[query_id] = batch_id
        draft.commit()

    with default_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return (
            create_checkpointed_writer(stream_df, database.root, job_name, interval)
            .outputMode(mode)
            .foreachBatch(commit_batch)
            .start()
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def upsert_aggregates(
    draft: Draft, name: str, additions: DataFrame, key: list[str], **agg_exprs: Column
) -> None:
    """Merge the partial aggregates in `additions` with existing rows on `key`, upserting only the affected rows."""
    additions = materialize_if_large(additions)
    affected_df = draft.table(name).join(additions.select(key), key, "left_semi")
    merged_df = (
        affected_df.unionByName(additions)
        .groupBy(key)
        .agg(*(expr.alias(col_name) for col_name, expr in agg_exprs.items()))
    )
    draft.upsert(name, merged_df, key)
