"""Exactly-once stream processing into a store.

Payloads can arrive days late and must still be processed, so a watermark cannot safely close a
window. The streams therefore keep their state in store tables rather than on executors, and commit
each micro-batch together with its batch ID. A batch that Spark replays after a restart is
recognised by that ID and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacancylake.schemas import Table
from vacancylake.sources.store import Transaction, Store


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    Attributes:
        every: A trigger interval such as '1 minute'. If unset, the stream processes all available
            files and stops.
        files_per_batch: Maximum number of files per landing directory in one micro-batch, so that
            a large backlog is processed in checkpointed steps that survive a restart.
    """

    every: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Pace()


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes each micro-batch of ``stream`` in a transaction on ``store``.

    The checkpoint is kept in the store's directory under ``name``, so restarting with the same
    name resumes the stream.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so track them per query.
        query_key = f"{name}/{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.current().batches.get(query_key, -1):
            # Consume the replayed batch: a streaming aggregation only commits its state when read.
            batch.write.format("noop").mode("append").save()
            return
        with store.change() as txn:
            process_batch(txn, batch)
            txn.batches[query_key] = batch_id

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def dedup_log_table(name: str) -> Table:
    """Define a table of the sequence numbers a stream has processed, for ``deduplicate_batch``."""
    return Table(name, {"seq": "bigint"})


def deduplicate_batch(
    txn: Transaction, batch: DataFrame, *dedup_logs: Table
) -> DataFrame:
    """Deduplicate ``batch`` by ``seq`` and drop rows already recorded in any of ``dedup_logs``.

    Sequence numbers increase over time, so filtering to the batch's ``seq`` range lets Parquet
    statistics skip most of a large log.
    """
    deduplicated = txn.stage(batch.dropDuplicates(["seq"]))
    existing_logs = [log for log in dedup_logs if txn.has(log)]
    if not existing_logs:
        return deduplicated
    in_range = F.col("seq").between(
        *deduplicated.agg(F.min("seq"), F.max("seq")).first()
    )
    for log in existing_logs:
        deduplicated = deduplicated.join(
            txn.read(log).where(in_range), "seq", "left_anti"
        )
    return txn.stage(deduplicated)
