"""Base classes for streaming jobs, with checkpointing and exactly-once batch writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wiretone.operators.joins import broadcast_if_small
from wiretone.session import resolve_settings, temporary_settings
from wiretone.sinks.tables import AppendTable, KeyedTable

# Deduplication key. A redelivered message keeps the `received_at` of its first delivery.
MESSAGE_KEY = ("message_id", "received_at")

# State grows with the feed, so keep it on disk in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming query and its result table.

    The checkpoint and results are both stored under `folder`, and every write is tagged with its
    batch ID. A job restarted on the same folder resumes from the checkpoint: an interrupted batch
    is rerun, and tables that have already committed it skip the write.

    Subclasses declare the `schema` of the result `table`, and `keys` if they upsert rows.
    """

    schema: str
    keys: Sequence[str] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        if self.keys:
            self.table = KeyedTable(spark, f"{folder}/results", self.schema, self.keys)
        else:
            self.table = AppendTable(spark, f"{folder}/results", self.schema)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. `table` must be written last."""

    def results(self) -> DataFrame:
        """Return the results stored so far."""
        return self.table.read()

    def set_aside(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a batch summary in the job's folder so that `store` can reuse it.

        A cached DataFrame would stay tied to the streaming plan. Every later stage would then run
        one task per state partition, and each task would report the metrics of all partitions to
        the driver.
        """
        path = f"{self.folder}/summaries/{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        # Unlike the stream's session, the job's session adapts the task count to the data size.
        return self.spark.read.schema(df.schema).parquet(path)

    def stored_like(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows matching a materialized `df` on `keys` (null-safe semi join)."""
        batch_keys = broadcast_if_small(df.select(F.struct(*keys).alias("_touched")))
        return self.table.read().join(
            batch_keys, F.struct(*keys) == F.col("_touched"), "left_semi"
        )

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query, passing `trigger` to `DataStreamWriter.trigger`.

        The number of state partitions is fixed by the first run in a folder and defaults to the
        session's number of shuffle partitions.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._handle)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = resolve_settings(self.spark, _STATE_DEFAULTS)
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, state_partitions, availableNow=True).awaitTermination()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self.store(batch, batch_id)
        else:
            # Already written, but stateful operators only commit state if the batch is consumed.
            batch.write.format("noop").mode("append").save()


class MessageJob(StreamJob):
    """Base class for jobs on the live feed, where messages may be duplicated, late or out of order.

    By default every message ID stays in the deduplication state, which is correct for any delivery
    order. If first deliveries reach the stream within `redelivery_horizon` (e.g. "2 days") of their
    `received_at`, set it to bound the state with a watermark. It does not limit how long ago a
    message may have been sent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, redelivery_horizon: str | None = None
    ):
        super().__init__(spark, folder)
        self._horizon = redelivery_horizon

    def once_each(self, messages: DataFrame) -> DataFrame:
        """Deduplicate messages on `MESSAGE_KEY`, then drop the `received_at` column."""
        messages = deduplicate_within_batches(messages)
        if self._horizon is not None:
            messages = messages.withWatermark("received_at", self._horizon)
        return messages.dropDuplicates(list(MESSAGE_KEY)).drop("received_at")


def deduplicate_within_batches(messages: DataFrame) -> DataFrame:
    """Deduplicate on `MESSAGE_KEY` within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side step, so all duplicates of a repeatedly resent
    message would be shuffled to a single task. Only the key columns are passed to Python.
    """

    def is_first(message_id: pa.Array, received_at: pa.Array) -> pa.Array:
        indices = np.arange(len(message_id))
        table = pa.table(
            [message_id, received_at, indices], names=[*MESSAGE_KEY, "number"]
        )
        first_rows = table.group_by(list(MESSAGE_KEY), use_threads=False).aggregate(
            [("number", "min")]
        )
        return pa.array(np.isin(indices, first_rows["number_min"].to_numpy()))

    return messages.filter(
        F.arrow_udf(is_first, "boolean").asNondeterministic()(*MESSAGE_KEY)
    )
