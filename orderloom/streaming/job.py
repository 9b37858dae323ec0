"""Write a stream to a table store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.errors import OrderloomError
from orderloom.session import changed_settings
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.store import Draft, TableStore

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies each micro-batch to a store, identified by its main output `table`.

    The batch ID is committed atomically with the changes. When Spark replays a batch after a failure, the ID shows
    whether it was already committed, so no batch is lost or applied twice. The streaming checkpoint is also kept
    in the store, so that the checkpoint and the tables cannot be mismatched.
    """

    table: str
    stream: DataFrame
    store: TableStore
    apply: Callable[[DataFrame, Draft], object]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`.

        `state_partitions` defaults to the session's shuffle partitions and cannot be changed after the first start.
        """
        spark = self.stream.sparkSession
        checkpoint = f"{self.store.root}/_streams/{self.table}"
        if self._mark in self.store.current().marks and not FileSystem(
            spark, checkpoint
        ).exists(checkpoint):
            raise OrderloomError(
                f"{self.table} cannot be resumed, because its checkpoint {checkpoint} is gone"
            )
        settings = {
            key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._publish_once)
        )
        # A streaming query copies the session config when it starts.
        with changed_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def read(self) -> DataFrame:
        """Read the job's main output table, which is empty until data has arrived."""
        with self.store.change() as draft:
            if self.table not in draft:
                self.apply(
                    draft.spark.createDataFrame([], self.stream.schema).limit(0), draft
                )
            return draft.read(self.table)

    @property
    def _mark(self) -> str:
        return f"last batch of {self.table}"

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.store.change() as draft:
            last_committed_id = draft.marks.get(self._mark, -1)
            if batch_id < last_committed_id:
                raise OrderloomError(
                    f"{self.table} is ahead of its stream's checkpoint"
                )
            if batch_id == last_committed_id:
                # A replayed batch must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(batch_df, draft)
                draft.marks[self._mark] = batch_id


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within one micro-batch. Lost partitions are recomputed from the batch's files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
