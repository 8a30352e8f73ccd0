"""Run a job's streaming queries with exactly-once table updates for each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termloom.operators.accounts import exclude_deleted_users
from termloom.plans.erasure import erase_users
from termloom.sources.catalog import Catalog, Commit
from termloom.sources.scratch import materialize, scratch_scope

BatchProcessor = Callable[[DataFrame, Catalog, Commit], None]


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. The default processes all available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None
    """If set, keep running and poll for new files at this interval, for example '5 minutes'."""


class Streams:
    """Manage a job's streaming queries. Start them in a ``with`` block, which awaits them on exit.

    Users deleted from either the input or the output folder are filtered out of the input
    streams and erased from the output tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, pace: Pace
    ):
        self.source = Catalog(spark, data_dir)
        self._spark, self._pace = spark, pace
        self._folder = Catalog.for_output(spark, output_dir).folder
        self._queries: dict[str, StreamingQuery] = {}
        self._last_steps: list[Callable[[], None]] = []

    @property
    def output(self) -> Catalog:
        """The current snapshot of the output tables."""
        return Catalog(self._spark, self._folder.path)

    def __enter__(self) -> "Streams":
        self._forget_deleted_users()
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries.values():
                query.stop()

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream, excluding deleted users."""
        return self.without_deleted(
            self.source.stream(table, self._pace.files_per_batch)
        )

    def without_deleted(self, df: DataFrame) -> DataFrame:
        deleted_users = self.output.deleted_users() if "user_id" in df.columns else None
        return df if deleted_users is None else exclude_deleted_users(df, deleted_users)

    def append(self, table: str, df: DataFrame) -> None:
        """Append a stream to an output table using Spark's built-in Parquet sink."""
        path = (self._folder / f"{table}.parquet").path
        self._start(table, df.writeStream.format("parquet").option("path", path))

    def follow(self, table: str) -> DataFrame:
        """Read a table written by :meth:`append` as a stream for a downstream query."""
        if not self._pace.interval:
            self._queries[table].awaitTermination()
        return self.output.stream(table)

    def upsert(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert a stream into an output table, keeping the latest row for each key."""
        self.update(
            table, df, lambda batch, _, commit: commit.upsert(table, batch, key_columns)
        )

    def update(self, name: str, df: DataFrame, processor: BatchProcessor) -> None:
        """Call ``processor`` with each batch of new or changed rows, the output and a commit.

        The batch id is committed with the tables. On restart, Spark replays the last batch. It is
        skipped if already committed, and a failed commit leaves no partial writes. The output
        folder supports a single writer, so a job can have only one such query.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                # Even a skipped batch must be evaluated to advance Spark's state. Adaptive query
                # execution is disabled in the stream's session, so continue in the job's session.
                materialized_batch = materialize(batch, self._spark)
                self._forget_deleted_users()
                if (output := self.output).mark(name) != batch_id:
                    with output.commit() as commit:
                        processor(
                            self.without_deleted(materialized_batch), output, commit
                        )
                        commit.mark(name, batch_id)

        def create_tables() -> None:
            if self.output.mark(name) is None:
                handle_batch(self._spark.createDataFrame([], df.schema).limit(0), -1)

        self._last_steps.append(create_tables)
        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(handle_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option(
            "checkpointLocation", (self._folder / "_streams" / name).path
        )
        self._queries[name] = writer.trigger(**trigger).start()

    def _wait(self) -> None:
        """Block until all queries finish or, with a trigger interval, until any query stops."""
        queries = self._queries.values()
        if self._pace.interval:
            while not any(query.awaitTermination(1) for query in queries):
                pass
            for query in queries:
                query.stop()
        for query in queries:
            query.awaitTermination()
        for step in self._last_steps:
            step()

    def _forget_deleted_users(self) -> None:
        """Propagate user deletions from the input folder to the output folder."""
        output = self.output
        deleted_users = Catalog(self._spark, self.source.folder.path).deleted_users()
        already_erased = output.deleted_users()
        if deleted_users is not None and (
            already_erased is None
            or not deleted_users.subtract(already_erased).isEmpty()
        ):
            with output.commit() as commit:
                erase_users(output, commit, deleted_users)
