"""Base class for streaming jobs, and a helper that replays stored feeds through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from roomnights.scratch import new_scratch_path, scratch_scope


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains.

    After a failure, Spark reprocesses the last micro-batch with the same batch ID. Every ``store``
    is idempotent, which gives exactly-once semantics. Keep or reset a job's tables and checkpoint together.
    """

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored result."""

    def close(self) -> None:
        """Finalise any pending state once the feeds have permanently ended."""
        return

    def start(
        self, *streams: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If unset, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store(batch_df, batch_id)


def replay(
    job: StreamJob, *feeds: DataFrame, arrival: str = "ingested_at", num_runs: int = 2
) -> DataFrame:
    """Replay stored feeds through a job in arrival order and return its final result.

    The feeds are split into ``num_runs`` time ranges at approximate quantiles of the first feed's arrival time.
    Each range is written as files. The job processes them, stops, and resumes from its checkpoint for the next range.
    """
    spark = feeds[0].sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    arrival_micros = unix_micros(arrival)
    probabilities = [i / num_runs for i in range(1, num_runs)]
    boundaries = (
        feeds[0]
        .select(arrival_micros.alias("micros"))
        .approxQuantile("micros", probabilities, 0.01)
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        streams = []
        for feed_index, feed in enumerate(feeds):
            landing_dir = f"{replay_dir}/feed_{feed_index}"
            feed.filter(
                (arrival_micros > lower) & (arrival_micros <= upper)
            ).write.mode("append").parquet(landing_dir)
            streams.append(spark.readStream.schema(feed.schema).parquet(landing_dir))
        job.start(*streams, checkpoint=f"{replay_dir}/checkpoint").awaitTermination()
    job.close()
    return job.read()
