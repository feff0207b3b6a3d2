"""Replay recorded data through a streaming job, for example to backfill it.

The data is written to the job's ``inbox`` directory in ordered batches. After each write, the job
resumes from its checkpoint, processes the new data and stops.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from tagweave.sources import captures
from tagweave.streaming.job import StreamingJob


def replay_arrivals(job: StreamingJob, arrivals: DataFrame, n_batches: int = 3) -> None:
    """Replay all rows of a table through a job, in ``received_at`` order."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in _split_into_batches(
        arrivals, unix_micros("received_at"), n_batches
    ):
        batch_df.write.mode("append").parquet(input_dir)
        job.catch_up(job.spark.readStream.schema(arrivals.schema).parquet(input_dir))


def replay_lines(job: StreamingJob, lines: DataFrame, n_batches: int = 3) -> None:
    """Replay the ``line`` column through a job as JSON Lines files, in ``line_id`` order."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in _split_into_batches(lines, col("line_id"), n_batches):
        captures.write_capture(batch_df, input_dir)
        job.catch_up(captures.stream_lines(job.spark, input_dir))


def _split_into_batches(
    df: DataFrame, sort_key: Column, n_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into similarly sized, consecutive ranges of a non-null numeric ``sort_key``."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = df.agg(percentile_approx(sort_key, quantiles)).first()[0] or []
    remaining_df = df
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        yield remaining_df.where(sort_key <= upper_bound)
        remaining_df = df.where(sort_key > upper_bound)
    yield remaining_df
