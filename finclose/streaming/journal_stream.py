"""Journal landing as a file stream, for workbooks that arrive during the close.

Each micro-batch goes through the same landing step as a batch run: workbooks
already landed are skipped, so a batch replayed after a restart adds nothing
twice, and the stream's checkpoint keeps which input files were seen, so nothing
is lost either. Each arriving file must hold whole workbooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finclose.schema import JOURNAL_SCHEMA
from finclose.sources.landing import land_new_files


def start_journal_stream(spark: SparkSession, source: str, landed_path: str, progress_path: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the Parquet journal files under ``source`` into ``landed_path``.

    ``progress_path`` holds the stream's checkpoint; with ``available_now`` the
    query processes everything present and stops, else it keeps polling.
    """
    reader = spark.readStream.schema(JOURNAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        land_new_files(batch, landed_path)

    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", progress_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
