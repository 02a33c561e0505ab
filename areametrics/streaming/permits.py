"""Streaming permit job: load, clean, tag and geocode filings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from areametrics.plans import permits
from areametrics.session import fresh_path
from areametrics.sources.tables import PERMIT_FILINGS_SCHEMA, load_table
from areametrics.streaming.sources import stream_parquet


def geocoded_stream(spark: SparkSession, filings_path: str, zip_areas: DataFrame, output_dir: str,
                    checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply load, clean and geocode to every micro-batch and append the rows as Parquet.

    A permit's zips depend only on its own coordinates and the fixed centroid table,
    so each micro-batch is geocoded on its own (its distinct points once).  Output
    goes to a folder per batch id; a batch replayed after a restart overwrites its
    own folder, so rows are neither lost nor repeated.
    """
    raw = stream_parquet(spark, filings_path, PERMIT_FILINGS_SCHEMA, max_files_per_trigger)
    out = output_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        geocoded = permits.geocode(permits.clean(permits.load(batch)), zip_areas)
        geocoded.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def geocoded_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows appended by :func:`geocoded_stream`."""
    return spark.read.parquet(output_dir).select(*permits.GEOCODED_COLUMNS)


def permits_stream_geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the geocoding stream over the filing table to completion; return the appended rows."""
    out, ck = fresh_path(spark, "permits-stream"), fresh_path(spark, "permits-stream-ck")
    geocoded_stream(spark, f"{tables_dir.rstrip('/')}/permit_filings.parquet",
                    load_table(spark, tables_dir, "zip_areas"), out, ck).awaitTermination()
    return geocoded_result(spark, out)


# Once the whole table has been read, the stream equals the batch statement.
PERMITS_STREAM_GEOCODED_SQL = permits.PERMITS_GEOCODED_SQL
