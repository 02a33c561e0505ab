"""Streaming service-request jobs: continuous cleaning, current state, hourly closures, surges and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areametrics.functions.times import utc_hour_start
from areametrics.operators.upsert import merge_into, read_state
from areametrics.plans import requests, trends
from areametrics.session import fresh_path, list_folders, path_exists, read_text_file, write_text_file
from areametrics.sources.tables import SERVICE_REQUESTS_SCHEMA, load_table
from areametrics.streaming.sources import stream_parquet

LATE_AFTER_DAYS = requests.LATE_AFTER_DAYS


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def clean_stream(spark: SparkSession, requests_path: str, zip_areas: DataFrame, output_path: str,
                 checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean raw requests as they arrive and append them to a year-partitioned Parquet table.

    Each row gets exactly the batch cleaning rules; the static zip lookup is joined
    per micro-batch.  The file sink records committed batches in its own log, so a
    restart from ``checkpoint`` neither loses nor duplicates rows.
    """
    raw = stream_parquet(spark, requests_path, SERVICE_REQUESTS_SCHEMA, max_files_per_trigger)
    cleaned = requests.clean(raw, zip_areas)
    writer = (cleaned.writeStream.format("parquet").outputMode("append").partitionBy("year")
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, processing_time).start(output_path)


def latest_state_stream(spark: SparkSession, requests_path: str, state_table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert every micro-batch of raw request versions into the current-state table.

    A stored row is replaced only by a version with a greater ``loaded_at``.  The
    merge is order-independent and idempotent, so replaying a batch after a
    restart changes nothing.
    """
    raw = stream_parquet(spark, requests_path, SERVICE_REQUESTS_SCHEMA, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, state_table, batch.select(*requests.RAW_COLUMNS), ["unique_key"],
                   [F.col("loaded_at")], pick="max")

    writer = raw.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def claim(spark: SparkSession, output_dir: str, checkpoint: str) -> None:
    """Tie ``output_dir`` to the checkpoint of the stream that fills it, and refuse any other.

    Batches are numbered by the checkpoint.  A new one would start again at 0 and mix its batches with older ones.
    """
    mark, mine = f"{output_dir.rstrip('/')}/_checkpoint", checkpoint.rstrip("/")
    owner = read_text_file(spark, mark)
    if owner is None and not list_folders(spark, output_dir):
        write_text_file(spark, mark, mine)
    elif owner != mine or list_folders(spark, output_dir) and not path_exists(spark, f"{mine}/offsets"):
        raise ValueError(f"{output_dir} was filled by a stream with another checkpoint; choose a new output folder")


COMPACT_EVERY = 20


def _snapshot_ids(spark: SparkSession, out: str) -> list[int]:
    names = list_folders(spark, f"{out}/snapshots")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("upto=") and n.split("=", 1)[1].isdigit())


def _sums(spark: SparkSession, out: str, upto: int | None = None, before: int | None = None) -> DataFrame:
    """Partial sums per (hour, zip) up to batch ``upto``: the newest snapshot below
    ``before`` (or any, when None) plus the batch folders after it."""
    snaps = [s for s in _snapshot_ids(spark, out) if before is None or s < before]
    base = snaps[-1] if snaps else None
    parts = spark.read.parquet(f"{out}/partials")
    cond = F.lit(True)
    if base is not None:
        cond = cond & (F.col("batch_id") > base)
    if upto is not None:
        cond = cond & (F.col("batch_id") <= upto)
    frames = parts.where(cond).drop("batch_id")
    if base is not None:
        frames = spark.read.parquet(f"{out}/snapshots/upto={base}").unionByName(frames)
    return frames.groupBy("window_start", "incident_zip").agg(
        F.sum("closures").alias("closures"), F.sum("job_time_sum").alias("job_time_sum"),
        F.sum("job_time_n").alias("job_time_n"))


def hourly_closures_stream(spark: SparkSession, requests_path: str, zip_areas: DataFrame, output_dir: str,
                           checkpoint: str, late_after_days: int = LATE_AFTER_DAYS, available_now: bool = True,
                           processing_time: str | None = None, max_files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Closures per UTC hour and zip from the request stream, with late rows set aside.

    A row is late when it was loaded more than ``late_after_days`` after the end of
    the hour in which it closed.  That rule depends only on the row, never on what
    else has arrived, so the result is the same for any batching or arrival order.
    Each micro-batch writes its late rows to ``<output_dir>/late`` and its per
    (hour, zip) partial sums to ``<output_dir>/partials``, in folders named by the
    batch id (a replayed batch overwrites its own folder).  Every ``compact_every``
    batches the window state is folded into ``<output_dir>/snapshots/upto=<batch>``
    (the previous snapshot plus the newer batch folders), so reading the totals
    never has to merge more than ``compact_every`` batch folders.  Snapshots are
    derived from immutable folders, so a replayed batch rebuilds the same one.
    :func:`hourly_closures_result` returns the totals.
    """
    raw = stream_parquet(spark, requests_path, SERVICE_REQUESTS_SCHEMA, max_files_per_trigger)
    cleaned = requests.clean(raw, zip_areas)
    out = output_dir.rstrip("/")
    claim(spark, out, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        late = requests.hours_late(F.col("closed_date"), F.col("loaded_at"), late_after_days) > 0
        flagged = batch.withColumn("window_start", utc_hour_start(F.col("closed_date"))).withColumn("_late", late)
        (flagged.where(F.col("_late")).drop("_late")
         .write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}"))
        (flagged.where(~F.col("_late")).groupBy("window_start", "incident_zip")
         .agg(F.count(F.lit(1)).alias("closures"), F.sum("job_time").alias("job_time_sum"),
              F.count("job_time").alias("job_time_n"))
         .write.mode("overwrite").parquet(f"{out}/partials/batch_id={batch_id}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            session = batch.sparkSession
            (_sums(session, out, upto=batch_id, before=batch_id)
             .write.mode("overwrite").parquet(f"{out}/snapshots/upto={batch_id}"))

    writer = cleaned.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def hourly_closures_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Closures and mean days to close per (hour, zip): the newest snapshot plus later batches."""
    return (_sums(spark, output_dir.rstrip("/"))
            .select("window_start", "incident_zip", "closures",
                    (F.col("job_time_sum") / F.col("job_time_n")).alias("avg_job_time")))


def hourly_closures_late(spark: SparkSession, output_dir: str) -> DataFrame:
    """The late rows set aside by :func:`hourly_closures_stream`."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/late").drop("batch_id")


REPORTS = "incident_zip int, complaint_type string, created_date timestamp, unique_key long, loaded_at timestamp, late boolean"


def bursts_stream(spark: SparkSession, requests_path: str, zip_areas: DataFrame, output_dir: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Collect what bursts consist of from the request stream, each report once, with late rows set aside.

    The reports seen so far are Spark's state in the checkpoint, so later copies add nothing.  There is no watermark:
    whether a row is late depends on the row alone, and a burst may grow or join another one whatever arrives when.
    Late rows go to ``<output_dir>/late=true``, the others to ``<output_dir>/late=false``; :func:`bursts_result` links those.
    """
    claim(spark, output_dir, checkpoint)
    seen = trends.reports(stream_parquet(spark, requests_path, SERVICE_REQUESTS_SCHEMA, max_files_per_trigger), zip_areas)
    once = seen.withColumn("loaded_at", F.when(F.col("late"), F.col("loaded_at"))).dropDuplicates()
    writer = (once.writeStream.format("parquet").outputMode("append").partitionBy("late")
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now, processing_time).start(output_dir)


def bursts_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The bursts among all reports that :func:`bursts_stream` has collected so far."""
    return trends.bursts(spark.read.schema(REPORTS).parquet(output_dir).where("not late"))


def bursts_late(spark: SparkSession, output_dir: str) -> DataFrame:
    """The late rows set aside by :func:`bursts_stream`."""
    return spark.read.schema(REPORTS).parquet(output_dir).where("late").drop("late")


# ---------------------------------------------------------------- table-level queries

def _requests_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/service_requests.parquet"


def requests_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning stream over the request table to completion; return the appended table."""
    out, ck = fresh_path(spark, "requests-stream-clean"), fresh_path(spark, "requests-stream-clean-ck")
    clean_stream(spark, _requests_path(tables_dir), load_table(spark, tables_dir, "zip_areas"), out, ck
                 ).awaitTermination()
    # with its schema given, a stream that let no row pass reads as an empty table
    schema = requests.clean(load_table(spark, tables_dir, "service_requests"), load_table(spark, tables_dir, "zip_areas")).schema
    return spark.read.schema(schema).parquet(out).select(*requests.CLEAN_COLUMNS)


def requests_stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the state stream over the request table to completion; return the state table."""
    table, ck = fresh_path(spark, "requests-state"), fresh_path(spark, "requests-state-ck")
    latest_state_stream(spark, _requests_path(tables_dir), table, ck).awaitTermination()
    state = read_state(spark, table)
    if state is None:
        return spark.createDataFrame([], SERVICE_REQUESTS_SCHEMA)
    return state.select(*requests.RAW_COLUMNS)


def requests_stream_daily_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily-count stream over the request table to completion; return the surging zip-days."""
    out, ck = fresh_path(spark, "requests-daily"), fresh_path(spark, "requests-daily-ck")
    daily_counts_stream(spark, _requests_path(tables_dir), load_table(spark, tables_dir, "zip_areas"), out, ck
                        ).awaitTermination()
    return daily_surges_result(spark, out)


def requests_stream_hourly_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly-closures stream over the request table to completion; return the totals."""
    out, ck = fresh_path(spark, "requests-hourly"), fresh_path(spark, "requests-hourly-ck")
    hourly_closures_stream(spark, _requests_path(tables_dir), load_table(spark, tables_dir, "zip_areas"), out, ck
                           ).awaitTermination()
    return hourly_closures_result(spark, out)


def requests_stream_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the burst stream over the request table to completion; return the bursts."""
    out, ck = fresh_path(spark, "requests-bursts"), fresh_path(spark, "requests-bursts-ck")
    bursts_stream(spark, _requests_path(tables_dir), load_table(spark, tables_dir, "zip_areas"), out, ck).awaitTermination()
    return bursts_result(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Once the whole table has been read, the streams equal these batch statements.

REQUESTS_STREAM_CLEAN_SQL = requests.REQUESTS_CLEAN_SQL
REQUESTS_STREAM_LATEST_STATE_SQL = requests.REQUESTS_LATEST_STATE_SQL
REQUESTS_STREAM_DAILY_SURGES_SQL = requests.REQUESTS_DAILY_SURGES_SQL
REQUESTS_STREAM_BURSTS_SQL = trends.REQUEST_BURSTS_SQL
REQUESTS_STREAM_HOURLY_CLOSURES_SQL = "WITH" + requests._CLEAN_CTES + f""",
hours AS (SELECT *, date_trunc('hour', closed_date) AS window_start FROM clean)
SELECT window_start, incident_zip, count(*) AS closures, avg(job_time) AS avg_job_time FROM hours
WHERE NOT (timezone('UTC', loaded_at) > window_start + INTERVAL 1 HOUR + INTERVAL {LATE_AFTER_DAYS} DAY)
GROUP BY ALL"""


def daily_counts_stream(spark: SparkSession, requests_path: str, zip_areas: DataFrame, output_dir: str,
                        checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append per-(zip, UTC day) request counts of each micro-batch, for surge detection.

    :func:`daily_surges_result` adds the partial counts up and applies the same surge
    rule as the batch job, so the final answer does not depend on batching.
    """
    raw = stream_parquet(spark, requests_path, SERVICE_REQUESTS_SCHEMA, max_files_per_trigger)
    cleaned = requests.clean(raw, zip_areas)
    out = output_dir.rstrip("/")
    claim(spark, out, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.select("incident_zip", requests.utc_day(F.col("created_date")).alias("day"))
         .where(F.col("day").isNotNull()).groupBy("incident_zip", "day").agg(F.count(F.lit(1)).alias("requests"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    writer = cleaned.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time).start()


def daily_surges_result(spark: SparkSession, output_dir: str, min_requests: int = 20, factor: float = 3.0,
                        lookback_days: int = 7) -> DataFrame:
    """Surging zip-days from the partial daily counts written by :func:`daily_counts_stream`."""
    counts = (spark.read.parquet(output_dir).groupBy("incident_zip", "day")
              .agg(F.sum("requests").alias("requests")))
    return requests.surges_from_counts(counts, min_requests, factor, lookback_days)
