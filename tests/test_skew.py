"""Results are unchanged when a third of the rows share one key and the plan splits that key."""

from __future__ import annotations

from pyspark.sql import functions as F

from areametrics.plans import permits, requests
from areametrics.sources.tables import load_table

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def _with_conf(spark, conf, fn):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_coordinate_geocodes_the_same(spark, sf_small):
    raw = load_table(spark, sf_small, "permit_filings")
    # made-up skew: every third filing moved onto one building
    hot = F.pmod(F.xxhash64("job_num", "doc_num"), F.lit(3)) == 0
    skewed = raw.withColumns({"gis_latitude": F.when(hot, F.lit(40.7128)).otherwise(F.col("gis_latitude")),
                              "gis_longitude": F.when(hot, F.lit(-74.006)).otherwise(F.col("gis_longitude"))})
    zips = load_table(spark, sf_small, "zip_areas")

    def run():
        return sorted(permits.geocode(permits.clean(permits.load(skewed)), zips).collect(), key=repr)
    plain = run()
    split = _with_conf(spark, SKEW_CONF, run)
    assert plain == split and len(plain) > 0


def test_hot_zip_cleans_and_ranks_the_same(spark, sf_small):
    raw = load_table(spark, sf_small, "service_requests")
    # made-up skew: every third request moved to one zip
    hot = F.pmod(F.xxhash64("unique_key"), F.lit(3)) == 0
    skewed = raw.withColumn("incident_zip", F.when(hot, F.lit("10021")).otherwise(F.col("incident_zip")))
    zips = load_table(spark, sf_small, "zip_areas")

    def run():
        cleaned = requests.clean(skewed, zips)
        return (sorted(requests.top_complaints(cleaned).collect(), key=repr),
                sorted(requests.latest_state(skewed).collect(), key=repr))
    assert run() == _with_conf(spark, SKEW_CONF, run)


def test_hot_key_rows_are_spread_over_tasks(spark):
    from areametrics.operators.joins import join_splitting_hot_keys
    # made-up rows: key 1 holds most of them
    rows = spark.createDataFrame([(1, i) for i in range(2000)] + [(k, 0) for k in range(2, 12)], "k int, v int")
    lookup = spark.createDataFrame([(k, f"z{k}") for k in range(1, 12)], "k int, zip string")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))

    def run():
        joined = join_splitting_hot_keys(rows, lookup, ["k"], counts, "n")
        tagged = joined.withColumn("_task", F.spark_partition_id())
        spread = tagged.where(F.col("k") == 1).select("_task").distinct().count()
        return spread, sorted(joined.collect(), key=repr)
    spread, result = _with_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                                        "spark.sql.autoBroadcastJoinThreshold": "-1",
                                        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}, run)
    assert spread > 1
    plain = sorted(rows.join(lookup, "k", "left").collect(), key=repr)
    assert result == plain
