"""CSV readers and named views: columns, types and order."""

from __future__ import annotations

from pyspark.sql import functions as F

from areametrics.operators.columns import tidy
from areametrics.operators.filters import keep_prefix
from areametrics.operators.profiling import first_rows, sort_by
from areametrics.sources.files import read_csv, register_views


def test_csv_as_text_inferred_and_with_a_schema(spark, tmp_path):
    (tmp_path / "with.csv").write_text('zip,jobs,cost\n00501,2,1.5\n10001,,"2,5"\n')
    (tmp_path / "without.csv").write_text("00501,2,1.5\n10001,x,2\n")
    text = read_csv(spark, str(tmp_path / "with.csv"))
    assert text.dtypes == [("zip", "string"), ("jobs", "string"), ("cost", "string")]
    assert [tuple(r) for r in text.collect()] == [("00501", "2", "1.5"), ("10001", None, "2,5")]
    inferred = read_csv(spark, str(tmp_path / "with.csv"), infer=True)
    assert inferred.dtypes == [("zip", "int"), ("jobs", "int"), ("cost", "string")]
    typed = read_csv(spark, str(tmp_path / "without.csv"), "zip string, jobs int, cost double", header=False)
    assert [tuple(r) for r in typed.collect()] == [("00501", 2, 1.5), ("10001", None, 2.0)]


def test_plain_sql_over_named_tables(spark, sf_tiny):
    requests = spark.read.parquet(f"{sf_tiny}/service_requests.parquet")
    register_views(spark, requests=requests, areas=spark.read.parquet(f"{sf_tiny}/zip_areas.parquet"))
    got = spark.sql("SELECT boro, count(*) AS n FROM requests JOIN areas ON incident_zip = zip GROUP BY boro ORDER BY boro")
    assert got.columns == ["boro", "n"] and [r["boro"] for r in got.collect()] == [1, 2, 3, 4, 5]
    assert got.agg(F.sum("n")).first()[0] <= requests.count()


def test_columns_rows_and_order_of_a_small_table(spark):
    table = spark.createDataFrame([("10001", 2, 0), ("10002", None, 0), ("11201", 1, 0), (None, 3, 0)], "zip string, n int, helper int")
    tidied = tidy(table, drop=["helper"], rename={"n": "jobs"})
    assert tidied.columns == ["zip", "jobs"]
    assert [r["zip"] for r in keep_prefix(tidied, "zip", "100").collect()] == ["10001", "10002"]
    assert [r["jobs"] for r in sort_by(tidied, "jobs").collect()] == [None, 1, 2, 3]
    assert [r["jobs"] for r in first_rows(tidied, 2, [F.desc("jobs")]).collect()] == [3, 2]
