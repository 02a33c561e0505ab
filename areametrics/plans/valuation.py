"""Property valuations: clean the market value roll, measure each parcel's yearly
growth, and grade zips by growth.

The roll holds one record per parcel (``bble``) and fiscal year, with conflicting
copies.  All per-parcel work is done in **one** aggregate keyed by parcel: for each
fiscal year it keeps the winning record (greatest value, then smaller postcode,
then smaller borough), as a struct column per year.  Growth, latest location and
mean growth are then plain column arithmetic on that row: no self-joins, no
full outer joins per year and no second shuffle.  The aggregate is computed
partially in every task first, so a parcel with very many copies is reduced
before it is shuffled.

Zip-level tables are small (one row per borough and postcode), so exact discrete
quartiles are affordable there; parcel-level grading uses approximate cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areametrics.functions.labels import FISCAL_YEARS, borough_name, fiscal_year_start
from areametrics.operators.aggregates import best_per_key, counts_per_column
from areametrics.operators.filters import all_pass, first_failure
from areametrics.operators.profiling import range_counts
from areametrics.operators.tiers import QUARTILES, tier_by_approx_quartile, tier_by_quartile, tier_by_sigma
from areametrics.sources.files import write_csv
from areametrics.sources.tables import PROPERTY_VALUES_SCHEMA, load_table, read_raw

CLEAN_COLUMNS = ["bble", "boro", "block", "lot", "taxclass", "ltfront", "ltdepth", "stories", "fullval",
                 "staddr", "postcode", "bldfront", "blddepth", "year"]
# Tax-class values that are excluded from the valuation study, as stored.
EXCLUDED_TAXCLASSES: tuple[str, ...] = ("null", "R4", "B1", "B2", "S1", "S2", "3", "4")
# Year labels that mark shifted or unlabelled rows.
BAD_YEAR_LABELS: tuple[str, ...] = ("FINAL", "null")
MIN_VALUE, MAX_VALUE = 10_000, 1_000_000_000
MAX_MEAN_GROWTH = 15.0
# Postcodes left out of the yearly growth report.
YEARLY_EXCLUDED_POSTCODES: tuple[str, ...] = ("10103", "11227", "11359")
GROWTH_SCALE = 9
# Market value bands of the profiling report: label, lower and upper bound (inclusive).
VALUE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("0-10k", 0, 10_000), ("10k-100k", 10_000, 100_000), ("100k-1M", 100_000, 1_000_000),
    ("1M-50M", 1_000_000, 50_000_000), ("50M-500M", 50_000_000, 500_000_000),
    ("500M-1B", 500_000_000, 1_000_000_000), (">1B", 1_000_000_000, None))


def pair_label(year: int) -> str:
    """Growth into fiscal year 2011 is the pair ``10_11``."""
    return f"{(year - 1) % 100:02d}_{year % 100:02d}"


GROWTH_YEARS: tuple[int, ...] = FISCAL_YEARS[1:]
PAIRS: tuple[str, ...] = tuple(pair_label(y) for y in GROWTH_YEARS)


# ---------------------------------------------------------------- cleaning

def clean_rules() -> list[tuple[str, Column]]:
    """Ordered keep-rules of the valuation clean-up, each with its reject reason."""
    return [
        ("key_length", F.length("bble") == 10),
        ("taxclass", F.col("taxclass").isNotNull() & ~F.col("taxclass").isin(list(EXCLUDED_TAXCLASSES))),
        ("value_range", F.col("fullval").between(MIN_VALUE, MAX_VALUE)),
        ("year_label", F.col("year").isNotNull() & ~F.col("year").isin(list(BAD_YEAR_LABELS))),
        ("postcode_length", F.length("postcode") == 5),
    ]


def clean(raw: DataFrame) -> DataFrame:
    """The fourteen study columns of rows passing every rule; repeated rows stay."""
    return raw.where(all_pass(clean_rules())).select(*CLEAN_COLUMNS)


def rejects(raw: DataFrame) -> DataFrame:
    """Raw rows dropped by :func:`clean`, with the first rule each fails."""
    return (raw.withColumn("reason", first_failure(clean_rules())).where(F.col("reason").isNotNull())
            .select("bble", "year", "taxclass", "fullval", "postcode", "reason"))


# ---------------------------------------------------------------- parcel records

def _record_rank() -> list[Column]:
    # least wins: greatest value, then smaller postcode, then smaller borough
    return [-F.col("fullval"), F.col("postcode"), F.col("boro")]


def with_fiscal_year(cleaned: DataFrame, years: Sequence[int] = FISCAL_YEARS) -> DataFrame:
    """Records with ``fiscal_year`` decoded from the label; other labels are dropped."""
    return (cleaned.withColumn("fiscal_year", fiscal_year_start("year", years))
            .where(F.col("fiscal_year").isNotNull()))


def parcel_year_merge(cleaned: DataFrame, years: Sequence[int] = FISCAL_YEARS) -> DataFrame:
    """One record per (parcel, fiscal year): the winning copy's columns."""
    recs = with_fiscal_year(cleaned, years)
    return best_per_key(recs, ["bble", "fiscal_year"], _record_rank(), pick="min",
                        columns=["bble", "fiscal_year", "boro", "postcode", "fullval", "taxclass"])


def panel(cleaned: DataFrame, years: Sequence[int] = FISCAL_YEARS) -> DataFrame:
    """One row per parcel with a struct column ``y<Y>`` per fiscal year (NULL if absent).

    Each struct is the winning record of that year (fields ``fullval``, ``boro``,
    ``postcode``), chosen by a conditional ``min`` over a struct whose leading
    fields encode the preference order.
    """
    recs = with_fiscal_year(cleaned, years)
    rank = F.struct((-F.col("fullval")).alias("r0"), F.col("postcode").alias("r1"), F.col("boro").alias("r2"),
                    F.col("taxclass").alias("r3"), F.col("fullval").alias("fullval"),
                    F.col("boro").alias("boro"), F.col("postcode").alias("postcode"))
    aggs = [F.min(F.when(F.col("fiscal_year") == y, rank)).alias(f"y{y}") for y in years]
    return recs.groupBy("bble").agg(*aggs)


def _value(y: int) -> Column:
    return F.col(f"y{y}.fullval")


def growth_of(y: int) -> Column:
    """Growth into fiscal year ``y``; NULL unless both ``y - 1`` and ``y`` exist."""
    prev, cur = _value(y - 1), _value(y)
    return F.when(prev.isNotNull() & cur.isNotNull(), F.try_divide(cur - prev, prev))


def parcel_measures(pan: DataFrame, years: Sequence[int] = FISCAL_YEARS) -> DataFrame:
    """Per parcel: latest year, borough and postcode, growth per year, mean growth, pair count."""
    years = list(years)
    latest = F.coalesce(*[F.col(f"y{y}") for y in reversed(years)])
    latest_year = F.coalesce(*[F.when(F.col(f"y{y}").isNotNull(), F.lit(y)) for y in reversed(years)])
    growths = {y: growth_of(y) for y in years[1:]}
    present = F.filter(F.array(*[F.col(f"g{y}") for y in growths]), lambda g: g.isNotNull())
    return pan.select(
        "bble", latest_year.alias("latest_year"),
        latest.getField("boro").alias("boro"), latest.getField("postcode").alias("postcode"),
        *[g.alias(f"g{y}") for y, g in growths.items()],
        *[_value(y).alias(f"v{y}") for y in years],
    ).withColumn("_present", present).select(
        "*",
        F.when(F.size("_present") > 0,
               F.aggregate("_present", F.lit(0.0), lambda acc, g: acc + g) / F.size("_present")).alias("growth_avg"),
        F.size("_present").alias("valid_pairs"),
    ).drop("_present")


def aligned_years(pan: DataFrame, years: Sequence[int] = FISCAL_YEARS) -> DataFrame:
    """Each parcel's value side by side, one ``fullval_<Y>`` column per fiscal year."""
    return pan.select("bble", *[_value(y).alias(f"fullval_{y}") for y in years])


def parcel_growth(measures: DataFrame, years: Sequence[int] = FISCAL_YEARS, keep: Sequence[str] = ()) -> DataFrame:
    """Long table of defined growth values: (bble, later year, both values, growth).

    ``keep`` carries extra per-parcel columns (such as the latest postcode) along.
    """
    years = list(years)
    rows = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"v{y - 1}").alias("previous_value"),
                 F.col(f"v{y}").alias("current_value"), F.col(f"g{y}").alias("growth"))
        for y in years[1:]]))
    return (measures.select("bble", *keep, rows.alias("_g")).select("bble", *keep, "_g.*")
            .where(F.col("growth").isNotNull()))


def latest_location(measures: DataFrame) -> DataFrame:
    return measures.select("bble", "latest_year", "boro", "postcode")


def parcel_mean_growth(measures: DataFrame) -> DataFrame:
    return measures.select("bble", "boro", "postcode", "growth_avg", "valid_pairs")


# ---------------------------------------------------------------- zip-level reports

def growth_by_zip(measures: DataFrame, max_growth: float = MAX_MEAN_GROWTH) -> DataFrame:
    """Mean parcel growth per (borough, postcode), rounded, with a quartile tier.

    Parcels without a growth mean, or with a mean of ``max_growth`` or more, are
    left out.
    """
    zips = (measures.where(F.col("growth_avg").isNotNull() & (F.col("growth_avg") < max_growth))
            .groupBy("boro", "postcode")
            .agg(F.round(F.avg("growth_avg"), GROWTH_SCALE).alias("avg_growth")))
    tiered = tier_by_quartile(zips, "avg_growth", name="categorization")
    return tiered.select("boro", borough_name("boro").alias("boro_name"), "postcode", "avg_growth", "categorization")


def yearly_growth_by_zip(measures: DataFrame, exclude_postcodes: Sequence[str] = YEARLY_EXCLUDED_POSTCODES,
                         null_label: str = "excellent") -> DataFrame:
    """Mean growth per (borough, postcode) and pair of years, each pair tiered separately.

    Every parcel counts (no growth cap).  Tiers are computed on the long
    (location, pair) table with the cut points of each pair joined in, then the
    table is widened; a NULL measure gets ``null_label``.
    """
    zips = (measures.where(~F.col("postcode").isin(list(exclude_postcodes)))
            .groupBy("boro", "postcode")
            .agg(*[F.round(F.avg(f"g{y}"), GROWTH_SCALE).alias(pair_label(y)) for y in GROWTH_YEARS]))
    long = zips.select("boro", "postcode", F.explode(F.array(*[
        F.struct(F.lit(p).alias("pair"), F.col(f"`{p}`").alias("growth")) for p in PAIRS])).alias("_p")).select(
        "boro", "postcode", "_p.*")
    tiered = tier_by_quartile(long, "growth", by=["pair"], name="cat", null_label=null_label)
    cols = []
    for p in PAIRS:
        cols += [F.max(F.when(F.col("pair") == p, F.col("growth"))).alias(f"{p}growth"),
                 F.max(F.when(F.col("pair") == p, F.col("cat"))).alias(f"{p}_cat")]
    wide = tiered.groupBy("boro", "postcode").agg(*cols)
    return wide.select("boro", borough_name("boro").alias("boro_name"), "postcode",
                       *[c for p in PAIRS for c in (f"{p}growth", f"{p}_cat")])


def neighbouring_zips(zip_boundaries: DataFrame) -> DataFrame:
    """``zip`` and ``neighbour`` for every two areas whose outlines share an edge, in both directions.

    An edge joins two consecutive corners, the last and the first included, and is the same either way round.
    """
    corners = F.col("boundary")
    following = F.get(corners, (F.col("i") + 1) % F.size(corners))
    edges = zip_boundaries.select("zip", "boundary", F.posexplode("boundary").alias("i", "corner")).select(
        "zip", "corner", following.alias("next"))
    whole = [F.col(f"{corner}.{axis}").isNotNull() for corner in ("corner", "next") for axis in ("longitude", "latitude")]
    edges = edges.where(all_pass(list(enumerate(whole)))).where("corner != next").select(
        "zip", F.least("corner", "next").alias("start"), F.greatest("corner", "next").alias("end")).distinct()
    others = edges.withColumnRenamed("zip", "neighbour")
    return edges.join(others, ["start", "end"]).where("zip != neighbour").select("zip", "neighbour").distinct()


def neighbour_growth(by_zip: DataFrame, zip_boundaries: DataFrame) -> DataFrame:
    """Each postcode's mean value growth beside that of the areas that border on it."""
    grown = by_zip.select("boro", "postcode", "avg_growth")
    around = neighbouring_zips(zip_boundaries).join(grown, F.col("neighbour") == F.col("postcode")).groupBy(
        F.col("zip").alias("postcode")).agg(F.count("*").alias("neighbours"), F.avg("avg_growth").alias("neighbour_growth"))
    return grown.join(around, "postcode", "left").select(
        "boro", "postcode", "avg_growth", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_growth")


def sigma_tiers(by_zip: DataFrame, k: float = 2.0) -> DataFrame:
    """Zips graded by distance of their growth from the mean, in population sigmas."""
    return tier_by_sigma(by_zip.select("boro", "postcode", "avg_growth"), "avg_growth", k=k).select(
        "boro", "postcode", "avg_growth", "mean_growth", "sd_growth", "tier")


def summary_statistics(by_zip: DataFrame, yearly: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min, discrete quartiles and max of each zip growth measure."""
    long = by_zip.select(F.lit("avg_growth").alias("measure"), F.col("avg_growth").alias("value")).unionByName(
        yearly.select(F.explode(F.array(*[
            F.struct(F.lit(f"{p}growth").alias("measure"), F.col(f"`{p}growth`").alias("value"))
            for p in PAIRS])).alias("_m")).select("_m.*"))
    quart = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)").alias(f"p{int(q * 100)}")
             for q in QUARTILES]
    # NULL values stay in the groups (the aggregates skip them), so a measure without
    # any value still gets its row, with count 0.
    return long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"), *quart, F.max("value").alias("max"))


def approx_parcel_tiers(measures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartile tier of every parcel's mean growth, with approximate cut points."""
    rows = measures.where(F.col("growth_avg").isNotNull()).select("bble", "growth_avg")
    return tier_by_approx_quartile(rows, "growth_avg", accuracy=accuracy)


def growth_forecast(merged: DataFrame, min_years: int = 3, target_year: int = 2019) -> DataFrame:
    """Per postcode, least-squares trend of ln(mean value) on fiscal year, and next year's value.

    The fit uses closed-form sums (centred on the target year for accuracy), so each
    postcode is one aggregate row and no per-group Python runs.
    """
    means = merged.groupBy("postcode", "fiscal_year").agg(F.avg("fullval").alias("m"))
    t = (F.col("fiscal_year") - F.lit(target_year)).cast("double")
    y = F.log(F.col("m"))
    fit = means.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"))
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fit = fit.where(F.col("n") >= min_years).withColumn("b", slope)
    intercept_at_target = (F.col("sy") - F.col("b") * F.col("st")) / F.col("n")
    return fit.select("postcode", F.col("n").cast("int").alias("years_used"),
                      (F.exp("b") - 1).alias("annual_rate"),
                      F.exp(intercept_at_target).alias(f"forecast_{target_year}"))



def taxclass_value_share(merged: DataFrame) -> DataFrame:
    """Per borough, fiscal year and tax class: parcels, market value and share of the
    borough-year's total market value.

    The window that supplies the totals is partitioned by borough and year over the
    already aggregated rows, so each window holds only a handful of tax classes.
    """
    cells = merged.groupBy("boro", "fiscal_year", "taxclass").agg(
        F.count(F.lit(1)).alias("parcels"), F.sum("fullval").alias("market_value"))
    total = F.sum("market_value").over(Window.partitionBy("boro", "fiscal_year"))
    return cells.withColumn("value_share", F.col("market_value") / total)

# ---------------------------------------------------------------- raw profiling

def value_bands(raw: DataFrame, bands=VALUE_BANDS) -> DataFrame:
    """Rows per market value band in one pass; shared bounds count in both bands."""
    return range_counts(raw, "fullval", bands)


def value_counts(raw: DataFrame) -> DataFrame:
    """Rows per stored value of borough, tax class and year label; NULL is a value."""
    return counts_per_column(raw, ["boro", "taxclass", "year"])


def value_extremes(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest and ``n`` largest distinct market values with their positions.

    Distinct values are found by an aggregate, then each end is a top-``n`` taken
    per task and merged, so no full sort of the roll is needed.
    """
    values = raw.where(F.col("fullval").isNotNull()).select("fullval").distinct()
    low = values.orderBy(F.col("fullval").asc()).limit(n)
    high = values.orderBy(F.col("fullval").desc()).limit(n)
    lw = Window.orderBy(F.col("fullval").asc())
    hw = Window.orderBy(F.col("fullval").desc())
    return (low.select(F.lit("lowest").alias("side"), F.row_number().over(lw).alias("position"), "fullval")
            .unionByName(high.select(F.lit("highest").alias("side"), F.row_number().over(hw).alias("position"),
                                     "fullval")))


def length_counts(raw: DataFrame) -> DataFrame:
    """Rows per character length of the parcel key, postcode and year label."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.length(c).alias("length")) for c in ("bble", "postcode", "year")]))
    return (raw.select(stacked.alias("_l")).select("_l.*").groupBy("column", "length")
            .agg(F.count(F.lit(1)).alias("rows")))


def malformed_keys(raw: DataFrame, length: int = 10) -> DataFrame:
    """Parcel keys whose length is not ``length`` (easement keys and the like), with counts."""
    return (raw.where(F.length("bble") != length).groupBy("bble")
            .agg(F.length("bble").alias("length"), F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- table-level queries

def comparables(cleaned: DataFrame, year: str = "2018/19", nearest: int = 5) -> DataFrame:
    """Each parcel's value beside an estimate from the ``nearest`` parcels of its postcode and tax class by lot area.

    Lots of equal area form a block, and many lots can have the same one.  A block keeps its few smallest
    parcel keys, and takes those of the blocks next to it, so no parcel meets a whole postcode.
    """
    area = F.col("ltfront") * F.col("ltdepth")
    rows = cleaned.where(F.col("year") == year).withColumn("lot_area", area).where(
        (F.col("lot_area") > 0) & (F.col("lot_area") < float("inf")))
    parcels = best_per_key(rows, ["bble"], [-F.col("fullval"), F.col("postcode"), F.col("boro"), F.col("taxclass"),
                                            -F.col("lot_area")], pick="min",
                           columns=["bble", "postcode", "taxclass", "fullval", "lot_area"])
    group = ["postcode", "taxclass"]
    first = F.row_number().over(Window.partitionBy(*group, "lot_area").orderBy("bble"))
    blocks = (parcels.withColumn("_n", first).where(F.col("_n") <= nearest + 1)
              .groupBy(*group, "lot_area").agg(F.collect_list(F.struct("bble", "lot_area", "fullval")).alias("_lots")))
    beside = Window.partitionBy(*group).orderBy("lot_area").rowsBetween(-nearest, nearest)
    near = blocks.select(*group, "lot_area", F.flatten(F.collect_list("_lots").over(beside)).alias("_near"))
    others = F.transform(F.filter("_near", lambda p: p["bble"] != F.col("bble")), lambda p: F.struct(
        F.abs(p["lot_area"] - F.col("lot_area")).alias("apart"), p["bble"].alias("bble"),
        (p["fullval"] / p["lot_area"]).alias("price")))
    prices = F.array_sort(F.transform(F.slice(F.array_sort(others), 1, nearest), lambda p: p["price"]))
    count = F.size("_prices")
    middle = (F.try_element_at("_prices", F.floor((count + 1) / 2).cast("int"))
              + F.try_element_at("_prices", (F.floor(count / 2) + 1).cast("int"))) / 2
    return (parcels.join(near, [*group, "lot_area"]).withColumn("_prices", prices)
            .withColumn("estimate", F.when(count > 0, middle * F.col("lot_area")))
            .select("bble", *group, "fullval", "lot_area", count.alias("comparables"), "estimate",
                    F.try_divide(F.col("fullval").cast("double"), "estimate").alias("ratio")))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "property_values")


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_measures(panel(clean(_raw(spark, tables_dir))))


def valuation_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(_raw(spark, tables_dir))


def valuation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_raw(spark, tables_dir))


def valuation_parcel_year_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_year_merge(clean(_raw(spark, tables_dir)))


def valuation_aligned_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aligned_years(panel(clean(_raw(spark, tables_dir))))


def valuation_parcel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_growth(_measures(spark, tables_dir))


def valuation_parcel_mean_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_mean_growth(_measures(spark, tables_dir))


def valuation_latest_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_location(_measures(spark, tables_dir))


def valuation_growth_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_by_zip(_measures(spark, tables_dir))


def valuation_yearly_growth_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_growth_by_zip(_measures(spark, tables_dir))


def valuation_neighbour_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbour_growth(valuation_growth_by_zip(spark, tables_dir), load_table(spark, tables_dir, "zip_boundaries"))


def valuation_sigma_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sigma_tiers(growth_by_zip(_measures(spark, tables_dir)))


def valuation_summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = _measures(spark, tables_dir)
    return summary_statistics(growth_by_zip(measures), yearly_growth_by_zip(measures))


def valuation_approx_parcel_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_parcel_tiers(_measures(spark, tables_dir))


def valuation_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel's value and what its most similar neighbours suggest."""
    return comparables(clean(_raw(spark, tables_dir)))


def valuation_growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_forecast(parcel_year_merge(clean(_raw(spark, tables_dir))))


def valuation_taxclass_value_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxclass_value_share(parcel_year_merge(clean(_raw(spark, tables_dir))))


def valuation_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_bands(_raw(spark, tables_dir))


def valuation_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(_raw(spark, tables_dir))


def valuation_value_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_extremes(_raw(spark, tables_dir))


def valuation_length_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_counts(_raw(spark, tables_dir))


def valuation_malformed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_keys(_raw(spark, tables_dir))


# ---------------------------------------------------------------- jobs that write

RAW_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in PROPERTY_VALUES_SCHEMA.fields])


def run_clean(spark: SparkSession, roll_path: str, output_path: str, rejects_path: str | None = None,
              fmt: str | None = None) -> None:
    """Clean a raw value roll into CSV with a header (quotes escaped by doubling).

    CSV input is read with every column as text and selected by name, so extra
    export columns and column order do not matter.
    """
    raw = read_raw(spark, roll_path, PROPERTY_VALUES_SCHEMA, fmt)
    write_csv(clean(raw), output_path, mode="overwrite")
    if rejects_path:
        write_csv(rejects(raw), rejects_path, mode="overwrite")


def run_growth_reports(spark: SparkSession, clean_path: str, output_dir: str) -> None:
    """Write the zip growth report and the yearly report, each as one CSV file with a header."""
    cleaned = read_raw(spark, clean_path, T.StructType(
        [f for f in PROPERTY_VALUES_SCHEMA.fields if f.name in CLEAN_COLUMNS]), None)
    measures = parcel_measures(panel(cleaned))
    out = output_dir.rstrip("/")
    write_csv(growth_by_zip(measures), f"{out}/growth_by_zip", single_file=True, order_by=["boro", "postcode"])
    write_csv(yearly_growth_by_zip(measures), f"{out}/yearly_growth_by_zip", single_file=True,
              order_by=["boro", "postcode"])


def run_parcel_year_merge(spark: SparkSession, roll_path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Upsert cleaned valuation records into the parcel-year table at ``table``.

    One record per (bble, fiscal_year): greatest value, then smaller postcode, then
    smaller borough.  The choice does not depend on how records are split into
    batches or ordered, so loading the roll in pieces gives the same table.
    """
    from areametrics.operators.upsert import merge_into
    recs = with_fiscal_year(clean(read_raw(spark, roll_path, PROPERTY_VALUES_SCHEMA, fmt))).select(
        "bble", "fiscal_year", "boro", "postcode", "fullval", "taxclass")
    return merge_into(spark, table, recs, ["bble", "fiscal_year"], _record_rank(), pick="min")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one query returns, in DuckDB SQL over the raw tables
# registered as views under their own names.  Tests compare the Spark result with it.
# Quartile cuts are written with cume_dist (smallest value whose cumulative share
# reaches q), which is the discrete percentile the reports use.

def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_FISCAL_CASE = "CASE year " + " ".join(
    f"WHEN '{y}/{(y + 1) % 100:02d}' THEN {y}" for y in FISCAL_YEARS) + " END"

_VAL_CTES = f"""
vclean AS (
  SELECT {", ".join(CLEAN_COLUMNS)} FROM property_values
  WHERE length(bble) = 10 AND taxclass IS NOT NULL AND taxclass NOT IN ({_sql_list(EXCLUDED_TAXCLASSES)})
    AND fullval BETWEEN {MIN_VALUE} AND {MAX_VALUE}
    AND year IS NOT NULL AND year NOT IN ({_sql_list(BAD_YEAR_LABELS)}) AND length(postcode) = 5),
merged AS (
  SELECT bble, {_FISCAL_CASE} AS fiscal_year, boro, postcode, fullval, taxclass FROM vclean
  WHERE {_FISCAL_CASE} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bble, fiscal_year ORDER BY fullval DESC, postcode, boro, taxclass) = 1),
growth AS (
  SELECT cur.bble, cur.fiscal_year AS year, prev.fullval AS previous_value, cur.fullval AS current_value,
         CAST(cur.fullval - prev.fullval AS DOUBLE) / prev.fullval AS growth
  FROM merged cur JOIN merged prev ON cur.bble = prev.bble AND prev.fiscal_year = cur.fiscal_year - 1),
latest AS (
  SELECT bble, fiscal_year AS latest_year, boro, postcode FROM merged
  QUALIFY row_number() OVER (PARTITION BY bble ORDER BY fiscal_year DESC) = 1),
parcel AS (
  SELECT l.bble, l.boro, l.postcode, avg(g.growth) AS growth_avg, CAST(count(g.growth) AS INTEGER) AS valid_pairs
  FROM latest l LEFT JOIN growth g ON g.bble = l.bble GROUP BY l.bble, l.boro, l.postcode)"""


def _tier_sql(value: str, cuts: str) -> str:
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} < {cuts}.c25 THEN 'poor' "
            f"WHEN {value} < {cuts}.c50 THEN 'fair' WHEN {value} < {cuts}.c75 THEN 'good' ELSE 'excellent' END")


def _cut_sql(value: str) -> str:
    return ", ".join(f"min({value}) FILTER (WHERE cd >= {q}) AS c{int(q * 100)}" for q in QUARTILES)


VALUATION_CLEAN_SQL = "WITH" + _VAL_CTES + "\nSELECT * FROM vclean"

VALUATION_REJECTS_SQL = f"""
SELECT bble, year, taxclass, fullval, postcode,
  CASE WHEN length(bble) IS DISTINCT FROM 10 THEN 'key_length'
       WHEN taxclass IS NULL OR taxclass IN ({_sql_list(EXCLUDED_TAXCLASSES)}) THEN 'taxclass'
       WHEN fullval IS NULL OR NOT (fullval BETWEEN {MIN_VALUE} AND {MAX_VALUE}) THEN 'value_range'
       WHEN year IS NULL OR year IN ({_sql_list(BAD_YEAR_LABELS)}) THEN 'year_label'
       WHEN length(postcode) IS DISTINCT FROM 5 THEN 'postcode_length' END AS reason
FROM property_values
WHERE length(bble) IS DISTINCT FROM 10 OR taxclass IS NULL OR taxclass IN ({_sql_list(EXCLUDED_TAXCLASSES)})
   OR fullval IS NULL OR NOT (fullval BETWEEN {MIN_VALUE} AND {MAX_VALUE})
   OR year IS NULL OR year IN ({_sql_list(BAD_YEAR_LABELS)}) OR length(postcode) IS DISTINCT FROM 5"""

VALUATION_PARCEL_YEAR_MERGE_SQL = "WITH" + _VAL_CTES + "\nSELECT * FROM merged"

VALUATION_ALIGNED_YEARS_SQL = "WITH" + _VAL_CTES + "\nSELECT bble, " + ", ".join(
    f"max(CASE WHEN fiscal_year = {y} THEN fullval END) AS fullval_{y}" for y in FISCAL_YEARS) + \
    "\nFROM merged GROUP BY bble"

VALUATION_PARCEL_GROWTH_SQL = "WITH" + _VAL_CTES + "\nSELECT * FROM growth"
VALUATION_LATEST_LOCATION_SQL = "WITH" + _VAL_CTES + "\nSELECT * FROM latest"
VALUATION_PARCEL_MEAN_GROWTH_SQL = "WITH" + _VAL_CTES + "\nSELECT * FROM parcel"

_BY_ZIP_CTES = _VAL_CTES + f""",
zips AS (
  SELECT boro, postcode, round(avg(growth_avg), {GROWTH_SCALE}) AS avg_growth FROM parcel
  WHERE growth_avg IS NOT NULL AND growth_avg < {MAX_MEAN_GROWTH} GROUP BY boro, postcode),
zip_cd AS (SELECT avg_growth, cume_dist() OVER (ORDER BY avg_growth) AS cd FROM zips),
zip_cuts AS (SELECT {_cut_sql("avg_growth")} FROM zip_cd),
by_zip AS (
  SELECT z.boro, CASE z.boro WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn'
                   WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' END AS boro_name,
         z.postcode, z.avg_growth, {_tier_sql("z.avg_growth", "k")} AS categorization
  FROM zips z CROSS JOIN zip_cuts k)"""

VALUATION_GROWTH_BY_ZIP_SQL = "WITH" + _BY_ZIP_CTES + "\nSELECT * FROM by_zip"

VALUATION_SIGMA_TIERS_SQL = "WITH" + _BY_ZIP_CTES + """,
stats AS (SELECT avg(avg_growth) AS m, stddev_pop(avg_growth) AS s FROM by_zip)
SELECT boro, postcode, avg_growth, m AS mean_growth, s AS sd_growth,
       CASE WHEN avg_growth < m - 2 * s THEN 'poor' WHEN avg_growth < m THEN 'fair'
            WHEN avg_growth > m + 2 * s THEN 'excellent' ELSE 'good' END AS tier
FROM by_zip CROSS JOIN stats"""

_YEARLY_CTES = f""",
located AS (
  SELECT g.year, g.growth, l.boro, l.postcode FROM growth g JOIN latest l ON g.bble = l.bble),
locations AS (SELECT DISTINCT boro, postcode FROM latest WHERE postcode NOT IN ({_sql_list(YEARLY_EXCLUDED_POSTCODES)})),
pair_means AS (
  SELECT boro, postcode, year, round(avg(growth), {GROWTH_SCALE}) AS growth FROM located
  WHERE postcode NOT IN ({_sql_list(YEARLY_EXCLUDED_POSTCODES)}) GROUP BY ALL),
pair_cd AS (SELECT year, growth, cume_dist() OVER (PARTITION BY year ORDER BY growth) AS cd FROM pair_means),
pair_cuts AS (SELECT year, {_cut_sql("growth")} FROM pair_cd GROUP BY year),
yearly_long AS (
  SELECT p.boro, p.postcode, p.year, p.growth, {_tier_sql("p.growth", "k")} AS cat
  FROM pair_means p JOIN pair_cuts k ON p.year = k.year),
yearly AS (
  SELECT l.boro, CASE l.boro WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn'
                   WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' END AS boro_name, l.postcode, """ + ", ".join(
    f"max(CASE WHEN y.year = {y} THEN y.growth END) AS \"{pair_label(y)}growth\", "
    f"coalesce(max(CASE WHEN y.year = {y} THEN y.cat END), 'excellent') AS \"{pair_label(y)}_cat\""
    for y in GROWTH_YEARS) + """
  FROM locations l LEFT JOIN yearly_long y ON l.boro = y.boro AND l.postcode = y.postcode
  GROUP BY l.boro, l.postcode)"""

VALUATION_YEARLY_GROWTH_BY_ZIP_SQL = "WITH" + _VAL_CTES + _YEARLY_CTES + "\nSELECT * FROM yearly"

VALUATION_SUMMARY_STATISTICS_SQL = "WITH" + _BY_ZIP_CTES + _YEARLY_CTES + """,
measures AS (
  SELECT 'avg_growth' AS measure, avg_growth AS value FROM by_zip""" + "".join(
    f"\n  UNION ALL SELECT '{p}growth', \"{p}growth\" FROM yearly" for p in PAIRS) + """),
m_cd AS (SELECT measure, value, CASE WHEN value IS NOT NULL THEN
                  cume_dist() OVER (PARTITION BY measure, value IS NULL ORDER BY value) END AS cd
         FROM measures)
SELECT measure, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       min(value) FILTER (WHERE cd >= 0.25) AS p25, min(value) FILTER (WHERE cd >= 0.5) AS p50,
       min(value) FILTER (WHERE cd >= 0.75) AS p75, max(value) AS max
FROM m_cd GROUP BY measure"""

VALUATION_VALUE_BANDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS band, count(*) FILTER (WHERE fullval " +
    (f"> {lo}" if hi is None else f"BETWEEN {lo} AND {hi}") + ") AS rows FROM property_values"
    for label, lo, hi in VALUE_BANDS)

VALUATION_VALUE_COUNTS_SQL = """
SELECT 'boro' AS "column", CAST(boro AS VARCHAR) AS value, count(*) AS rows FROM property_values GROUP BY 2
UNION ALL SELECT 'taxclass', taxclass, count(*) FROM property_values GROUP BY 2
UNION ALL SELECT 'year', year, count(*) FROM property_values GROUP BY 2"""

VALUATION_VALUE_EXTREMES_SQL = """
WITH v AS (SELECT DISTINCT fullval FROM property_values WHERE fullval IS NOT NULL)
SELECT * FROM (SELECT 'lowest' AS side, CAST(row_number() OVER (ORDER BY fullval) AS INTEGER) AS position, fullval
               FROM v) WHERE position <= 20
UNION ALL
SELECT * FROM (SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY fullval DESC) AS INTEGER) AS position,
               fullval FROM v) WHERE position <= 20"""

VALUATION_LENGTH_COUNTS_SQL = """
SELECT 'bble' AS "column", CAST(length(bble) AS INTEGER) AS length, count(*) AS rows FROM property_values GROUP BY 2
UNION ALL SELECT 'postcode', CAST(length(postcode) AS INTEGER), count(*) FROM property_values GROUP BY 2
UNION ALL SELECT 'year', CAST(length(year) AS INTEGER), count(*) FROM property_values GROUP BY 2"""

VALUATION_MALFORMED_KEYS_SQL = """
SELECT bble, CAST(length(bble) AS INTEGER) AS length, count(*) AS rows FROM property_values
WHERE length(bble) <> 10 GROUP BY bble"""

VALUATION_GROWTH_FORECAST_SQL = "WITH" + _VAL_CTES + """,
means AS (SELECT postcode, fiscal_year, avg(fullval) AS m FROM merged GROUP BY ALL),
fit AS (SELECT postcode, count(*) AS n, regr_slope(ln(m), fiscal_year) AS b, regr_intercept(ln(m), fiscal_year) AS a
        FROM means GROUP BY postcode)
SELECT postcode, CAST(n AS INTEGER) AS years_used, exp(b) - 1 AS annual_rate, exp(a + b * 2019) AS forecast_2019
FROM fit WHERE n >= 3"""

VALUATION_TAXCLASS_VALUE_SHARE_SQL = "WITH" + _VAL_CTES + """,
cells AS (SELECT boro, fiscal_year, taxclass, count(*) AS parcels, sum(fullval) AS market_value
          FROM merged GROUP BY ALL)
SELECT *, market_value / sum(market_value) OVER (PARTITION BY boro, fiscal_year) AS value_share FROM cells"""

VALUATION_COMPARABLES_SQL = f"""
WITH parcels AS (
  SELECT *, ltfront * ltdepth AS lot_area FROM ({VALUATION_CLEAN_SQL})
  WHERE year = '2018/19' AND ltfront * ltdepth > 0 AND isfinite(ltfront * ltdepth)
  QUALIFY row_number() OVER (
    PARTITION BY bble ORDER BY fullval DESC, postcode, boro NULLS FIRST, taxclass, lot_area DESC) = 1),
near AS (
  SELECT p.bble, o.fullval / o.lot_area AS price
  FROM parcels p JOIN parcels o ON p.postcode = o.postcode AND p.taxclass = o.taxclass AND p.bble <> o.bble
  QUALIFY row_number() OVER (PARTITION BY p.bble ORDER BY abs(o.lot_area - p.lot_area), o.bble) <= 5),
estimates AS (SELECT bble, count(*) AS comparables, median(price) AS price FROM near GROUP BY bble)
SELECT bble, postcode, taxclass, fullval, lot_area, coalesce(comparables, 0) AS comparables,
       price * lot_area AS estimate, fullval / (price * lot_area) AS ratio
FROM parcels LEFT JOIN estimates USING (bble)"""

VALUATION_NEIGHBOUR_GROWTH_SQL = "WITH" + _BY_ZIP_CTES + """,
corners AS (SELECT zip, boundary, unnest(range(1, len(boundary) + 1)) AS i FROM zip_boundaries),
edges AS (SELECT zip, boundary[i] AS a, boundary[i % len(boundary) + 1] AS b FROM corners),
pairs AS (
  SELECT DISTINCT x.zip, y.zip AS neighbour FROM edges x JOIN edges y
  ON x.zip <> y.zip AND (x.a = y.a AND x.b = y.b OR x.a = y.b AND x.b = y.a)
  WHERE x.a <> x.b AND x.a.longitude IS NOT NULL AND x.a.latitude IS NOT NULL
    AND x.b.longitude IS NOT NULL AND x.b.latitude IS NOT NULL)
SELECT g.boro, g.postcode, g.avg_growth, count(n.postcode) AS neighbours, avg(n.avg_growth) AS neighbour_growth
FROM by_zip g LEFT JOIN (SELECT p.zip, o.* FROM pairs p JOIN by_zip o ON o.postcode = p.neighbour) n ON n.zip = g.postcode
GROUP BY g.boro, g.postcode, g.avg_growth"""
