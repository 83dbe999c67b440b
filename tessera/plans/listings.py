"""Price statistics jobs over scraped rental listings.

The listing table stores the nightly price as raw scraped text. Every job here
parses it with ``tessera.functions.parsing.parse_number`` and then reduces the
parsed prices to mergeable moment states (count, mean, population variance),
grouped in the way each report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import is_finite, parse_number, parse_outcome
from tessera.operators import regression as R
from tessera.operators.joins import null_safe_join
from tessera.operators.moments import mean_variance, merge_moments, partial_moments
from tessera.sources.csv import csv_column_scan
from tessera.sources.states import read_moment_states, write_moment_states
from tessera.sources.storage import fresh_folder, latest_version, materialize, next_version, stable_folder
from tessera.sources.tables import read_table, table_path

PRICE_FIELD = 9


def parsed_prices(listings: DataFrame, *keep: str) -> DataFrame:
    """Listing rows whose price parses, with ``price`` as double and the
    requested columns kept. Repeated rows stay repeated."""
    return listings.select(*keep, parse_number("price").alias("price")).filter(
        F.col("price").isNotNull()
    )


def price_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with a parseable price: listing_id, scraped_at, price."""
    listings = read_table(spark, folder, "listings")
    return parsed_prices(listings, "listing_id", "scraped_at")


PRICE_PARSE_SQL = """
WITH t AS (
  SELECT listing_id, scraped_at, trim(price, ' \t') AS s FROM listings
)
SELECT listing_id, scraped_at, CAST(regexp_replace(s, '[dDfF]$', '') AS DOUBLE) AS price
FROM t
WHERE regexp_matches(s, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?$')
   OR regexp_matches(lower(s), '^[+-]?(nan|inf|infinity)$')
"""


def price_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per parse outcome ('null', 'blank', 'parsed', 'non_finite', 'junk').

    Rows that do not parse to a finite price are written, whole and with their
    outcome, to a quarantine table in a fresh work folder before the counts are
    taken.
    """
    listings = read_table(spark, folder, "listings")
    classified = listings.withColumn("outcome", parse_outcome("price"))
    quarantine = fresh_folder(spark, "listing_price_quarantine")
    classified.filter(F.col("outcome") != "parsed").write.parquet(quarantine)
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


PRICE_PARSE_REPORT_SQL = """
WITH t AS (SELECT price, trim(price, ' \t') AS s FROM listings),
c AS (
  SELECT CASE
    WHEN price IS NULL THEN 'null'
    WHEN s = '' THEN 'blank'
    WHEN regexp_matches(lower(s), '^[+-]?(nan|inf|infinity)$') THEN 'non_finite'
    WHEN regexp_matches(s, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?$')
      THEN CASE WHEN isinf(CAST(regexp_replace(s, '[dDfF]$', '') AS DOUBLE)) THEN 'non_finite' ELSE 'parsed' END
    ELSE 'junk' END AS outcome
  FROM t
)
SELECT outcome, CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY outcome
"""


def price_mean_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population and sample variance of all parsed prices."""
    listings = read_table(spark, folder, "listings")
    return mean_variance(parsed_prices(listings), "price")


_PARSED_CTE = """
WITH t AS (SELECT *, trim(price, ' \t') AS s FROM listings),
p AS (
  SELECT *, CAST(regexp_replace(s, '[dDfF]$', '') AS DOUBLE) AS v FROM t
  WHERE regexp_matches(s, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?$')
     OR regexp_matches(lower(s), '^[+-]?(nan|inf|infinity)$')
)
"""

PRICE_MEAN_VARIANCE_SQL = _PARSED_CTE + """
SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, var_pop(v) AS var_pop,
       var_samp(v) AS var_samp
FROM p
"""


def price_moments_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """One mergeable state per district (as stored): district, n, mean, var_pop."""
    listings = read_table(spark, folder, "listings")
    return partial_moments(parsed_prices(listings, "district"), "price", "district")


PRICE_MOMENTS_BY_DISTRICT_SQL = _PARSED_CTE + """
SELECT district, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM p GROUP BY district
"""


def price_moments_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Price moments per host_id, NULL host as its own group.

    One host owns a large share of all rows; the grouped aggregate combines each
    task's rows for that host before the shuffle, so its group costs one
    partial state per task, not its rows.
    """
    listings = read_table(spark, folder, "listings")
    return mean_variance(parsed_prices(listings, "host_id"), "price", "host_id")


PRICE_MOMENTS_BY_HOST_SQL = _PARSED_CTE + """
SELECT host_id, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, var_pop(v) AS var_pop,
       var_samp(v) AS var_samp
FROM p GROUP BY host_id
"""


def price_moments_by_area_room(spark: SparkSession, folder: str) -> DataFrame:
    """Price moments per (area trimmed of edge blanks, room_type)."""
    listings = read_table(spark, folder, "listings")
    rows = parsed_prices(
        listings, F.btrim(F.col("area"), F.lit(" \t")).alias("area"), "room_type"
    )
    return mean_variance(rows, "price", ["area", "room_type"])


PRICE_MOMENTS_BY_AREA_ROOM_SQL = _PARSED_CTE + """
SELECT trim(area, ' \t') AS area, room_type, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       var_pop(v) AS var_pop, var_samp(v) AS var_samp
FROM p GROUP BY trim(area, ' \t'), room_type
"""


def price_moments_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """States at three levels, each merged from the level below it:
    (area, district) from the rows, area from its districts, 'all' from the
    areas."""
    listings = read_table(spark, folder, "listings")
    rows = parsed_prices(listings, F.btrim(F.col("area"), F.lit(" \t")).alias("area"), "district")
    district = materialize(partial_moments(rows, "price", ["area", "district"]))
    area = merge_moments(district, "area", with_var_samp=False)
    total = merge_moments(area, None, with_var_samp=False)
    cols = ["level", "area", "district", "n", "mean", "var_pop"]
    return (
        district.select(F.lit("district").alias("level"), *cols[1:])
        .unionByName(area.select(F.lit("area").alias("level"), "area", F.lit(None).cast("string").alias("district"), "n", "mean", "var_pop"))
        .unionByName(total.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("area"), F.lit(None).cast("string").alias("district"), "n", "mean", "var_pop"))
    )


PRICE_MOMENTS_ROLLUP_SQL = _PARSED_CTE + """
, q AS (SELECT trim(area, ' \t') AS area, district, v FROM p)
SELECT 'district' AS level, area, district, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM q GROUP BY area, district
UNION ALL
SELECT 'area', area, CAST(NULL AS VARCHAR), CAST(count(v) AS BIGINT), avg(v), var_pop(v) FROM q GROUP BY area
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(count(v) AS BIGINT), avg(v), var_pop(v) FROM q
"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose finite price is more than three population standard
    deviations from their district's mean, with the z-score.

    District states are one row per district; they are joined back to the
    rows as a lookup (broadcast when the district count is small enough).
    """
    listings = read_table(spark, folder, "listings")
    rows = parsed_prices(listings, "listing_id", "district", "scraped_at")
    stats = partial_moments(rows, "price", "district").filter(
        is_finite(F.col("mean")) & is_finite(F.col("var_pop")) & (F.col("var_pop") > 0)
    )
    joined = null_safe_join(rows.filter(is_finite(F.col("price"))), stats.select("district", "mean", "var_pop"), ["district"])
    sd = F.sqrt(F.col("var_pop"))
    return joined.filter(F.abs(F.col("price") - F.col("mean")) > F.lit(3.0) * sd).select(
        "listing_id", "district", "scraped_at", "price", ((F.col("price") - F.col("mean")) / sd).alias("z")
    )


PRICE_OUTLIERS_SQL = _PARSED_CTE + """
, s AS (SELECT district, avg(v) AS m, var_pop(v) AS vp FROM p GROUP BY district)
SELECT p.listing_id, p.district, p.scraped_at, p.v AS price, (p.v - s.m) / sqrt(s.vp) AS z
FROM p JOIN s ON p.district = s.district
WHERE isfinite(p.v) AND isfinite(s.m) AND isfinite(s.vp) AND s.vp > 0
  AND abs(p.v - s.m) > 3 * sqrt(s.vp)
"""


def daily_states(listings: DataFrame) -> DataFrame:
    """One state per calendar day of ``scraped_at`` over parsed prices."""
    rows = parsed_prices(listings, F.to_date("scraped_at").alias("day"))
    return partial_moments(rows, "price", "day")


def daily_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Mapper job: one state per scrape day, written to the table's state
    folder and returned as read back from it. A rerun replaces the states of
    the run before; ``latest_daily_partials`` finds them for a later job."""
    root = stable_folder(spark, "listing_daily_partials", table_path(folder, "listings"))
    write_moment_states(daily_states(read_table(spark, folder, "listings")), next_version(root))
    return latest_daily_partials(spark, folder)


def latest_daily_partials(spark: SparkSession, folder: str) -> DataFrame:
    """The states that the last complete run of ``daily_partials`` stored."""
    root = stable_folder(spark, "listing_daily_partials", table_path(folder, "listings"))
    return read_moment_states(spark, latest_version(spark, root), keys=["day"])


def price_moments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """month (its first day), n, mean and var_pop, merged from the daily states
    that this run stores."""
    days = daily_partials(spark, folder).withColumn("month", F.trunc("day", "month")).drop("day")
    return merge_moments(days, by="month").select("month", "n", "mean", "var_pop").filter("n > 0")


DAILY_PARTIALS_SQL = _PARSED_CTE + """
SELECT CAST(scraped_at AS DATE) AS day, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       var_pop(v) AS var_pop
FROM p GROUP BY CAST(scraped_at AS DATE)
"""


def price_column_from_csv(spark: SparkSession, csv_path: str, index: int = PRICE_FIELD) -> DataFrame:
    """Field ``index`` of every line of headerless-read listing CSV, raw."""
    return csv_column_scan(spark, csv_path, index=index, name="field")


def price_moments_from_csv(spark: SparkSession, csv_path: str, index: int = PRICE_FIELD) -> DataFrame:
    """The whole moments job over listing rows stored as quoted CSV.

    Map side: read field ``index`` of every line by position, keep the values
    that parse (a header line does not) and reduce each input split to one
    moment state, written to a state folder. Reduce side: read the stored
    states back, merge them into the final state and write it next to them.
    Returns the final row as read back: n, mean, var_pop, var_samp.
    """
    field = csv_column_scan(spark, csv_path, index=index, name="field")
    values = field.select(
        F.spark_partition_id().alias("chunk"), parse_number("field").alias("price")
    ).filter(F.col("price").isNotNull())
    out = fresh_folder(spark, "listing_price_moments")
    write_moment_states(partial_moments(values, "price", "chunk"), f"{out}/states")
    merged = merge_moments(read_moment_states(spark, f"{out}/states", keys=["chunk"]))
    merged.write.parquet(f"{out}/total")
    return spark.read.parquet(f"{out}/total")


PRICE_MOMENTS_BY_MONTH_SQL = _PARSED_CTE + """
SELECT CAST(date_trunc('month', scraped_at) AS DATE) AS month, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM p GROUP BY 1
"""


ESTIMATE_FEATURES = ("latitude", "longitude", "minimum_nights", "number_of_reviews", "host_listings_count", "availability_365")


def price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """listing_id, price and estimate for every listing row.

    The nightly price is fitted by least squares on the listing's numeric
    fields, over the rows where all of them and the price are finite numbers.
    An unreadable price is NULL and estimated all the same; an unreadable field
    leaves the estimate NULL."""
    usable = lambda c: F.when(is_finite(parse_number(c)), parse_number(c))
    fields = F.array(*map(usable, ESTIMATE_FEATURES))
    rows = read_table(spark, folder, "listings").select("listing_id", usable("price").alias("price"), fields.alias("fields"))
    rows = materialize(rows)  # texts are parsed once, not in each pass of the fit
    fit = R.fit_centred(rows, "fields", "price", len(ESTIMATE_FEATURES))
    estimate = F.lit(fit.level)
    for slot, (weight, centre) in enumerate(zip(fit.weights, fit.centres, strict=True)):
        estimate = estimate + weight * (F.get("fields", F.lit(slot)) - centre)
    return rows.select("listing_id", "price", estimate.alias("estimate"))
