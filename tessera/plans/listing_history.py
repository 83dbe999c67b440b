"""Jobs over the history of listings: current rows, price quantiles, back-tests.

Quantiles and regressions are built from states stored per scrape day, which
merge to any longer time, so that old rows need not be read again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import finite_number, strip_blanks
from tessera.plans.listings import ESTIMATE_FEATURES
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.tables import read_table

NUMBERS = ("latitude", "longitude", "price", "minimum_nights", "number_of_reviews", "reviews_per_month", "availability_365")
#: Size of a quantile state; ranks are then off by about a quarter of a percent.
SKETCH_SIZE = 1000


def _real_date(c: str) -> Column:
    text = strip_blanks(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def listings_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest scrape of every listing as a typed table, with the number of
    its ``scrapes``.

    Of different rows scraped at the same time the greatest one counts, by its
    other columns in table order. Values that don't read as a number or date are
    NULL here; they are written with their listing and column to a quarantine table
    beside the result."""
    listings = read_table(spark, folder, "listings")
    others = [c for c in listings.columns if c not in ("listing_id", "scraped_at")]
    latest = listings.groupBy("listing_id").agg(
        F.max(F.struct("scraped_at", *others)).alias("row"), F.count_distinct("scraped_at").alias("scrapes")
    )
    target = fresh_folder(spark, "listings_current")
    latest.select("listing_id", "row.*", "scrapes").write.parquet(f"{target}/raw")
    raw = spark.read.parquet(f"{target}/raw")

    typed = {c: finite_number(c) for c in NUMBERS} | {"last_review": _real_date("last_review")}
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), v.isNull().alias("unread")) for c, v in typed.items()))
    unread = raw.select("listing_id", F.inline(values)).filter("unread and value is not null").drop("unread")
    unread.write.parquet(f"{target}/quarantine")
    columns = ["listing_id", "host_id", "area", "district", "room_type", *NUMBERS[:5], "last_review", *NUMBERS[5:], "scraped_at", "scrapes"]
    typed["area"] = F.trim("area")
    raw.select(*(typed[c].alias(c) if c in typed else c for c in columns)).write.parquet(f"{target}/current")
    return spark.read.parquet(f"{target}/current")


NUMBER_SQL = """CASE WHEN regexp_full_match(trim({0}, ' \t'), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?[dDfF]?')
    AND isfinite(CAST(regexp_replace(trim({0}, ' \t'), '[dDfF]$', '') AS DOUBLE))
    THEN CAST(regexp_replace(trim({0}, ' \t'), '[dDfF]$', '') AS DOUBLE) END AS {0}"""
LISTINGS_CURRENT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, title DESC NULLS LAST, host_id DESC NULLS LAST,
      host_name DESC NULLS LAST, area DESC, district DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, room_type DESC,
      price DESC NULLS LAST, minimum_nights DESC NULLS LAST, number_of_reviews DESC NULLS LAST, last_review DESC NULLS LAST,
      reviews_per_month DESC NULLS LAST, host_listings_count DESC NULLS LAST, availability_365 DESC NULLS LAST) AS place
  FROM listings
),
n AS (SELECT listing_id, count(DISTINCT scraped_at) AS scrapes FROM listings GROUP BY listing_id)
SELECT listing_id, host_id, trim(area, ' ') AS area, district, room_type, {', '.join(map(NUMBER_SQL.format, NUMBERS[:5]))},
  CASE WHEN regexp_full_match(trim(last_review, ' \t'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim(last_review, ' \t') AS DATE) END AS last_review,
  {', '.join(map(NUMBER_SQL.format, NUMBERS[5:]))}, scraped_at, scrapes
FROM r JOIN n USING (listing_id) WHERE place = 1
"""


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """month, room_type, n, p10, p50 and p90 of the prices that read as finite
    numbers, merged from stored states per scrape day and room type."""
    prices = read_table(spark, folder, "listings").select(F.to_date("scraped_at").alias("day"), "room_type", finite_number("price").alias("price"))
    days = prices.filter("price is not null").groupBy("day", "room_type")
    target = fresh_folder(spark, "listing_price_quantile_states")
    days.agg(F.count("price").alias("n"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("state")).write.parquet(target)

    month = F.trunc("day", "month").alias("month")
    merged = spark.read.parquet(target).groupBy(month, "room_type").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("state").alias("state"))
    quantile = lambda p: F.kll_sketch_get_quantile_double("state", F.lit(p / 100)).alias(f"p{p}")
    return merged.select("month", "room_type", "n", *map(quantile, (10, 50, 90)))


def daily_regression_states(listings: DataFrame) -> DataFrame:
    """Per scrape day, over rows whose price and features all read as finite
    numbers: ``n``, the ``means`` of features and price, and their ``covariances``
    (population, row by row)."""
    names = [*ESTIMATE_FEATURES, "price"]
    rows = listings.select(F.to_date("scraped_at").alias("day"), *(finite_number(c).alias(c) for c in names)).dropna()
    covariances = F.array(*(F.covar_pop(*sorted((a, b))) for a in names for b in names))
    return rows.groupBy("day").agg(F.count("price").alias("n"), F.array(*map(F.avg, names)).alias("means"), covariances.alias("covariances"))


class RegressionState:
    """Count, means and summed products of deviations; states add up."""

    def __init__(self, n: int = 0, means: np.ndarray | float = 0.0, products: np.ndarray | float = 0.0):
        self.n, self.means, self.products = n, means, products

    def __add__(self, other: RegressionState) -> RegressionState:
        n = self.n + other.n
        if not n:
            return self
        apart = np.asarray(other.means - self.means)
        means = self.means + apart * (other.n / n)
        return RegressionState(n, means, self.products + other.products + np.multiply.outer(apart, apart) * (self.n * other.n / n))

    def weights(self) -> np.ndarray | None:
        """Least-squares weights of all but the last column for the last one;
        None if they are not unique."""
        spread = np.sqrt(np.diag(self.products)[:-1])
        if not (spread > 1e-12 * np.sqrt(self.n) * np.abs(self.means[:-1])).all():
            return None
        scaled = self.products[:-1, :-1] / np.outer(spread, spread)
        if np.linalg.matrix_rank(scaled, tol=1e-10) < len(spread):
            return None
        return np.linalg.solve(scaled, self.products[:-1, -1] / spread) / spread

    def error(self, weights: np.ndarray, fitted: RegressionState) -> float:
        """Root mean squared error on this state's rows of a fit on others."""
        line = np.append(-weights, 1.0)
        offset = line @ (self.means - fitted.means)
        return float(np.sqrt(max(0.0, line @ self.products @ line / self.n + offset**2)))


def price_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """month, trained, tested, rmse and baseline_rmse: how well a regression on
    all earlier months estimates the prices of each month, beside their mean price.

    Rows are read once, for the states per day; every month is fitted and tested
    from those, of which there are no more than days."""
    target = fresh_folder(spark, "listing_regression_states")
    daily_regression_states(read_table(spark, folder, "listings")).write.parquet(target)
    months: dict = {}
    for day in spark.read.parquet(target).orderBy("day").toLocalIterator():
        size = len(day["means"])
        state = RegressionState(day["n"], np.array(day["means"]), np.reshape(day["covariances"], (size, size)) * day["n"])
        month = day["day"].replace(day=1)
        months[month] = months.get(month, RegressionState()) + state
    rows, earlier = [], RegressionState()
    for month, own in months.items():
        weights = earlier.weights() if earlier.n else None
        rmse = None if weights is None else own.error(weights, earlier)
        baseline = own.error(np.zeros(len(own.means) - 1), earlier) if earlier.n else None
        rows.append((month, earlier.n, own.n, rmse, baseline))
        earlier = earlier + own
    return spark.createDataFrame(rows, "month date, trained long, tested long, rmse double, baseline_rmse double")


FACTORS = ("district", "room_type", "month")


def price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """factor, value, rows, effect: what each district, room type and month of
    scraping adds to the mean price while the other two are held equal.

    Least squares over all rows whose price reads as a finite number; a factor's
    effects add up to zero over the rows. Fails where the rows don't tell the
    effects apart, for example if each district was scraped in a month of its own.
    The driver solves for one number per value from the counts of pairs of values."""
    month = F.date_format("scraped_at", "yyyy-MM").alias("month")
    prices = read_table(spark, folder, "listings").select("district", "room_type", month, finite_number("price").alias("price"))
    cells = materialize(prices.filter("price is not null").groupBy(*FACTORS).agg(F.count("price").alias("n"), F.sum("price").alias("total")))
    values = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS))
    one = cells.select(F.explode(values).alias("a"), values.alias("all"), "n", "total")
    levels = one.groupBy("a").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("a").collect()
    pairs = one.select("a", F.explode("all").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n"))

    place = {tuple(level["a"]): i for i, level in enumerate(levels)}
    together = np.zeros((len(levels), len(levels)))
    for pair in pairs.toLocalIterator():
        together[place[tuple(pair["a"])], place[tuple(pair["b"])]] = pair["n"]
    n = np.array([level["n"] for level in levels], float)
    total = np.array([level["total"] for level in levels], float)
    root = np.sqrt(n)
    of_factor = np.array([[level["a"]["factor"] == f for level in levels] for f in FACTORS], float).reshape(len(FACTORS), -1)
    rows = of_factor[0] @ n
    # scaled by the root of the rows, with one more equation per factor: its effects add up to zero
    left = np.vstack([together / np.outer(root, root), of_factor * root / np.sqrt(max(rows, 1))])
    right = np.append((total - n * (of_factor[0] @ total / max(rows, 1))) / root, np.zeros(len(FACTORS)))
    if levels and np.linalg.matrix_rank(left, tol=1e-10) < len(levels):
        raise ValueError("the effects of district, room type and month can't be told apart in these rows")
    effects = np.linalg.lstsq(left, right, rcond=None)[0] / root if levels else []
    result = [(*level["a"], level["n"], float(effect)) for level, effect in zip(levels, effects, strict=True)]
    return spark.createDataFrame(result, "factor string, value string, rows long, effect double")
