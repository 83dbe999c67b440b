import datetime as dt

import numpy as np
import pytest
from conftest import duck

from tessera.plans import listing_history
from tessera.plans.listing_history import NUMBER_SQL


def _arrive(spark, table, batches, schema, scratch, start):
    """Store the batches one after the other and drain the stream after each."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")
        start(spark.readStream.schema(schema).parquet(f"{scratch}/{table}")).awaitTermination()


def test_price_effects_match_a_fit_on_indicator_columns(spark, sf001):
    rows = duck(sf001).execute(f"SELECT * FROM (SELECT district, room_type, strftime(scraped_at, '%Y-%m'), {NUMBER_SQL.format('price')} FROM listings) WHERE price IS NOT NULL").fetchall()
    y = np.array([r[3] for r in rows])
    values = sorted({(f, r[i]) for r in rows for i, f in enumerate(listing_history.FACTORS)})
    x = np.array([[r[listing_history.FACTORS.index(f)] == v for f, v in values] for r in rows], float)
    weights = np.linalg.lstsq(x, y - y.mean(), rcond=None)[0]
    want = {}
    for f in listing_history.FACTORS:
        own = [i for i, (g, _) in enumerate(values) if g == f]
        middle = (x[:, own] @ weights[own]).mean()
        want |= {values[i]: (x[:, i].sum(), weights[i] - middle) for i in own}
    got = {(r["factor"], r["value"]): (r["rows"], r["effect"]) for r in listing_history.price_effects(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, found in got.items():
        assert found == pytest.approx(want[key], rel=1e-6, abs=1e-6)


def test_price_effects_that_cannot_be_told_apart_fail(spark, scratch):
    rows = [("north", "room", dt.datetime(2026, 1, 1), "5"), ("south", "room", dt.datetime(2026, 2, 1), "7")]
    schema = "district string, room_type string, scraped_at timestamp, price string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/listings.parquet")
    with pytest.raises(ValueError, match="told apart"):
        listing_history.price_effects(spark, scratch)
    spark.createDataFrame(rows[:0], schema).write.parquet(f"{scratch}/none/listings.parquet")
    assert listing_history.price_effects(spark, f"{scratch}/none").count() == 0
