import shutil

import pytest
from pyspark.sql import functions as F
from tessera.plans import listings
from tessera.streaming import moments as S


def _copy_table_in_parts(spark, src, name, dest, parts):
    """Write a table as ``parts`` files of consecutive rows, in stored row
    order (the order rows arrived in), and return their paths."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    staging = f"{dest}_staging"
    ordered = df.withColumn("__rn", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "__rn").sortWithinPartitions("__rn").drop("__rn").write.parquet(staging)
    import glob

    return sorted(glob.glob(f"{staging}/part-*.parquet")), df.schema


def _close(a, b, keys):
    a = {tuple(r[k] for k in keys): r for r in a.collect()}
    b = {tuple(r[k] for k in keys): r for r in b.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["n"] == b[k]["n"]
        assert a[k]["mean"] == pytest.approx(b[k]["mean"], rel=1e-9, nan_ok=True)
        assert a[k]["var_pop"] == pytest.approx(b[k]["var_pop"], rel=1e-6, abs=1e-9, nan_ok=True)


def test_district_stream_survives_restart(spark, odd, scratch):
    files, schema = _copy_table_in_parts(spark, odd, "listings", f"{scratch}/in", 3)
    inbox = f"{scratch}/inbox"
    import os

    os.makedirs(inbox)
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/states"
    # first run sees two files, one per micro-batch
    for f in files[:2]:
        shutil.copy(f, inbox)
    q = S.start_group_moments(S.listing_stream(spark, inbox, schema, max_files_per_trigger=1), ["district"], ckpt, table)
    q.awaitTermination()
    # a restart with the same checkpoint picks up only the new file
    shutil.copy(files[2], inbox)
    q = S.start_group_moments(S.listing_stream(spark, inbox, schema, max_files_per_trigger=1), ["district"], ckpt, table)
    q.awaitTermination()
    _close(S.current_states(spark, table, ["district"]), listings.price_moments_by_district(spark, odd), ["district"])


def test_daily_stream_matches_batch(spark, sf001, scratch):
    # rows of this table arrive at most 20 days behind the newest scrape time
    files, schema = _copy_table_in_parts(spark, sf001, "listings", f"{scratch}/in", 4)
    import os

    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    # the file source takes files oldest first: stamp them in arrival order
    for i, f in enumerate(files):
        shutil.copy(f, inbox)
        os.utime(os.path.join(inbox, os.path.basename(f)), (1_700_000_000 + i, 1_700_000_000 + i))
    q = S.start_daily_moments(S.listing_stream(spark, inbox, schema, max_files_per_trigger=1), f"{scratch}/ckpt", f"{scratch}/states")
    q.awaitTermination()
    _close(S.current_states(spark, f"{scratch}/states", ["day"]), listings.daily_partials(spark, sf001), ["day"])


def test_rows_later_than_the_watermark_are_dropped(spark, scratch):
    import datetime as dt
    import os

    schema = "scraped_at timestamp_ntz, price string"
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    first = spark.createDataFrame([(dt.datetime(2026, 3, 1, 12), "10")], schema)
    first.write.parquet(f"{inbox}/a")
    # second file: one row 10 days late (kept), one 40 days late (dropped)
    late = spark.createDataFrame([(dt.datetime(2026, 2, 19, 8), "20"), (dt.datetime(2026, 1, 20, 8), "30")], schema)
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/states"
    st = spark.read.schema(schema).parquet(f"{inbox}/a").schema
    src = f"{scratch}/src"
    os.makedirs(src)
    import glob

    for i, f in enumerate(sorted(glob.glob(f"{inbox}/a/part-*.parquet"))):
        shutil.copy(f, f"{src}/a{i}.parquet")
    S.start_daily_moments(S.listing_stream(spark, src, st), ckpt, table).awaitTermination()
    late.write.parquet(f"{inbox}/b")
    for i, f in enumerate(sorted(glob.glob(f"{inbox}/b/part-*.parquet"))):
        shutil.copy(f, f"{src}/b{i}.parquet")
    S.start_daily_moments(S.listing_stream(spark, src, st), ckpt, table).awaitTermination()
    days = {r["day"]: r["n"] for r in S.current_states(spark, table, ["day"]).collect()}
    assert days == {dt.date(2026, 3, 1): 1, dt.date(2026, 2, 19): 1}


def test_daily_states_are_replaced(spark, sf001, scratch):
    table = f"{scratch}/listings.parquet"
    rows = spark.read.parquet(f"{sf001}/listings.parquet")
    rows.write.parquet(table)
    first = listings.daily_partials(spark, scratch).count()
    rows.filter("scraped_at < '2026-03-01'").write.mode("overwrite").parquet(table)
    spark.catalog.refreshByPath(table)
    assert listings.daily_partials(spark, scratch).count() < first
    assert listings.latest_daily_partials(spark, scratch).count() == listings.daily_partials(spark, scratch).count()
