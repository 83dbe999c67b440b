import math

from pyspark.sql import functions as F

from tessera.functions.parsing import parse_number, parse_outcome
from tessera.sources.states import BatchStateStore, read_moment_states, write_moment_states


def test_numeric_filter_keeps_numbers_only(spark):
    texts = ["price", "", "$5", " 12 ", "1e3", None, "N/A", "1,285", "-", "85.50", "\t7d\t", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [None, None, None, 12.0, 1000.0, None, None, None, None, 85.5, 7.0, 0.0]


def test_line_breaks_around_a_number_are_no_blanks(spark):
    texts = ["12\n", "\n12", "12\r", "\r12", "nan\n", "\nnan", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r["v"] for r in df.select(parse_number("t").alias("v")).collect()] == [None] * 6 + [12.0]


def test_special_values_parse_and_classify(spark):
    texts = ["nan", "NaN", "-Infinity", "inf", "+INF", "nanx", None, "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_number("t").alias("v"), parse_outcome("t").alias("o")).collect()
    assert math.isnan(rows[0]["v"]) and math.isnan(rows[1]["v"])
    assert rows[2]["v"] == float("-inf") and rows[3]["v"] == float("inf") and rows[4]["v"] == float("inf")
    assert [r["o"] for r in rows] == ["non_finite"] * 5 + ["junk", "null", "blank"]


# Made-up rows for the test: quotes, commas, newlines, blanks, NULL and empty text.
ODD_ROWS = [
    ("a1", 'says "hi", then\nleaves', "0", " 85 "),
    ("a2", None, "1", ""),
    ("a3", "", None, "$5"),
    ("a4", "  edge blanks  ", "0", "1e3"),
    ("a4", "  edge blanks  ", "0", "1e3"),
    ("a5", "ünï, côdé\r\nline", "1", None),
]


def test_moment_states_round_trip_bit_exact(spark, scratch):
    rows = [("m0", 0, 0.0, 0.0), ("m1", 3, float("nan"), float("nan")), ("m2", 1, 1e300, 0.0), ("m3", 7, -0.0, 5e-324)]
    df = spark.createDataFrame(rows, "mapper string, n long, mean double, var_pop double")
    for fmt in ("parquet", "csv"):
        path = f"{scratch}/{fmt}"
        write_moment_states(df, path, fmt=fmt)
        back = read_moment_states(spark, path, keys=["mapper"], fmt=fmt, key_schema="mapper string")
        assert dict(back.dtypes)["n"] == "bigint"
        got = {r["mapper"]: (r["n"], r["mean"], r["var_pop"]) for r in back.collect()}
        for m, n, mean, var in rows:
            gn, gmean, gvar = got[m]
            assert gn == n
            assert (math.isnan(gmean) and math.isnan(mean)) or (gmean == mean and math.copysign(1, gmean) == math.copysign(1, mean))
            assert (math.isnan(gvar) and math.isnan(var)) or gvar == var


def test_batch_store_counts_each_batch_once(spark, scratch):
    store = BatchStateStore(spark, f"{scratch}/store")
    state = spark.createDataFrame([(2, 1.0, 0.25)], "n long, mean double, var_pop double")
    assert store.add("b1", state) is True
    assert store.add("b1", state) is False
    assert store.add("b2", state) is True
    assert sorted(store.batches()) == ["b1", "b2"]
    assert store.states().agg(F.sum("n")).first()[0] == 4
