"""Building blocks on small rows built here, odd rows included."""

from pyspark.sql import functions as F

from sparkwright.functions.arrays import negate_in_range_array, non_constant
from sparkwright.functions.paths import period_key, split_period_key
from sparkwright.functions.text import strip_emoji
from sparkwright.functions.time import datetime_number, epoch_minute_label, parse_iso_timestamp
from sparkwright.operators import arrays as ops
from sparkwright.operators.quantiles import exact_quantiles
from sparkwright.operators.relational import rank_top_n, rows_at_max
from sparkwright.operators.sets import multiset_equal
from sparkwright.plans.apps import take_delivery
from sparkwright.plans.trips import station_balance

VECTOR = [7, 3, 20, 4, -2, 8, 5, 20, 0]


def vector_cells(spark, values, matrix_id=0):
    return spark.createDataFrame([(matrix_id, p, v) for p, v in enumerate(values)],
                                 "matrix_id BIGINT, pos BIGINT, v BIGINT")


def test_negate_in_range_on_array(spark):
    df = spark.createDataFrame([(VECTOR,)], "a ARRAY<BIGINT>")
    got = df.select(negate_in_range_array("a")).first()[0]
    assert got == [-7, 3, 20, -4, -2, 8, -5, 20, 0]


def test_zero_first_max_only_first(spark):
    got = ops.zero_first_max(vector_cells(spark, [3, 9, 1, 9])).orderBy("pos").collect()
    assert [r.v_out for r in got] == [3, 0, 1, 9]
    got = ops.zero_first_max(vector_cells(spark, VECTOR)).orderBy("pos").collect()
    assert [r.v_out for r in got] == [7, 3, 0, 4, -2, 8, 5, 20, 0]


def test_diagonal_product_non_square_and_empty(spark):
    rows = [(0, i, j, v) for i, row in enumerate([[5, 9], [8, 0], [7, 7]])
            for j, v in enumerate(row)]
    rows += [(1, 0, 0, 0), (1, 0, 1, 5)]
    df = spark.createDataFrame(rows, "matrix_id BIGINT, i BIGINT, j BIGINT, v BIGINT")
    got = {r.matrix_id: r.product for r in ops.diagonal_product(df).collect()}
    assert got == {0: 5.0, 1: 1.0}
    rows = [(2, 0, 0, 2), (2, 1, 1, 3), (2, 2, 2, 0), (2, 1, 0, 7)]
    df = spark.createDataFrame(rows, "matrix_id BIGINT, i BIGINT, j BIGINT, v BIGINT")
    assert ops.diagonal_product(df).first().product == 6.0


def test_multiset_equal_next(spark):
    cells = vector_cells(spark, [7, 9, 7, 3], 0).unionByName(vector_cells(spark, [3, 7, 7, 9], 1)) \
        .unionByName(vector_cells(spark, [3, 7, 9, 9], 2))
    got = {r.matrix_id: r.same for r in ops.multiset_equal_next(cells).collect()}
    assert got == {0: True, 1: False}


def test_multiset_equal_tables(spark):
    a = spark.createDataFrame([(6,), (8,), (6,), (5,)], "v INT")
    b = spark.createDataFrame([(8,), (6,), (5,), (6,)], "v INT")
    c = spark.createDataFrame([(8,), (6,), (5,)], "v INT")
    assert multiset_equal(a, b).first().same is True
    assert multiset_equal(a, c).first().same is False


def test_max_after_zero(spark):
    got = ops.max_after_zero(vector_cells(spark, [0, 4, 9, 0, 0, 11, 30, 0])).first()
    assert got.max_after_zero == 11
    none = ops.max_after_zero(vector_cells(spark, [1, 2, 0], 3)).first()
    assert none.max_after_zero is None


def test_value_counts_total_not_runs(spark):
    got = {r.v: r["count"] for r in ops.value_counts(vector_cells(spark, [9, 9, 1, 9, 1, 6]))
           .collect()}
    assert got == {9: 3, 1: 2, 6: 1}


def test_matrix_rows(spark):
    rows = [(0, i, j, v) for i, row in enumerate([[1, 1, 1], [1, 2, 1], [1, 1, 1], [1, 2, 1]])
            for j, v in enumerate(row)]
    df = spark.createDataFrame(rows, "matrix_id BIGINT, i BIGINT, j BIGINT, v BIGINT")
    varying = ops.non_constant_matrix_rows(df).orderBy("i").collect()
    assert [(r.i, r.row) for r in varying] == [(1, [1, 2, 1]), (3, [1, 2, 1])]
    distinct = ops.distinct_matrix_rows(df).orderBy("first_i").collect()
    assert [(r.first_i, r.row) for r in distinct] == [(0, [1, 1, 1]), (1, [1, 2, 1])]


def test_non_constant_arrays(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, 2.0]), (3, None), (4, []),
                                (5, [None, 3.0, 3.0]), (6, [None, 3.0, 4.0])],
                               "id INT, a ARRAY<DOUBLE>")
    assert [r.id for r in df.where(non_constant("a")).orderBy("id").collect()] == [2, 6]


def test_rank_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 4), (4, 3), (5, 2)], "id INT, n INT")
    got = rank_top_n(df, "n", 3).orderBy("id").collect()
    assert [(r.id, r["rank"]) for r in got] == [(1, 1), (2, 1), (3, 3)]


def test_rows_at_max_ignores_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 1)], "id INT, n INT")
    assert sorted(r.id for r in rows_at_max(df, "n").collect()) == [1, 2]


def test_exact_quantiles_match_brute_force(spark):
    values = [5.0] * 40 + [1.0, 2.0, 9.0, -3.5] + [float(i) for i in range(30)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "value DOUBLE")
    qs = [0.0, 0.04, 0.25, 0.5, 0.9, 1.0]
    got = list(exact_quantiles(df, "value", qs, ranges=3).first())
    expected = df.agg(F.percentile("value", qs)).first()[0]
    assert [round(x, 9) for x in got] == [round(x, 9) for x in expected]


def test_strip_emoji_keeps_other_text(spark):
    # Made-up review texts for the test.
    df = spark.createDataFrame([(" great \U0001F600 app ",), ("\U0001F600\U0001F680",),
                                ("中文 ok",), ("new \U0001F970 emoji",), (None,)], "t STRING")
    got = [r[0] for r in df.select(strip_emoji("t")).collect()]
    assert got == [" great  app ", "", " ok", "new \U0001F970 emoji", None]


def test_time_labels_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1704067261.9,), (None,), (-0.5,)], "d DOUBLE")
        assert [r[0] for r in df.select(epoch_minute_label("d")).collect()] == \
            ["2024-01-01 00:01", None, "1969-12-31 23:59"]
        ts = spark.createDataFrame([("2018-03-11T02:30:00",), ("2018-02-30 00:00:00",), ("",),
                                    ("not recorded",), ("2019-07-01 10:00:00",)], "s STRING")
        got = [str(r[0]) if r[0] else None for r in ts.select(parse_iso_timestamp("s")).collect()]
        assert got == ["2018-03-11 02:30:00", None, None, None, "2019-07-01 10:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_datetime_number(spark):
    df = spark.createDataFrame([("1999-03-04 05:06:07",)], "s STRING")
    got = df.select(datetime_number(F.col("s").cast("timestamp_ntz"))).first()[0]
    assert int(got) == 19990304050607


def test_period_keys_round_trip(spark):
    df = spark.createDataFrame([(2018, 7, "main.csv")], "y INT, m INT, n STRING")
    key = df.select(period_key("y", "m", F.col("n")).alias("k")).first().k
    assert key == "7-2018/main.csv"
    keys = spark.createDataFrame([("s3://b/7-2018/main.csv",), ("12-2016/return.csv",),
                                  ("13-2016/x.csv",), ("junk",), (None,)], "k STRING")
    y, m, n = split_period_key("k")
    got = [tuple(r) for r in keys.select(y, m, n).collect()]
    assert got == [(2018, 7, "main.csv"), (2016, 12, "return.csv"), (None, None, None),
                   (None, None, None), (None, None, None)]


def test_with_ordinal_matches_row_number(spark):
    from pyspark.sql import Window

    from sparkwright.operators.ordinal import with_ordinal

    df = spark.createDataFrame([(k,) for k in [5, 3, 9, 1, 7, 2, 8, 4, 6, 10, 11, 0]], "k BIGINT")
    got = sorted((r.k, r.position) for r in with_ordinal(df, "k", ranges=4).collect())
    assert got == [(k, k + 1) for k in range(12)]
    expected = df.withColumn("p", F.row_number().over(Window.orderBy("k")))
    assert sorted(tuple(r) for r in expected.collect()) == got


def test_cells_round_trip_and_operators_on_arrays(spark):
    df = spark.createDataFrame([(1, VECTOR), (2, [6, 2, 0, 3, 0, 0, 5, 7, 0]), (3, None)],
                               "matrix_id BIGINT, a ARRAY<BIGINT>")
    cells = ops.explode_cells(df, "matrix_id", "a")
    back = {r.matrix_id: r.vector for r in ops.assemble_vectors(cells).collect()}
    assert back == {1: VECTOR, 2: [6, 2, 0, 3, 0, 0, 5, 7, 0]}
    after = {r.matrix_id: r.max_after_zero for r in ops.max_after_zero(cells).collect()}
    assert after == {1: None, 2: 5}


def test_rank_top_n_counts_null_as_the_smallest(spark):
    df = spark.createDataFrame([(1, 4), (2, None), (3, None), (4, 9)], "id INT, n INT")
    assert {(r.id, r.rank) for r in rank_top_n(df, "n", 3).collect()} == {(4, 1), (1, 2), (2, 3), (3, 3)}
    assert rank_top_n(df.limit(0), "n", 3).count() == 0


def test_a_delivery_is_taken_once(spark, tmp_path):
    rows = "_id STRING, rating INT"
    first = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("c", 3)], rows)
    second = spark.createDataFrame([("a", 2), ("b", None), ("c", 3), ("d", 4)], rows)
    assert take_delivery(spark, first, str(tmp_path)).count() == 4
    changes = take_delivery(spark, second, str(tmp_path)).collect()
    assert {tuple(r) for r in changes} == {("a", 1, "DELETE", True), ("a", 2, "INSERT", True),
                                           ("c", 3, "DELETE", False), ("d", 4, "INSERT", False)}
    assert take_delivery(spark, second, str(tmp_path)).count() == 0


def test_station_balance_counts_null_stations_and_round_trips(spark):
    trips = spark.createDataFrame([(2018, 5, "A", "B"), (2018, 5, "A", "A"), (2018, 5, None, "A")],
                                  "year INT, month INT, departure_name STRING, return_name STRING")
    got = {tuple(r)[2:] for r in station_balance(trips).collect()}
    assert got == {("A", 2, 2, 0), ("B", 0, 1, 1), (None, 1, 0, -1)}


def test_tied_rows_stay_in_their_partitions(spark):
    tied = spark.range(0, 1000, 1, 4).withColumn("n", F.lit(5))
    for kept in (rank_top_n(tied, "n", 1), rows_at_max(tied, "n")):
        assert kept.count() == 1000
        assert kept.select(F.spark_partition_id()).distinct().count() == 4
