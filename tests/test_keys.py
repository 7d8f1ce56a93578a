"""Dense surrogate keys against a plain global row_number, any partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.keys import assign_keys, in_ranges, number_ranges, sum_groups


def _oracle(df, cols, start):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return df.withColumn("k", F.row_number().over(w) + start)


def test_keys_match_row_number_with_nulls_and_skew(spark):
    # one hot first-column value holds a third of the rows; NULLs in the last column
    rows = [(1, i, None if i % 7 == 0 else i % 5) for i in range(3000)]
    rows += [(i, i, i % 3) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "a long, b long, c long").repartition(13)
    cols = ["a", "b", "c"]
    got = assign_keys(df, "k", cols, start_after=1000)
    exp = _oracle(df, cols, 1000)
    assert sorted(got.collect()) == sorted(exp.select("k", *df.columns).collect())


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"))
    a = assign_keys(df.repartition(3), "k", ["x"], ranges=4).collect()
    b = assign_keys(df.repartition(17), "k", ["x"], ranges=11).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.k for r in a) == list(range(1, 5001))


def test_empty_input_gets_no_keys(spark):
    df = spark.createDataFrame([], "x long")
    assert assign_keys(df, "k", ["x"], start_after=5).count() == 0


def test_groups_are_summed_and_numbered_in_one_shuffle(spark):
    # repeated groups, NULLs in a group column, and one first value that holds a third of the rows
    rows = [(1 if i % 3 == 0 else i % 400, None if i % 7 == 0 else i % 5, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "a long, b long, x long").repartition(7)
    got = number_ranges(sum_groups(in_ranges(df, ["a", "b"], 5), ["a", "b"], total=F.sum("x")), "k", 10)
    summed = df.groupBy("a", "b").agg(F.sum("x").alias("total"))
    assert sorted(map(str, got.collect())) == sorted(map(str, _oracle(summed, ["a", "b"], 10).select("k", *summed.columns).collect()))
    plan = sum_groups(in_ranges(df, ["a", "b"]), ["a", "b"], total=F.sum("x"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
