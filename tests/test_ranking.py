"""Distributed rank against a plain window rank, with a hot group, ties and NULL groups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.ranking import rank_desc_within


def test_rank_matches_window_rank(spark):
    # group 0 holds a third of the rows; many tied values; a NULL group (made up for the test)
    rows = [(0, i % 37) for i in range(3000)] + [(g, (g * i) % 11) for g in range(1, 40) for i in range(150)]
    rows += [(None, i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, v int").withColumn("id", F.monotonically_increasing_id())
    df = spark.createDataFrame(df.collect(), df.schema)
    got = rank_desc_within(df.repartition(7), ["g"], "v", "r", ranges=9)
    exp = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    assert sorted(got.select("id", "r").collect()) == sorted(exp.select("id", "r").collect())
