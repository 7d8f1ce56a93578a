"""Shared members of sets against Python sets, on rows made up for the tests."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from starwright.operators.overlap import pairing_work, shared_members


def test_shared_members(spark):
    rng = random.Random(4)
    rows = [(s, 1) for s in range(90)]  # one member is in every set
    rows += [(rng.randrange(90), rng.randrange(2, 60)) for _ in range(900)] + [(3, None), (None, 5)]
    given = spark.createDataFrame(rows + rows[:50], "film int, customer int").repartition(4)
    members = {}
    for s, m in rows:
        members.setdefault(s, set()).add(m)
    want = {
        (a, b): len((members[a] & members[b]) - {None})
        for a, b in combinations(sorted(s for s in members if s is not None), 2)
    }
    for piece in (7, 64, 1000):
        got = {(r["first"], r.second): r.shared for r in shared_members(given, "film", "customer", piece).collect()}
        assert got == {pair: n for pair, n in want.items() if n}


def test_a_busy_member_is_split(spark):
    rows = spark.range(1000).select(F.col("id").alias("film"), F.lit(1).alias("customer"))
    work = pairing_work(rows, "film", "customer", piece=50)
    sizes = work.select(F.size("firsts").alias("n"), F.spark_partition_id().alias("task")).collect()
    assert max(r.n for r in sizes) == 50 and len(sizes) == 20
    assert len({r.task for r in sizes}) > 1
