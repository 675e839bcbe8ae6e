"""Order statistics over ranges equal plain windows, including ties and NULLs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from channelscope.operators.ordering import count_lower_within


def test_count_lower_matches_window_rank(spark):
    rows = [("hot", float(v % 37)) for v in range(400)]          # one big group with many ties
    rows += [("hot", None), ("small", 1.0), ("small", 1.0), ("small", 0.5), ("one", 3.0)]
    rows += [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = count_lower_within(df, ["g"], "v")
    w = Window.partitionBy("g").orderBy("v")
    want = (df.where("v IS NOT NULL").withColumn("ref", (F.rank().over(w) - 1).cast("long"))
            .withColumn("ref_n", F.count(F.lit(1)).over(Window.partitionBy("g"))))
    joined = got.join(want.select("id", "ref", "ref_n"), "id", "left")
    assert joined.count() == len(rows)
    assert joined.where("NOT (n_lower <=> ref) OR NOT (n_group <=> ref_n)").count() == 0


def test_sum_before_matches_window_sum(spark):
    from channelscope.operators.ordering import sum_before_within
    rows = [("hot", i // 3, i, (i * 7) % 11) for i in range(300)]     # coarse key with ties
    rows += [("small", 0, 1, 5), ("small", 0, 2, 6), ("one", 9, 1, 4)]
    df = spark.createDataFrame(rows, "g string, coarse long, fine long, w long")
    got = sum_before_within(df, ["g"], ["coarse", "fine"], "w")
    w = Window.partitionBy("g").orderBy("coarse", "fine").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("ref", F.coalesce(F.sum("w").over(w), F.lit(0)))
    joined = got.join(want, ["g", "coarse", "fine", "w"])
    assert joined.count() == len(rows)
    assert joined.where("sum_before != ref").count() == 0


def test_previous_matches_window_lag(spark):
    from channelscope.operators.ordering import previous_within
    rows = [("hot", (i * 37) % 400) for i in range(400)] + [("solo", 3), ("pair", 1), ("pair", 9), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = previous_within(df, ["g"], "k")
    w = Window.partitionBy("g").orderBy("k")
    want = df.where("k IS NOT NULL").withColumn("ref", F.lag("k").over(w))
    assert sorted(map(tuple, got.select("g", "k", "previous").collect()), key=repr) == \
        sorted(map(tuple, want.select("g", "k", "ref").collect()), key=repr)
