"""split_join equals the plain join for every supported join type, with a
hot key split over several tasks, NULL keys, keys missing on either side and
repeated keys on the per-key side."""

from __future__ import annotations

import pytest

from creditlens.operators.skew import hot_keys, key_counts, split_join
from helpers import compare_rows


@pytest.fixture(scope="module")
def sides(spark):
    large = [(f"i{i}", "hot", i) for i in range(40)]
    large += [(f"j{i}", f"k{i % 5}", i) for i in range(12)]
    large += [("n1", None, 1), ("n2", None, 2), ("u1", "unknown", 3)]
    small = [("hot", "H"), ("k0", "A"), ("k1", "B"), ("k1", "B2"), ("k4", "C"), (None, "N"), ("lonely", "L")]
    return (spark.createDataFrame(large, "id string, debtor_id string, v int"),
            spark.createDataFrame(small, "debtor_id string, label string"))


def test_only_keys_over_the_split_size_are_hot(sides):
    large, _ = sides
    hot = {r.debtor_id: r._splits for r in hot_keys(key_counts(large, "debtor_id"), "debtor_id", 3).collect()}
    assert hot == {"hot": 14}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(sides, how):
    large, small = sides
    want = large.join(small, "debtor_id", how)
    got = split_join(large, small, "debtor_id", how, "id", rows_per_split=3)
    cols = want.columns
    assert sorted(got.columns) == sorted(cols)
    problems = compare_rows(cols, [tuple(r) for r in got.select(*cols).collect()],
                            [tuple(r) for r in want.collect()])
    assert not problems, "\n".join(problems)


def test_hot_key_rows_land_in_several_splits(sides):
    large, small = sides
    from pyspark.sql import functions as F

    splits = (large.where(F.col("debtor_id") == "hot")
              .select(F.pmod(F.xxhash64("id"), F.lit(14)).alias("s")).distinct().count())
    assert splits > 5


def test_banded_rank_and_running_sum_equal_one_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from creditlens.operators.profile import ranked_running_sum

    rng = random.Random(11)
    values = [None, 0, 1, -1, 2, 3, 1000, -1000, 999, 1001, 10**12, -(10**12)]
    rows = [(f"g{rng.randint(0, 2)}", f"c{rng.randint(0, 40)}" if rng.random() > 0.05 else None,
             rng.choice(values) if rng.random() < 0.3 else rng.randint(-5000, 5_000_000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, c string, v long").dropDuplicates(["g", "c"])
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc_nulls_last("c"))
    want = df.select("g", "c", "v", F.row_number().over(w).alias("rank"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    got = ranked_running_sum(df, ["g"], "v", "c")
    cols = ["g", "c", "v", "rank", "_cum"]
    problems = compare_rows(cols, [tuple(r) for r in got.select(*cols).collect()],
                            [tuple(r) for r in want.collect()])
    assert not problems, "\n".join(problems)
