"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siftwork.functions.expressions import at_least, mean_half_up, percent, tier
from siftwork.operators.hierarchy import cut_off_rows, hierarchy_levels, report_counts
from siftwork.operators.ranking import ranks_by_value, top_n
from siftwork.operators.sequences import (date_runs, running_sum, sequence_gaps,
                                          sequence_islands, session_totals)


def test_percent_rounds_half_up_exactly(spark):
    rows = [(201, 20000), (1, 3), (2, 3), (-1, 8), (1, 8), (5, 0), (None, 3), (1, 200000),
            (10**15 + 1, 2 * 10**15)]
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("1.01"), Decimal("33.33"), Decimal("66.67"), Decimal("-12.50"),
                   Decimal("12.50"), None, None, Decimal("0.00"), Decimal("50.00")]
    zero = df.select(percent(F.col("n"), F.col("d"), default=0)).collect()[5][0]
    assert zero == Decimal("0.00")


def test_mean_half_up_uses_the_exact_sum(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("100.00"), 3), (None, 0)],
                               "s decimal(28,2), n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.01"), Decimal("33.33"), None]


def test_solved_thresholds_are_exact(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("499.99", "500.00", "500.01", "99.99",
                                                        "100.00")], "x decimal(18,2)")
    scaled = {r[0] for r in df.where(at_least("x", "550.00", factor="1.10")).collect()}
    assert scaled == {Decimal("500.00"), Decimal("500.01")}
    offset = {r[0] for r in df.where(at_least("x", "85.00", offset="-15.00")).collect()}
    assert Decimal("99.99") not in offset and Decimal("100.00") in offset


def test_tier_sends_null_to_default(spark):
    df = spark.createDataFrame([(Decimal("500"),), (Decimal("149.99"),), (None,)],
                               "a decimal(18,2)")
    got = [r[0] for r in df.select(tier("a", [("500", "High"), ("150", "Mid")], "Low")).collect()]
    assert got == ["High", "Low", "Low"]


def _running_brute(rows, frame):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            if frame == "rows":
                upto = rs[: i + 1]
            else:
                upto = [x for x in rs if x[1] <= r[1]]
            vals = [x[3] for x in upto if x[3] is not None]
            out[r[2]] = sum(vals) if vals else None
    return out


@pytest.mark.parametrize("frame", ["rows", "range"])
def test_bucketed_running_sum_matches_brute_force(spark, frame):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        g = rnd.choice([1, 2, None])
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 20)
        rows.append((g, rnd.randint(0, 40), i, v))
    df = spark.createDataFrame(rows, "g bigint, k bigint, id bigint, v bigint")
    order = ["k", "id"] if frame == "rows" else ["k"]
    got = running_sum(df, "v", order, "total", by=["g"], frame=frame,
                      bucket=F.floor(F.col("k") / 7), result_type="bigint")
    result = {r["id"]: r["total"] for r in got.collect()}
    assert result == _running_brute(rows, frame)
    assert got.count() == len(rows)


def _gaps_brute(nums):
    s = sorted(n for n in nums if n is not None)
    return sorted((a, b) for a, b in zip(s, s[1:]) if b != a + 1)


def _islands_brute(nums):
    s = sorted({n for n in nums if n is not None})
    runs, start = [], None
    for i, n in enumerate(s):
        if start is None:
            start = n
        if i + 1 == len(s) or s[i + 1] != n + 1:
            runs.append((start, n, n - start + 1))
            start = None
    return runs


@pytest.mark.parametrize("width", [1, 2, 4, 1000])
def test_gaps_and_islands_match_brute_force(spark, width):
    rnd = random.Random(width)
    nums = [rnd.randint(-20, 60) for _ in range(90)] + [None, None, 5, 5, 6, 7, 8, 9, 10, 11]
    df = spark.createDataFrame([(n,) for n in nums], "n bigint")
    gaps = sorted(tuple(r) for r in sequence_gaps(df, "n", width=width).collect())
    assert gaps == _gaps_brute(nums)
    with_ids = df.withColumn("id", F.monotonically_increasing_id())
    assert sorted(tuple(r) for r in sequence_gaps(with_ids, "n", width=width, row_id="id")
                  .collect()) == _gaps_brute(nums)
    islands = sorted(tuple(r) for r in sequence_islands(df, "n", width=width).collect())
    assert islands == _islands_brute(nums)
    distinct = {n for n in nums if n is not None}
    assert sum(i[2] for i in islands) == len(distinct)


def test_gap_example_with_repeat(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 2, 5, 6)], "n bigint")
    assert sorted(tuple(r) for r in sequence_gaps(df, "n", width=2).collect()) == [(2, 2), (2, 5)]
    assert sorted(tuple(r) for r in sequence_islands(df, "n", width=2).collect()) == [
        (1, 2, 2), (5, 6, 2)]


def _sessions_brute(rows, gap):
    out = {}
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        n, prev = 0, None
        for t in ts:
            if prev is None or (t - prev) > gap:
                n += 1
            out.setdefault((u, n), []).append(t)
            prev = t
    return sorted((u, min(v), max(v), len(v)) for (u, _), v in out.items())


def test_session_totals_across_bucket_edges_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1, 22, 0)
    rows = []
    for _ in range(400):
        u = rnd.choice([1, 2, 3])
        rows.append((u, base + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31]) * rnd.randint(
            0, 12) + rnd.randint(0, 200))))
    rows += [(1, base + dt.timedelta(minutes=m)) for m in (600, 630, 660.0001)]
    df = spark.createDataFrame(rows, "u bigint, t timestamp_ntz")
    sessions = session_totals(df, "u", "t", 30 * 60, {"n": F.count(F.lit(1))},
                              bucket=F.date_trunc("hour", F.col("t")))
    got = sorted(tuple(r) for r in sessions.collect())
    assert got == _sessions_brute(rows, dt.timedelta(minutes=30))


def test_date_runs(spark):
    days = [dt.date(2026, 1, d) for d in (1, 2, 2, 3, 5, 7, 8)]
    df = spark.createDataFrame([(1, d) for d in days] + [(2, dt.date(2026, 1, 31)),
                                                         (2, dt.date(2026, 2, 1))],
                               "u bigint, d date")
    got = sorted(tuple(r) for r in date_runs(df, ["u"], "d").collect())
    assert got == [(1, dt.date(2026, 1, 1), dt.date(2026, 1, 3), 3),
                   (1, dt.date(2026, 1, 5), dt.date(2026, 1, 5), 1),
                   (1, dt.date(2026, 1, 7), dt.date(2026, 1, 8), 2),
                   (2, dt.date(2026, 1, 31), dt.date(2026, 2, 1), 2)]


def test_ranks_by_value_match_window_functions(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([10, 20, None]), rnd.choice([None, 1, 2, 2, 3, 3, 3, 9]))
            for i in range(120)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v bigint")
    got = ranks_by_value(df, ["g"], "v", "id", tie_width=8)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select("id", F.row_number().over(w.orderBy(F.col("v").desc_nulls_last(), "id"))
                     .alias("row_number"), F.dense_rank().over(w).alias("dense_rank"),
                     F.rank().over(w).alias("rank"))
    assert sorted(tuple(r) for r in got.select("id", "row_number", "dense_rank", "rank").collect()) \
        == sorted(tuple(r) for r in want.collect())


def test_top_n_plans_a_group_limit(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_n(df, ["g"], [F.col("v").desc()], 2)
    assert sorted(tuple(r) for r in out.collect()) == [(0, 96), (0, 99), (1, 94), (1, 97),
                                                       (2, 95), (2, 98)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _org(spark):
    # made-up org chart: two roots, a deep chain, a dangling manager, a two-person cycle
    rows = [(1, None), (2, None), (3, 1), (4, 1), (5, 3), (6, 99), (7, 6), (8, 9), (9, 8), (10, 9)]
    rows += [(100 + i, 100 + i - 1 if i else 2) for i in range(40)]
    return spark.createDataFrame(rows, "id bigint, parent bigint")


def test_hierarchy_levels_chains_and_reports(spark):
    df = _org(spark)
    levels = hierarchy_levels(df, "id", "parent", with_chain=True)
    got = {r["id"]: (r["level"], list(r["chain"])) for r in levels.collect()}
    assert got[1] == (1, [1]) and got[5] == (3, [1, 3, 5])
    assert got[139] == (41, [2] + list(range(100, 140)))
    assert not {6, 7, 8, 9, 10} & set(got)
    reports = {r[0]: (r[1], r[2]) for r in report_counts(levels, df, "id", "parent").collect()}
    assert reports[1] == (2, 3) and reports[2] == (1, 40) and reports[139] == (0, 0)
    roots = [1, 2]
    assert sum(reports[r][1] for r in roots) + len(roots) == len(got)


def test_a_chain_of_a_thousand_levels(spark):
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(1000)], "id bigint, parent bigint")
    levels = hierarchy_levels(df, "id", "parent")
    assert {r["id"]: r["level"] for r in levels.collect()} == {i: i + 1 for i in range(1000)}
    assert {r["id"]: r["total_reports"] for r in report_counts(levels, df, "id", "parent").collect()
            } == {i: 999 - i for i in range(1000)}


def test_cut_off_rows_name_the_reason(spark):
    df = _org(spark)
    got = {r[0]: r[1] for r in cut_off_rows(df, "id", "parent").collect()}
    assert got == {6: "dangling manager", 7: "dangling manager", 8: "cycle", 9: "cycle",
                   10: "cycle"}
    reached = {r[0] for r in hierarchy_levels(df, "id", "parent").collect()}
    assert not reached & set(got)
    assert reached | set(got) == {r[0] for r in df.collect()}


def test_outer_unmatched_and_matches_against_a_hot_key(spark):
    from siftwork.operators.joins import outer_unmatched, with_match, without_match

    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k bigint, name string")
    # key 1 is hot; key 2 is matched only by rows without a probe value
    right = spark.createDataFrame([(1, 10)] * 50 + [(2, None), (2, None), (None, 7)],
                                  "k bigint, probe bigint")
    got = sorted((tuple(r) for r in outer_unmatched(left, right, "k", "probe", ["k", "name"],
                                                    right_cols=["probe"]).collect()),
                 key=lambda r: r[1])
    assert got == [(2, "b", None), (3, "c", None), (None, "d", None)]
    assert sorted(r[0] for r in with_match(left, right, "k").collect()) == [1, 2]
    assert sorted((r[0] is None, r[0]) for r in without_match(left, right, "k").collect()) == [
        (False, 3), (True, None)]
