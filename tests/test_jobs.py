"""Jobs on small made-up tables: declared schemas, reruns, incremental runs, streams."""

import datetime as dt
import os
from decimal import Decimal

import oracle
import pytest
from pyspark.sql import functions as F

from siftwork.plans import curation, customers, estimates, growth, layouts, media, rollups
from siftwork.sources.tables import SCHEMAS, SchemaMismatch, read_table
from siftwork.streaming import jobs

T0 = dt.datetime(2026, 5, 1, 8, 0)


def write_tables(spark, folder, tables):
    """Write made-up rows as the named tables (declared schemas); other tables empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def log(log_id, user, event, at, received=None, campaign=None, payload='{"path":"/"}',
        device="iOS"):
    return (log_id, user, "s", device, event, campaign, at, received or at, payload)


def order(oid, cust, day, status="Completed", amount="10.00", invoice=None, store=101):
    created = dt.datetime.combine(day or T0.date(), dt.time(12))
    money = Decimal(amount) if amount is not None else None
    return (oid, cust, store, None, day, created, status, Decimal("9.00"), Decimal("11.00"), money,
            "US", invoice, None, None, None)


def test_read_fails_on_a_changed_type(spark, tmp_path):
    bad = os.path.join(tmp_path, "products.parquet")
    spark.createDataFrame([(1, "x")], "product_id string, product_name string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "products")


def test_readable_json_object(spark):
    # made-up payloads, some deliberately broken
    cases = {'{"a":1}': True, '{"a":{"b":[1,2]}}': True, '{}': True, '[1]': False, '"s"': False,
             '{"a":': False, '': False, '{"a":1} x': False, "{'a':1}": False, '{"a":1,}': False,
             ' {"a":1}\n': True, '{"a":1}{"b":2}': False, '{"a":1} x}': False, '{"a":1} }': False,
             '{"a":1,"a":2}': True, '{"a":1},{"b":2}': False, '{"a":NaN,"a":1}': False,
             '{"k":' * 1100 + '[true,null,"\\u00e9"]' + '}' * 1100: True, '{"a":1,"a":[1,]}': False}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r[0]: r[1] for r in df.select("p", curation.readable_json_object("p")).collect()}
    assert got == cases


def test_string_normalize_uses_full_case_mapping(spark, tmp_path):
    # made-up customers, including a NULL last name and a German sharp s
    rows = [(1, "a", "Straße", "Groß", " Mixed@Example.COM ", None, None, None, None,
             dt.date(2026, 1, 1), T0, None),
            (2, "b", "Ann", None, None, None, None, None, None, dt.date(2026, 1, 1), T0, None)]
    base = write_tables(spark, str(tmp_path / "t"), {"customers": rows})
    got = [tuple(r) for r in customers.string_normalize(spark, base).collect()]
    assert got == [(2, None, None), (1, "STRASSE GROSS", " mixed@example.com ")]


def test_heavy_hitter_summary_bound(spark):
    import random
    rnd = random.Random(1)
    minutes = {}
    rows = []
    for _ in range(5000):
        m = rnd.choice([1] * 30 + [2] * 15 + list(range(3, 400)))
        w = rnd.choice([5, 10, 15])
        rows.append((m, w))
        minutes[m] = minutes.get(m, 0) + w
    total = sum(minutes.values())
    k = 50
    df = spark.createDataFrame(rows, "movie_id bigint, minutes bigint").repartition(3)
    out = df.mapInPandas(estimates._misra_gries(k), estimates._SUMMARY)
    got = {r[0]: r[1] for r in out.groupBy("movie_id").agg(F.sum("minutes")).collect()}
    assert got.pop(None) == total
    for m, exact in minutes.items():
        est = got.get(m, 0)
        assert exact - total / (k + 1) * 3 <= est <= exact


@pytest.mark.parametrize("job,table", [
    (layouts.layout_users_recent, "customers"), (layouts.layout_orders_by_store, "shop_orders"),
    (layouts.layout_covering_payments, "payments"), (layouts.layout_covering_payroll, "employees")])
def test_layout_copy_is_read_selectively(spark, data_root, tmp_path, job, table):
    from oracle import scan_output_rows

    base = os.path.join(data_root, "sf0.01")
    out = job(spark, base, out=str(tmp_path / "copy"))
    scanned = scan_output_rows(out)
    total = read_table(spark, base, table).count()
    assert len(scanned) == 1 and scanned[0] < total


def test_estimates_stay_within_their_bounds(spark, data_root):
    for data_set in ("sf0.01", "odd"):
        base = os.path.join(data_root, data_set)
        est = {r[0]: r[1] for r in estimates.daily_active_users_approx(spark, base).collect()}
        exact = {r[0]: r[1] for r in growth.daily_active_users(spark, base).collect() if r[1]}
        assert set(est) == set(exact)
        assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
        f_est = estimates.funnel_counts_approx(spark, base).collect()[0]
        f = growth.funnel_counts(spark, base).collect()[0]
        for a, b in zip(f_est[:3], f[:3]):
            assert abs(a - b) <= 0.05 * b
        views = spark.read.parquet(os.path.join(base, "watch_history.parquet")).dropDuplicates()
        per = {r[0]: r[1] or 0 for r in views.groupBy("movie_id").agg(
            F.sum("watch_time_minutes")).collect()}
        total = sum(per.values())
        got = {r[0]: r[1] for r in estimates.top_movies_approx(spark, base).collect()}
        assert {m for m, v in per.items() if v >= 0.01 * total} <= set(got)
        assert not {m for m, v in per.items() if v < 0.005 * total} & set(got)
        assert all(abs(got[m] - per[m]) <= 0.01 * per[m] for m in got)


def test_daily_rollup_rerun_replaces_only_the_range(spark, tmp_path):
    d = [dt.date(2026, 1, 30), dt.date(2026, 1, 31), dt.date(2026, 2, 1)]
    first = write_tables(spark, str(tmp_path / "a"), {"shop_orders": [
        order(1, 1, d[0]), order(2, 1, d[1]), order(3, 1, d[2], status=" shipped ")]})
    out = str(tmp_path / "daily")
    full = {r[0]: r[1] for r in rollups.daily_sales_rollup(spark, first, out=out).collect()}
    assert full == {d[0]: 1, d[1]: 1, d[2]: 1}
    # the source gains orders on every day; only 2026-01-31 is rebuilt
    second = write_tables(spark, str(tmp_path / "b"), {"shop_orders": [
        order(1, 1, d[0]), order(2, 1, d[1]), order(3, 1, d[2]), order(4, 1, d[0]),
        order(5, 1, d[1]), order(6, 1, d[2])]})
    rollups.daily_sales_rollup(spark, second, out=out, start="2026-01-31", end="2026-02-01")
    table = {r[0]: r[1] for r in spark.read.parquet(out).collect()}
    assert table == {d[0]: 1, d[1]: 2, d[2]: 1}


def test_curate_app_logs_incremental_runs_equal_one_run(spark, tmp_path):
    day1 = dt.datetime(2026, 5, 1, 9)
    late = log(3, 7, "click", day1, received=day1 + dt.timedelta(days=2))
    early_rows = [log(1, 7, "login", day1), log(2, 8, "click", day1 + dt.timedelta(hours=1),
                                                 payload='{"path":"/c')]
    later_rows = early_rows + [late, early_rows[0],
                               log(4, 9, "click", day1 + dt.timedelta(days=1))]
    a = write_tables(spark, str(tmp_path / "a"), {"app_logs": early_rows})
    b = write_tables(spark, str(tmp_path / "b"), {"app_logs": later_rows})
    out = str(tmp_path / "curated")
    curation.curate_app_logs(spark, a, out=out, incremental=True)
    inc = sorted(tuple(r) for r in curation.curate_app_logs(spark, b, out=out,
                                                            incremental=True).collect())
    once = sorted(tuple(r) for r in curation.curate_app_logs(
        spark, b, out=str(tmp_path / "once")).collect())
    assert inc == once
    assert [r[0] for r in once] == [1, 3, 4]
    assert [r[-1] for r in once] == [False, True, False]


def test_incremental_curation_picks_up_rows_of_the_last_recorded_arrival(spark, tmp_path):
    at = dt.datetime(2026, 5, 1, 9)
    first = [log(1, 7, "login", at)]
    more = first + [log(2, 8, "click", at - dt.timedelta(days=3), received=at)]
    a = write_tables(spark, str(tmp_path / "a"), {"app_logs": first})
    b = write_tables(spark, str(tmp_path / "b"), {"app_logs": more})
    out = str(tmp_path / "curated")
    curation.curate_app_logs(spark, a, out=out, incremental=True)
    got = curation.curate_app_logs(spark, b, out=out, incremental=True)
    assert sorted(r["log_id"] for r in got.collect()) == [1, 2]


def test_a_ranged_rollup_clears_dates_and_months_without_sales(spark, tmp_path):
    days = [dt.date(2026, 1, 5), dt.date(2026, 2, 5), dt.date(2026, 3, 5)]
    before = write_tables(spark, str(tmp_path / "a"), {
        "shop_orders": [order(i, 1, d) for i, d in enumerate(days)]})
    after = write_tables(spark, str(tmp_path / "b"), {  # the only sale of February is cancelled
        "shop_orders": [order(i, 1, d, "Cancelled" if i == 1 else "Completed")
                        for i, d in enumerate(days)]})
    daily, monthly = str(tmp_path / "daily"), str(tmp_path / "monthly")
    rollups.daily_sales_rollup(spark, before, out=daily)
    rollups.monthly_sales_rollup(spark, before, out=monthly)
    ranged = rollups.daily_sales_rollup(spark, after, out=daily, start="2026-02-01", end="2026-03-01")
    assert ranged.count() == 0
    rollups.monthly_sales_rollup(spark, after, out=monthly, start_month="2026-02-01",
                                 end_month="2026-03-01")
    kept = rollups.read_periods(spark, daily, "order_date", rollups._DAILY_SCHEMA)
    assert sorted(r["order_date"] for r in kept.collect()) == [days[0], days[2]]
    kept = rollups.read_periods(spark, monthly, "sales_month", rollups._MONTHLY_SCHEMA)
    assert sorted(r["sales_month"] for r in kept.collect()) == [days[0].replace(day=1),
                                                                days[2].replace(day=1)]


def test_output_folders_do_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    from siftwork.sources.storage import source_key

    keys = set()
    for place in (tmp_path, "/"):
        monkeypatch.chdir(place)
        keys.add(source_key("s3a://bucket/raw"))
    assert len(keys) == 1
    assert source_key("s3a://other/raw") not in keys


def test_an_extreme_growth_figure_is_null_and_the_report_goes_on(spark, tmp_path):
    from siftwork.plans import sales

    base = write_tables(spark, str(tmp_path / "t"), {"shop_orders": [
        order(1, 1, dt.date(2026, 1, 5), amount="0.01"),
        order(2, 1, dt.date(2026, 2, 5), amount="1000001.00")]})
    months = [(r.monthly_revenue, r.mom_growth_pct) for r in sales.period_growth(spark, base).collect()]
    assert months == [(Decimal("0.01"), Decimal("0.00")), (Decimal("1000001.00"), None)]
    stores = sales.store_month_report(spark, base).orderBy("sales_month").collect()
    assert [r.growth_pct for r in stores] == [Decimal("0.00"), None]


def test_a_buyer_without_an_order_date_is_scored_as_least_recent(spark, tmp_path):
    from siftwork.plans import revenue

    person = lambda i: (i, "A B", "A", "B", None, "ACTIVE", "US", "Web", "web", T0.date(), T0, None)
    base = write_tables(spark, str(tmp_path / "t"), {
        "customers": [person(1), person(2)],
        "shop_orders": [order(1, 1, None), order(2, 2, dt.date(2026, 2, 5))]})
    rows = revenue.customer_rfm_scores(spark, base).orderBy("customer_id").collect()
    assert [(r.customer_id, r.last_order_date, r.recency_score) for r in rows] == [
        (1, None, 1), (2, dt.date(2026, 2, 5), 3)]


def test_a_full_rewrite_leaves_no_old_rows_in_dynamic_overwrite_mode(spark, tmp_path):
    from siftwork.operators.layout import read_clustered, write_clustered
    from siftwork.plans.curation import split_by_outcome
    from siftwork.plans.rollups import read_periods, write_periods

    key, schema = "spark.sql.sources.partitionOverwriteMode", "d date, n int, month date"
    spark.conf.set(key, "dynamic")
    try:
        for k in ("A", "B"):
            rows = spark.createDataFrame([(k, 1)], "k string, n int")
            copy = read_clustered(spark, str(tmp_path / "copy"), write_clustered(
                rows, str(tmp_path / "copy"), ["k"], ["n"]))
            split = split_by_outcome(rows, F.col("k") == "A", str(tmp_path / "split"), "good")
            days = rows.select(F.when(F.col("k") == "A", F.lit("2026-01-05")).otherwise(
                F.lit("2026-02-05")).cast("date").alias("d"), "n")
            write_periods(days, str(tmp_path / "days"), "d", schema)
    finally:
        spark.conf.unset(key)
    assert [r.k for r in copy.collect()] == ["B"]
    assert split.count() == 0
    assert [r.d for r in read_periods(spark, str(tmp_path / "days"), "d", schema).collect()] == [
        dt.date(2026, 2, 5)]


def test_only_a_missing_path_counts_as_not_yet_written(spark, tmp_path):
    from pyspark.errors import AnalysisException
    from siftwork.sources.storage import if_written

    assert if_written(lambda: spark.read.text(str(tmp_path / "none"))) is None
    with pytest.raises(AnalysisException):
        if_written(lambda: spark.range(1).select("absent"))


def test_churn_leaves_out_subscriptions_not_observed_long_enough(spark, tmp_path):
    from siftwork.plans import subscriptions

    sub = lambda i, start, end: (i, 1, "Pro", "P", start, end, Decimal("9.00"))
    day = lambda n: T0 + dt.timedelta(days=n)
    base = write_tables(spark, str(tmp_path / "t"), {"subscriptions": [
        sub(1, day(0), day(10)), sub(2, day(0), None), sub(3, day(100), None)]})
    assert [tuple(r)[:3] for r in subscriptions.plan_churn_90d(spark, base).collect()] == [("PRO", 2, 1)]


def _land(spark, landing, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        os.path.join(landing, f"chunk-{i:04d}"))


def test_streams_handle_late_rows_repeats_and_restarts(spark, tmp_path):
    schema = SCHEMAS["app_logs"]
    t = T0
    chunks = [
        [log(1, 1, "login", t, device="iOS"), log(2, 1, "click", t, campaign=5),
         log(3, 2, "purchase", t + dt.timedelta(minutes=50), campaign=5)],
        # a repeat of row 2, a later login, and a row joining user 2's two visits
        [log(2, 1, "click", t, campaign=5), log(4, 1, "login", t + dt.timedelta(hours=3),
                                                 device="Web"),
         log(5, 2, "click", t + dt.timedelta(minutes=25))],
        # a late, older login that must not win, and a row arriving days late
        [log(6, 1, "login", t - dt.timedelta(days=1), received=t + dt.timedelta(days=1)),
         log(7, 2, "click", t - dt.timedelta(days=3), campaign=5)],
    ]
    landing = str(tmp_path / "landing")
    everything = [r for c in chunks for r in c]
    base = write_tables(spark, str(tmp_path / "all"), {"app_logs": everything})
    results = {}
    for i, rows in enumerate(chunks):
        _land(spark, landing, i, rows, schema)
        src = os.path.join(landing, "*")
        results["login"] = jobs.login_latest_stream(spark, src, str(tmp_path / "login"))
        results["campaign"] = jobs.campaign_counts_stream(spark, src, str(tmp_path / "camp"))
        results["dau"] = jobs.daily_active_users_stream(spark, src, str(tmp_path / "dau"))
        results["sessions"] = jobs.session_windows_stream(spark, src, str(tmp_path / "sess"))
    want = {"login": growth.latest_row_per_key(spark, base),
            "campaign": rollups.campaign_days(read_table(spark, base, "app_logs")),
            "dau": growth.daily_active_users(spark, base),
            "sessions": growth.session_summary(spark, base)}
    for name, df in results.items():
        assert sorted(map(tuple, df.collect())) == sorted(
            map(tuple, want[name].select(*df.columns).collect())), name
    login = results["login"].where("user_id = 1").collect()[0]
    assert login["device_type"] == "Web"
    sessions = results["sessions"].where("user_id = 2").collect()
    assert len(sessions) == 2 and max(r["event_count"] for r in sessions) == 2


def test_order_stream_counts_late_orders(spark, tmp_path):
    schema = SCHEMAS["shop_orders"]
    d = dt.date(2026, 3, 3)
    landing = str(tmp_path / "landing")
    _land(spark, landing, 0, [order(1, 1, d), order(2, 1, d + dt.timedelta(days=1))], schema)
    jobs.order_revenue_stream(spark, os.path.join(landing, "*"), str(tmp_path / "o"))
    _land(spark, landing, 1, [order(3, 1, d, amount=None), order(4, 1, d, status="Pending")],
          schema)
    got = {r[0]: (r[1], r[2]) for r in jobs.order_revenue_stream(
        spark, os.path.join(landing, "*"), str(tmp_path / "o")).collect()}
    assert got == {d: (2, Decimal("10.00")), d + dt.timedelta(days=1): (1, Decimal("10.00"))}


def test_watermark_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    schema = SCHEMAS["app_logs"]
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "hourly")
    _land(spark, landing, 0, [log(1, 1, "click", T0), log(2, 1, "click", T0 + dt.timedelta(hours=9))],
          schema)
    jobs.hourly_events_watermark_stream(spark, os.path.join(landing, "*"), out)
    # 08:xx is now more than six hours behind the latest event: this row is dropped
    _land(spark, landing, 1, [log(3, 1, "click", T0 + dt.timedelta(minutes=5)),
                              log(2, 1, "click", T0 + dt.timedelta(hours=9)),  # delivered again
                              log(4, 1, "click", T0 + dt.timedelta(hours=20))], schema)
    jobs.hourly_events_watermark_stream(spark, os.path.join(landing, "*"), out)
    got = {r[0]: r[1] for r in jobs.hourly_events_watermark_stream(
        spark, os.path.join(landing, "*"), out).collect()}
    assert got == {T0: 1, T0 + dt.timedelta(hours=9): 1}  # the last hours are still open


@pytest.mark.parametrize("stopped", [False, True])
def test_streams_go_on_after_their_tables_are_compacted(spark, tmp_path, monkeypatch, stopped):
    from siftwork.streaming import io

    schema = SCHEMAS["app_logs"]
    landing, out, whole = (str(tmp_path / n) for n in ("landing", "out", "whole"))
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    glob = os.path.join(landing, "*")
    _land(spark, landing, 0, [log(1, 1, "login", T0), log(2, 1, "click", minutes(50)),
                              log(3, 2, "login", T0)], schema)
    jobs.session_windows_stream(spark, glob, out)
    _land(spark, landing, 1, [log(4, 1, "purchase", minutes(25))], schema)  # joins two sessions
    before = sorted(tuple(r) for r in jobs.session_windows_stream(spark, glob, out).collect())
    if stopped:  # the table is lost before its snapshot has replaced it
        monkeypatch.setattr(io, "_finish_compaction", lambda *a: None)
        jobs.compact_stream_tables(spark, {"session_windows": out})
        monkeypatch.undo()
        spark.createDataFrame([], "user_id bigint").write.mode("overwrite").parquet(out + "/table")
    else:
        for _ in range(2):
            got = jobs.compact_stream_tables(spark, {"session_windows": out}).collect()
            assert [tuple(r) for r in got] == [("session_windows", 2)]
    again = jobs.session_windows_stream(spark, glob, out)
    assert sorted(tuple(r) for r in again.collect()) == before
    _land(spark, landing, 2, [log(5, 2, "click", minutes(10)), log(6, 1, "click", minutes(300))], schema)
    resumed = jobs.session_windows_stream(spark, glob, out)
    at_once = jobs.session_windows_stream(spark, glob, whole)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, at_once.collect()))


def test_curated_orders_and_quarantine_split_every_order(spark, tmp_path):
    # made-up customers and orders: a known, a missing and an unknown customer
    customers_rows = [(1, "a", "A", "B", None, None, None, None, None, dt.date(2026, 1, 1), T0, None)]
    d = dt.date(2026, 2, 2)
    base = write_tables(spark, str(tmp_path / "t"), {
        "customers": customers_rows,
        "shop_orders": [order(1, 1, d, status=" shipped "), order(2, None, d), order(3, 77, d)]})
    out = str(tmp_path / "cur")
    curated = curation.curate_shop_orders(spark, base, out=out)
    assert [(r["order_id"], r["status"]) for r in curated.collect()] == [(1, "SHIPPED")]
    assert "product_rating" not in curated.columns
    quarantine = {r["order_id"]: r["reason"] for r in
                  spark.read.parquet(os.path.join(out, "outcome=quarantine")).collect()}
    assert quarantine == {2: "missing customer", 3: "unknown customer"}


def test_curated_payments_drop_repeats_and_quarantine_missing_amounts(spark, tmp_path):
    # made-up ledger rows: one payment delivered twice, one without an amount
    p = (10, 1, 1, " credit ", "VISA", "processed", dt.date(2026, 1, 5), T0, Decimal("5.00"))
    q = (11, 1, 1, "Wire", None, "Completed", dt.date(2026, 1, 6), T0, None)
    base = write_tables(spark, str(tmp_path / "t"), {"payments": [p, p, q]})
    out = str(tmp_path / "cur")
    rows = curation.curate_payments(spark, base, out=out).collect()
    assert [(r["payment_id"], r["payment_type"], r["status"]) for r in rows] == [
        (10, "CREDIT", "PROCESSED")]
    assert [r["payment_id"] for r in spark.read.parquet(os.path.join(out, "outcome=quarantine")).collect()
            ] == [11]


def test_quality_reports_count_repeats_and_broken_references(spark, tmp_path):
    from siftwork.plans import quality

    d = dt.date(2026, 2, 2)
    customers_rows = [(1, "a", "A", "B", None, None, None, None, None, d, T0, None)]
    base = write_tables(spark, str(tmp_path / "t"), {
        "customers": customers_rows,
        "shop_orders": [order(1, 1, d), order(2, None, d), order(3, 77, d), order(3, 77, d)]})
    dup = {r["table_name"]: (r["row_count"], r["distinct_rows"], r["repeated_rows"])
           for r in quality.duplicate_delivery_report(spark, base).collect()}
    assert dup["shop_orders"] == (4, 3, 1) and dup["app_logs"] == (0, 0, 0)
    refs = {(r[0], r[1]): tuple(r[2:]) for r in
            quality.orphan_reference_report(spark, base).collect()}
    assert len(refs) == 12
    assert refs[("shop_orders", "customer_id")] == (4, 1, 2)
    assert refs[("app_logs", "user_id")] == (0, 0, 0)


def test_layout_rerun_replaces_the_copy(spark, tmp_path):
    from siftwork.plans import layouts as lay

    d = dt.date(2026, 3, 1)
    first = write_tables(spark, str(tmp_path / "a"), {"shop_orders": [
        order(1, 1, d, status="Shipped"), order(2, 1, d, status="shipped ", store=7)]})
    second = write_tables(spark, str(tmp_path / "b"), {"shop_orders": [
        order(3, 1, d, status=" SHIPPED"), order(4, None, d, status="Shipped"),
        order(5, 1, dt.date(2025, 12, 31), status="Shipped")]})
    out = str(tmp_path / "copy")
    assert [r[0] for r in lay.layout_orders_by_store(spark, first, out=out).collect()] == [1]
    assert [r[0] for r in lay.layout_orders_by_store(spark, second, out=out).collect()] == [3, 4]
    assert spark.read.parquet(out).count() == 3


def test_command_line_runs_a_job_and_keeps_existing_output(spark, data_root, tmp_path):
    from siftwork.__main__ import jobs, main

    assert "growth.paid_conversion_by_channel" in jobs()
    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "tiers")
    assert main(["run", "sales.case_tiering", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() == read_table(spark, base, "shop_orders").count()
    with pytest.raises(Exception):
        main(["run", "sales.case_tiering", base, "--out", out])
    assert main(["run", "sales.case_tiering", base, "--out", out, "--replace"]) == 0


def test_state_partitions_apply_to_the_stream_only(spark, tmp_path):
    schema = SCHEMAS["shop_orders"]
    d = dt.date(2026, 3, 3)
    landing = str(tmp_path / "landing")
    _land(spark, landing, 0, [order(1, 1, d), order(2, 1, d)], schema)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = jobs.order_revenue_stream(spark, os.path.join(landing, "*"), str(tmp_path / "o"),
                                    state_partitions=3).collect()
    assert [(r[0], r[1]) for r in got] == [(d, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


class _State:
    """A stand-in for Spark's group state, holding one value."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_unique_cohort_shortcut_equals_the_distinct_count(spark, data_root):
    from siftwork.functions.expressions import in_year
    from siftwork.operators.aggregates import conversion_rate

    for data_set in ("sf0.01", "odd"):
        base = os.path.join(data_root, data_set)
        cohort = read_table(spark, base, "customers").where(in_year("signup_date", 2026))
        subs = read_table(spark, base, "subscriptions")
        fast = conversion_rate(cohort, subs, "user_id", "channel", cohort_user="customer_id",
                               unique_cohort=True)
        exact = conversion_rate(cohort, subs, "user_id", "channel", cohort_user="customer_id")
        assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, exact.collect()),
                                                                     key=str)


def test_order_values_of_any_range_come_from_stored_summaries(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "values")
    rollups.summarize_order_values(spark, folder, out)
    con = oracle.duck(folder)
    for first, last in (("2025-03-17", "2026-11-20"), ("2026-02-03", "2026-02-03"), ("2025-01-01", "2026-12-31")):
        amounts = {}
        for region, amount in con.sql(f"""
                SELECT region, CAST(order_amount AS DOUBLE) FROM shop_orders WHERE order_amount IS NOT NULL
                AND upper(trim(status)) IN ('COMPLETED', 'SHIPPED')
                AND order_date BETWEEN DATE '{first}' AND DATE '{last}'""").fetchall():
            amounts.setdefault(region, []).append(amount)
        found = rollups.read_order_values(spark, out, first, last).collect()
        assert {r.region: r.order_count for r in found} == {k: len(v) for k, v in amounts.items()}
        for r in found:
            values = amounts[r.region]
            for q, estimate in ((0.5, r.median_value), (0.9, r.p90_value), (0.99, r.p99_value)):
                assert sum(v < estimate for v in values) <= (q + 0.005) * len(values)
                assert sum(v <= estimate for v in values) >= (q - 0.005) * len(values)


def test_one_day_of_summaries_is_replaced_alone(spark, tmp_path):
    tables = lambda name, *amounts: write_tables(spark, str(tmp_path / name), {"shop_orders": [
        order(i, 1, dt.date(2026, 5, 1 + i), amount=a) for i, a in enumerate(amounts)]})
    out = str(tmp_path / "out")
    rollups.summarize_order_values(spark, tables("old", "10.00", "20.00"), out)
    rollups.summarize_order_values(spark, tables("new", "70.00", "80.00"), out, "2026-05-02", "2026-05-03")
    value = lambda day: rollups.read_order_values(spark, out, day, day).first().median_value
    assert (value("2026-05-01"), value("2026-05-02")) == (10.0, 80.0)


def test_people_are_joined_by_chains_of_typing_errors(spark, tmp_path):
    from siftwork.plans import identities

    # names and addresses are made up for the test
    people = [(1, "Zoë Li", "zoe@x.io"), (2, "Zoe Li", "zoé@x.io"), (3, " zoe li ", "ZOEE@x.io "),
              (4, "Someone Else", "zoe@x.io"), (5, "Zoe Li", "zo@y.io"), (6, "Other", "zoe@x.i"),
              (7, "A", None), (8, "A", " "), (9, "A", None), (10, "", "q"), (11, "B", "p"), (12, "CC", "pp")]
    rows = [(i, n, "A", None, e, "ACTIVE", "US", "Web", "web", T0.date(), T0, None) for i, n, e in people]
    base = write_tables(spark, str(tmp_path / "t"), {"customers": rows})
    got = {r.customer_id: (r.person_id, r.account_count) for r in identities.customer_identities(spark, base).collect()}
    # 1 and 2 differ by one letter each in name and email; 3 is one edit from 1; 10 and 11 too
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1),
                   9: (9, 1), 10: (10, 2), 11: (10, 2), 12: (12, 1)}


def test_near_texts_are_paired_by_one_shuffle_of_hashes(spark):
    import itertools
    import random

    from siftwork.plans import identities

    draw = random.Random(3)
    texts = sorted({"".join(draw.choice("aabé") for _ in range(draw.randint(1, 6))) for _ in range(300)})
    # texts that share an id, as when an id is repeated with another address, are no pair
    ids = {text: i // 2 if i < 20 else i for i, text in enumerate(texts)}
    ids[texts[-1]] = None

    def near(a, b):
        short, long = sorted((a, b), key=len)
        cuts = {long[:i] + long[i + 1:] for i in range(len(long))}
        return short in cuts if len(short) < len(long) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1

    expected = {tuple(sorted((ids[a], ids[b]))) for a, b in itertools.combinations(texts[:-1], 2)
                if near(a, b) and ids[a] != ids[b]}
    found = identities._near_pairs(spark.createDataFrame([(t, i) for t, i in ids.items()], "email string, id long"),
                                   "email", "id")
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" in plan


def test_sessions_count_repeated_logs_once_without_shuffling_payloads(spark, tmp_path):
    from siftwork.plans import growth

    # the second and third row differ only in which column is null
    log = lambda id, campaign, event, payload: (id, 1, "s", "web", event, campaign, T0, T0, payload)
    rows = [log(5, 5, "view", "{}"), log(None, 5, "view", "{}"), log(5, None, "view", "{}"), log(5, None, "view", "{}"),
            log(5, 5, "purchase", "{}"), log(5, 5, "purchase", "{}"), log(5, 5, "purchase", "")]
    rows += [(9, None, "s", "web", "view", None, T0, T0, "{}")]
    sessions = growth.session_summary(spark, write_tables(spark, str(tmp_path / "t"), {"app_logs": rows}))
    assert [tuple(r) for r in sessions.collect()] == [(1, T0, T0, 5, 2)]
    plan = sessions._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate" in line and "payload" in line]


def test_peak_sessions_span_quiet_hours_and_exact_ends(spark, tmp_path):
    at = lambda h, m, s=0: dt.datetime(2026, 5, 1, h, m, s)
    rows = [log(1, 1, "click", at(8, 0)), log(2, 1, "click", at(8, 20)), log(3, 2, "click", at(8, 50)),
            log(4, 3, "click", at(8, 50, 1)), log(5, 4, "click", at(10, 45))]
    base = write_tables(spark, str(tmp_path / "t"), {"app_logs": rows})
    got = [tuple(r) for r in growth.peak_concurrent_sessions(spark, base).orderBy("hour_start").collect()]
    # the first session is still open at 8:50:00 and no longer at 8:50:01
    assert got == [(at(8, 0), 2, at(8, 50)), (at(9, 0), 2, at(9, 0)), (at(10, 0), 1, at(10, 45)),
                   (at(11, 0), 1, at(11, 0))]


def test_peak_sessions_form_the_sessions_once(spark, tmp_path):
    at = lambda h, m, s=0, us=0: dt.datetime(2026, 5, 1, h, m, s, us)
    # one of two sessions is closed from the very start of the hour on
    rows = [log(1, 1, "click", at(8, 29, 59, 999999)), log(2, 2, "click", at(8, 40)), log(3, 3, "click", at(14, 0))]
    found = growth.peak_concurrent_sessions(spark, write_tables(spark, str(tmp_path / "t"), {"app_logs": rows}))
    assert [tuple(r) for r in found.orderBy("hour_start").collect()] == [
        (at(8, 0), 2, at(8, 40)), (at(9, 0), 1, at(9, 0)), (at(14, 0), 1, at(14, 0))]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_event_paths_equal_all_orders_of_all_rows(spark, tmp_path):
    import random

    from siftwork.plans import paths

    draw, rows = random.Random(6), []
    for user in range(1, 40):
        at = T0
        for _ in range(draw.randint(1, 7)):
            at += dt.timedelta(minutes=draw.choice([0, 0, 1, 5, 45]))
            rows.append(log(len(rows), user, draw.choice(["view", "view", "cart", "buy"]), at))
    base = write_tables(spark, str(tmp_path / "t"), {"app_logs": rows})
    con = oracle.duck(base)
    assert oracle.compare(paths.frequent_event_paths(spark, base), con, paths.FREQUENT_EVENT_PATHS_SQL) is None
    assert paths.frequent_event_paths(spark, base).where("size(path) = 5").count() > 0
    none = write_tables(spark, str(tmp_path / "none"), {"app_logs": rows[:1]})
    assert paths.frequent_event_paths(spark, none).count() == 0


def test_sessions_drop_late_repeats_without_a_second_state(spark, tmp_path):
    # made-up log rows; two are delivered again later, one of them twice in one file
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first, other = log(1, 1, "purchase", T0), log(2, 1, "click", T0 + dt.timedelta(minutes=5))
    _land(spark, landing, 0, [first, other], SCHEMAS["app_logs"])
    jobs.session_windows_stream(spark, os.path.join(landing, "*"), out)
    _land(spark, landing, 1, [first, first, other, log(3, 1, "purchase", T0)], SCHEMAS["app_logs"])
    got = jobs.session_windows_stream(spark, os.path.join(landing, "*"), out).collect()
    assert [tuple(r) for r in got] == [(1, T0, T0 + dt.timedelta(minutes=5), 3, 2)]
    assert [d for d in os.listdir(os.path.join(out, "_checkpoint", "state")) if d.isdigit()] == ["0"]


def test_a_viewer_of_most_movies_does_not_multiply_the_rows(spark, tmp_path):
    # made-up viewings: one viewer of 600 movies and 40 viewers of a few of them each
    seen = [(7, m) for m in range(600)] + [(100 + u, (u * u * k) % 620) for u in range(40) for k in range(1, 9)]
    base = write_tables(spark, str(tmp_path), {"watch_history": [
        (i, user, movie, 5, T0, "TV") for i, (user, movie) in enumerate(seen)]})
    best = media.movie_recommendations(spark, base)
    assert max(rows for _, rows in oracle.step_output_rows(best)) < 20 * len(seen)
    assert oracle.compare(best, oracle.duck(base), media.MOVIE_RECOMMENDATIONS_SQL) is None
