"""Physical plans of the jobs: pushed filters, group limits, single scans, no Python rows."""

import os

import pytest

import oracle
from siftwork.plans import customers, growth, media, catalog, sales

# Jobs whose plan has a single-partition exchange: each one feeds a window over
# a small aggregated table (one row per bucket, period or cohort month).
SMALL_GLOBAL_WINDOWS = {"customer_rfm_scores", "running_total", "running_total_sorted", "running_total_in_period",
                        "peak_concurrent_sessions",
                        "period_growth", "sequence_gaps", "sequence_islands",
                        "subscription_monthly_metrics"}


def plan_text(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def single_partition_consumers(text):
    """Names of the operators that read a single-partition exchange, in every plan tree
    (main query and subqueries) of a formatted explain."""
    import re

    single = set(re.findall(r"^\((\d+)\) Exchange[^\n]*\n(?:[^\n]+\n)*?Arguments: SinglePartition",
                            text, re.M))
    node = re.compile(r"^((?:[ :|]*\+- )?)([A-Za-z]+)[^()\n]*\((\d+)\)\s*$")
    stack, consumers = [], []
    for line in text.splitlines():
        m = node.match(line)
        if not m:
            continue
        depth = len(m.group(1))
        if depth == 0:
            stack = []
        while stack and stack[-1][0] >= depth:
            stack.pop()
        if m.group(3) in single and stack:
            consumers.append(stack[-1][1])
        stack.append((depth, m.group(2)))
    return consumers


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name,job", [(n, j) for n, j, _ in oracle.jobs_with_reference_sql()],
                         ids=[n for n, _, _ in oracle.jobs_with_reference_sql()])
def test_no_python_rows_and_no_unplanned_single_partition(spark, base, name, job):
    text = plan_text(spark, job(spark, base))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if name not in SMALL_GLOBAL_WINDOWS:
        # a single partition may only feed the final step of a global aggregate,
        # which reads one partial row per input partition
        assert all(c.endswith("Aggregate") for c in single_partition_consumers(text)), name


@pytest.mark.parametrize("job", [growth.latest_row_per_key, sales.top_n_per_group,
                                 media.top_movies_monthly, catalog.product_category_top3,
                                 media.top_aggregate_per_group])
def test_top_k_jobs_limit_groups_before_the_shuffle(spark, base, job):
    assert "WindowGroupLimit" in plan_text(spark, job(spark, base))


def test_unpivot_reads_the_table_once(spark, base):
    import re

    text = plan_text(spark, sales.unpivot_ratings(spark, base))
    assert len(re.findall(r"Scan parquet\s+\(\d+\)\s*$", text, re.M)) == 1


@pytest.mark.parametrize("job,column", [(sales.day_range_filter, "created_at"),
                                        (growth.paid_conversion_by_channel, "signup_date"),
                                        (customers.semi_join_exists, "order_date"),
                                        (sales.scaled_threshold_filter, "order_subtotal")])
def test_period_and_threshold_filters_reach_the_scan(spark, base, job, column):
    text = plan_text(spark, job(spark, base))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed), pushed
