"""The columns, types and row order that each job promises its readers."""

import importlib
import os

import pytest

#: Columns by module and job.
COLUMNS = {
    "catalog.above_avg_price":
        "product_id bigint, product_name string, unit_price decimal(18,2)",
    "catalog.basket_pairs":
        "product_a bigint, product_b bigint, orders_together bigint",
    "catalog.left_join_net_revenue":
        "course_id bigint, course_name string, price decimal(18,2), "
        "total_revenue decimal(28,2)",
    "catalog.net_revenue_zero_unmatched":
        "course_id bigint, course_name string, price decimal(18,2), "
        "total_revenue decimal(28,2)",
    "catalog.offset_threshold_filter":
        "product_id bigint, product_name string, unit_price decimal(18,2)",
    "catalog.product_category_top3":
        "category string, category_rank int, product_id bigint, product_name string, "
        "revenue decimal(38,2)",
    "curation.curate_app_logs":
        "log_id bigint, user_id bigint, session_id string, device_type string, "
        "event_type string, campaign_id bigint, logged_at timestamp_ntz, "
        "received_at timestamp_ntz, payload string, event_date date, is_late boolean",
    "curation.curate_payments":
        "payment_id bigint, account_id bigint, customer_id bigint, payment_type string, "
        "payment_method string, status string, payment_date date, paid_at timestamp_ntz, "
        "amount decimal(18,2)",
    "curation.curate_shop_orders":
        "order_id bigint, customer_id bigint, store_id bigint, sales_rep_id bigint, "
        "order_date date, created_at timestamp_ntz, status string, "
        "order_subtotal decimal(18,2), order_total decimal(18,2), "
        "order_amount decimal(18,2), region string, invoice_number bigint",
    "growth.peak_concurrent_sessions":
        "hour_start timestamp_ntz, peak_sessions bigint, peak_at timestamp_ntz",
    "identities.customer_identities":
        "customer_id bigint, person_id bigint, account_count bigint",
    "media.movie_recommendations":
        "user_id bigint, movie_rank int, movie_id bigint, score decimal(28,9)",
    "paths.frequent_event_paths":
        "path array<string>, user_count bigint, user_share_pct decimal(10,2)",
    "rollups.order_value_quantiles":
        "region string, order_count bigint, median_value double, p90_value double, p99_value double",
    "sales.sales_subtotals":
        "order_month date, region string, status string, all_months boolean, all_regions boolean, "
        "all_statuses boolean, order_count bigint, buyer_count bigint, revenue decimal(28,2)",
    "subscriptions.subscription_survival_curve":
        "plan string, day int, at_risk bigint, ended bigint, survival double",
    "customers.anti_join_left_null":
        "customer_id bigint, customer_name string",
    "customers.anti_join_not_exists":
        "customer_id bigint, customer_name string",
    "customers.cte_high_spenders":
        "customer_id bigint, customer_name string, total_spent decimal(28,2)",
    "customers.customer_value_summary":
        "customer_id bigint, order_count bigint, completed_revenue decimal(28,2), "
        "total_paid decimal(28,2), paid_plans bigint, last_seen_at timestamp_ntz",
    "customers.inner_join":
        "order_id bigint, customer_name string, email string, order_date date, "
        "order_amount decimal(18,2)",
    "customers.left_join_unmatched":
        "customer_id bigint, customer_name string, order_id bigint, "
        "order_amount decimal(18,2)",
    "customers.multi_table_join":
        "order_id bigint, customer_name string, product_name string, quantity bigint, "
        "unit_price decimal(18,2)",
    "customers.semi_join_exists":
        "customer_id bigint, customer_name string, email string",
    "customers.semi_join_in":
        "customer_id bigint, customer_name string, email string",
    "customers.status_day_filter":
        "customer_id bigint, email string, last_login timestamp_ntz",
    "customers.status_day_filter_any_case":
        "customer_id bigint, email string, last_login timestamp_ntz",
    "customers.string_normalize":
        "customer_id bigint, full_name_uppercase string, normalized_email string",
    "customers.union_all_tagged":
        "customer_id bigint, email string, source_table string",
    "customers.union_distinct":
        "customer_id bigint, email string",
    "estimates.daily_active_users_approx":
        "activity_date date, active_users_estimate double",
    "estimates.funnel_counts_approx":
        "signups_estimate double, active_users_estimate double, "
        "paying_users_estimate double, paying_conversion_rate double",
    "estimates.top_movies_approx":
        "movie_id bigint, est_minutes double, share double",
    "growth.conversion_by_source":
        "source string, total_signups bigint, converted_users bigint, "
        "conversion_rate_pct decimal(10,2)",
    "growth.daily_active_users":
        "activity_date date, active_users bigint, events bigint",
    "growth.funnel_counts":
        "total_signups bigint, active_users bigint, paying_users bigint, "
        "paying_conversion_rate decimal(10,2)",
    "growth.inactive_customers":
        "customer_id bigint, email string, last_seen_at timestamp_ntz",
    "growth.late_arrival_report":
        "event_date date, row_count bigint, late_rows bigint, max_delay_seconds bigint",
    "growth.latest_row_per_key":
        "user_id bigint, device_type string, login_timestamp timestamp_ntz",
    "growth.login_streaks":
        "user_id bigint, streak_start date, streak_end date, streak_days bigint",
    "growth.paid_conversion_by_channel":
        "channel string, total_signups bigint, converted_users bigint, "
        "conversion_rate_pct decimal(10,2)",
    "growth.safe_ratio":
        "campaign_id bigint, campaign_name string, clicks bigint, conversions bigint, "
        "conversion_rate decimal(10,2)",
    "growth.session_summary":
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "event_count bigint, purchase_count bigint",
    "growth.signup_cohort_activity":
        "cohort_month date, activity_month date, months_since_signup int, "
        "cohort_size bigint, active_users bigint, retention_pct decimal(10,2)",
    "growth.time_range_count":
        "event_count bigint",
    "layouts.layout_covering_payments":
        "account_id bigint, payment_method string, total_amount decimal(28,2)",
    "layouts.layout_covering_payroll":
        "department_id bigint, job_title string, total_salary decimal(28,2)",
    "layouts.layout_orders_by_store":
        "order_id bigint, customer_id bigint, order_total decimal(18,2), "
        "created_at timestamp_ntz",
    "layouts.layout_users_recent":
        "customer_id bigint, account_status string, region string, created_at timestamp_ntz",
    "ledger.filtered_sum_having":
        "account_id bigint, total_completed_amount decimal(28,2)",
    "ledger.multi_condition_having":
        "account_id bigint, transfer_count bigint, total_volume decimal(28,2)",
    "ledger.pivot_payments_by_type":
        "customer_id bigint, credit_total decimal(28,2), debit_total decimal(28,2), "
        "paypal_total decimal(28,2)",
    "ledger.pivot_payments_monthly":
        "customer_id bigint, payment_month date, credit_total decimal(28,2), "
        "debit_total decimal(28,2), paypal_total decimal(28,2)",
    "ledger.running_total_rows":
        "customer_id bigint, transaction_date date, transaction_id bigint, "
        "amount decimal(18,2), cumulative_spend decimal(28,2)",
    "media.top_aggregate_per_group":
        "user_id bigint, movie_id bigint, total_watch_time bigint",
    "media.top_movies_monthly":
        "watch_month date, movie_rank int, movie_id bigint, total_minutes bigint",
    "media.watch_time_by_device_pivot":
        "watch_month date, ios_minutes bigint, android_minutes bigint, web_minutes bigint, "
        "desktop_minutes bigint, tv_minutes bigint",
    "people.above_group_avg":
        "emp_id bigint, emp_name string, job_title string, salary decimal(18,2)",
    "people.department_status_pivot":
        "department string, total_employees bigint, active_count bigint, "
        "inactive_count bigint, terminated_count bigint",
    "people.filter_project_sort":
        "employee_id bigint, emp_name string, department string, salary decimal(18,2)",
    "people.group_count_avg":
        "department string, total_employees bigint, avg_salary decimal(18,2)",
    "people.group_having_count":
        "department string, total_employees bigint, total_payroll decimal(28,2)",
    "people.manager_lookup_name":
        "emp_id bigint, emp_name string, title string, manager_name string",
    "people.manager_lookup_salary":
        "emp_id bigint, emp_name string, job_title string, manager_name string, "
        "manager_salary decimal(18,2)",
    "people.manager_lookup_titles":
        "employee_id bigint, emp_name string, job_title string, manager_name string, "
        "manager_title string",
    "people.multi_count_distinct":
        "department_id bigint, total_employees bigint, total_projects bigint",
    "people.org_integrity_check":
        "emp_id bigint, reason string",
    "people.rank_with_ties":
        "department_id bigint, employee_id bigint, salary decimal(18,2), salary_rank int",
    "people.recursive_hierarchy":
        "emp_id bigint, emp_name string, hierarchy_level bigint",
    "people.reporting_chain":
        "emp_id bigint, depth bigint, chain array<bigint>",
    "people.row_number_dense_rank":
        "department_id bigint, employee_id bigint, salary decimal(18,2), row_num int, "
        "dense_rnk int",
    "people.span_of_control":
        "emp_id bigint, direct_reports bigint, total_reports bigint",
    "quality.duplicate_delivery_report":
        "table_name string, row_count bigint, distinct_rows bigint, repeated_rows bigint",
    "quality.orphan_reference_report":
        "child_table string, child_column string, rows_checked bigint, null_refs bigint, "
        "orphan_refs bigint",
    "revenue.campaign_revenue_attribution":
        "campaign_id bigint, attributed_orders bigint, attributed_revenue decimal(28,2)",
    "revenue.company_revenue_monthly":
        "month date, shop_revenue decimal(28,2), course_revenue decimal(28,2), "
        "subscription_revenue decimal(28,2), total_revenue decimal(28,2)",
    "revenue.customer_rfm_scores":
        "customer_id bigint, last_order_date date, order_count bigint, "
        "revenue decimal(28,2), recency_score int, frequency_score int, monetary_score int",
    "revenue.mrr_movements_monthly":
        "month date, opening_mrr decimal(28,2), new_mrr decimal(28,2), "
        "reactivated_mrr decimal(28,2), expansion_mrr decimal(28,2), "
        "contraction_mrr decimal(28,2), churned_mrr decimal(28,2), "
        "closing_mrr decimal(28,2)",
    "revenue.rep_quota_attainment":
        "rep_id bigint, quarter_start date, region string, completed_sales decimal(28,2), "
        "quota_amount decimal(18,2), attainment_pct decimal(28,2), "
        "region_median_sales decimal(28,2)",
    "revenue.signup_purchase_journey":
        "signup_month date, signups bigint, viewed bigint, added_to_cart bigint, "
        "purchased bigint, purchase_rate_pct decimal(10,2)",
    "rollups.campaign_daily_rollup":
        "campaign_id bigint, activity_date date, clicks bigint, conversions bigint",
    "rollups.daily_sales_rollup":
        "order_date date, order_count bigint, daily_revenue decimal(28,2)",
    "rollups.monthly_sales_rollup":
        "sales_month date, order_count bigint, monthly_revenue decimal(28,2)",
    "sales.above_avg_order":
        "order_id bigint, customer_id bigint, order_date date, order_amount decimal(18,2)",
    "sales.case_tiering":
        "order_id bigint, order_amount decimal(18,2), order_tier string",
    "sales.day_range_filter":
        "order_id bigint, customer_id bigint, created_at timestamp_ntz",
    "sales.invoice_duplicates":
        "invoice_number bigint, order_count bigint, order_ids array<bigint>",
    "sales.latest_per_group_with_ties":
        "customer_id bigint, order_id bigint, order_date date, total_amount decimal(18,2)",
    "sales.monthly_revenue":
        "sales_year bigint, sales_month bigint, total_orders bigint, "
        "monthly_revenue decimal(28,2)",
    "sales.period_growth":
        "sales_month date, monthly_revenue decimal(28,2), prev_month_revenue decimal(28,2), "
        "mom_growth_pct decimal(10,2)",
    "sales.pivot_revenue_by_region":
        "order_year bigint, us_revenue decimal(28,2), eu_revenue decimal(28,2), "
        "asia_revenue decimal(28,2)",
    "sales.pivot_revenue_by_status":
        "customer_id bigint, completed_revenue decimal(28,2), "
        "cancelled_revenue decimal(28,2), returned_revenue decimal(28,2)",
    "sales.repeat_purchase_rate_by_region":
        "region string, customer_count bigint, buyers bigint, repeat_buyers bigint, "
        "repeat_rate_pct decimal(10,2)",
    "sales.running_total":
        "order_id bigint, order_date date, order_amount decimal(18,2), "
        "running_total_revenue decimal(28,2)",
    "sales.running_total_in_period":
        "sale_date date, daily_revenue decimal(28,2), running_total_revenue decimal(28,2)",
    "sales.running_total_sorted":
        "sale_date date, daily_revenue decimal(28,2), running_total_revenue decimal(28,2)",
    "sales.scaled_threshold_filter":
        "order_id bigint, customer_id bigint, order_subtotal decimal(18,2)",
    "sales.sequence_gaps":
        "missing_after_invoice_number bigint, next_actual_invoice_number bigint",
    "sales.sequence_islands":
        "island_start bigint, island_end bigint, island_length bigint",
    "sales.store_month_report":
        "store_id bigint, sales_month date, order_count bigint, revenue decimal(28,2), "
        "prev_revenue decimal(28,2), growth_pct decimal(10,2)",
    "sales.top_n_per_group":
        "region string, rep_id bigint, rep_name string, total_sales decimal(28,2)",
    "sales.unpivot_ratings":
        "survey_id bigint, customer_id bigint, feedback_category string, rating int",
    "subscriptions.subscription_monthly_metrics":
        "month date, started bigint, ended bigint, active_paid_at_end bigint, "
        "mrr decimal(28,2)",
}

#: Sort keys; a minus stands for descending order.
ORDER = {
    "sales.above_avg_order": "-order_amount order_id",
    "catalog.above_avg_price": "-unit_price product_id",
    "people.above_group_avg": "job_title -salary emp_id",
    "sales.case_tiering": "-order_amount order_id",
    "growth.conversion_by_source": "-conversion_rate_pct source",
    "customers.cte_high_spenders": "-total_spent customer_id",
    "people.filter_project_sort": "-salary employee_id",
    "ledger.filtered_sum_having": "-total_completed_amount account_id",
    "people.group_count_avg": "-avg_salary",
    "people.group_having_count": "-total_payroll",
    "customers.inner_join": "-order_date order_id",
    "sales.latest_per_group_with_ties": "customer_id order_id",
    "layouts.layout_orders_by_store": "-created_at order_id",
    "layouts.layout_users_recent": "-created_at customer_id",
    "catalog.left_join_net_revenue": "-total_revenue course_id",
    "customers.left_join_unmatched": "customer_id",
    "people.manager_lookup_salary": "emp_id",
    "people.manager_lookup_titles": "employee_id",
    "sales.monthly_revenue": "-sales_year -sales_month",
    "ledger.multi_condition_having": "-total_volume",
    "customers.multi_table_join": "order_id",
    "catalog.net_revenue_zero_unmatched": "-total_revenue course_id",
    "growth.paid_conversion_by_channel": "-conversion_rate_pct channel",
    "sales.pivot_revenue_by_region": "order_year",
    "sales.pivot_revenue_by_status": "-completed_revenue customer_id",
    "people.recursive_hierarchy": "hierarchy_level emp_id",
    "people.row_number_dense_rank": "department_id row_num",
    "sales.running_total_in_period": "sale_date",
    "sales.running_total_sorted": "sale_date",
    "customers.semi_join_exists": "customer_id",
    "customers.string_normalize": "full_name_uppercase customer_id",
    "media.top_aggregate_per_group": "user_id",
    "sales.top_n_per_group": "region -total_sales",
    "customers.union_all_tagged": "customer_id",
    "sales.unpivot_ratings": "survey_id feedback_category",
}


def _run(spark, data_root, job):
    module, name = job.split(".")
    function = getattr(importlib.import_module(f"siftwork.plans.{module}"), name)
    return function(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("job", COLUMNS)
def test_columns_and_types(spark, data_root, job):
    got = _run(spark, data_root, job).schema
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in got) == COLUMNS[job]


@pytest.mark.parametrize("job", ORDER)
def test_rows_come_in_order(spark, data_root, job):
    keys = [(k.lstrip("-"), -1 if k[0] == "-" else 1) for k in ORDER[job].split()]
    df = _run(spark, data_root, job)
    assert "Sort [" in df._jdf.queryExecution().optimizedPlan().toString().split("\n+-")[0] or df.isEmpty()
    rows = df.collect()
    for before, after in zip(rows, rows[1:]):
        for name, way in keys:
            a, b = before[name], after[name]
            if a is None or b is None:  # where nulls go differs by job
                break
            if a != b:
                assert (a < b) == (way > 0), (name, a, b)
                break
