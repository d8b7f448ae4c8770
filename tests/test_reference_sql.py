"""Each job against its DuckDB reference query, as multisets, on the sf0.01 tables."""

import pytest

from compare import diff, duck, duck_rows, spark_rows, tables_dir
from quayside.plans import feeds, quality, reference_sql, runs, star, upkeep, warehouse_jobs

JOBS = {
    "stage_customers": feeds.stage_customers_job,
    "stage_products": feeds.stage_products_job,
    "stage_sales": feeds.stage_sales_job,
    "landing_column_profile": feeds.landing_column_profile,
    "repeated_landing_rows": feeds.repeated_landing_rows,
    "late_sales_by_batch": feeds.late_sales_by_batch,
    "feed_volume_by_batch": feeds.feed_volume_by_batch,
    "country_spelling_map": feeds.country_spelling_map,
    "phone_format_profile": feeds.phone_format_profile,
    "ignored_customer_changes": feeds.ignored_customer_changes,
    "product_rule_hits": quality.product_rule_hits,
    "sales_rule_hits": quality.sales_rule_hits,
    "overlong_values": quality.overlong_values,
    "sales_quarantine": quality.sales_quarantine,
    "rejected_sales_value": quality.rejected_sales_value,
    "sales_rejection_rate_by_batch": quality.sales_rejection_rate_by_batch,
    "orphan_customer_ids": quality.orphan_customer_ids,
    "unknown_product_ids": quality.unknown_product_ids,
    "product_quarantine": quality.product_quarantine,
    "quality_summary": quality.quality_summary,
    "total_issues_by_rule": quality.total_issues_by_rule,
    "issue_detail": quality.issue_detail,
    "null_record_id_issues": quality.null_record_id_issues,
    "repeat_offender_records": quality.repeat_offender_records,
    "top_bad_values_by_rule": quality.top_bad_values_by_rule,
    "run_log": runs.run_log,
    "interrupted_runs": runs.interrupted_runs,
    "run_stats_by_procedure": runs.run_stats_by_procedure,
    "run_failure_rate_by_month": runs.run_failure_rate_by_month,
    "product_performance": star.product_performance,
    "health_counts": star.health_counts,
    "revenue_by_category_month": star.revenue_by_category_month,
    "revenue_by_country_quarter": star.revenue_by_country_quarter,
    "profit_margin_by_category": star.profit_margin_by_category,
    "order_summary": star.order_summary,
    "customer_purchase_span": star.customer_purchase_span,
    "fact_foreign_key_check": star.fact_foreign_key_check,
    "repeated_source_ids": star.repeated_source_ids,
    "product_name_variant_groups": star.product_name_variant_groups,
    "total_revenue": star.total_revenue,
    "data_health_index": star.data_health_index,
    "data_health_index_by_month": star.data_health_index_by_month,
    "issue_mom_variance": star.issue_mom_variance,
    "issue_mom_variance_by_rule": star.issue_mom_variance_by_rule,
    "monthly_revenue_mom": star.monthly_revenue_mom,
    "rolling_revenue_30d": star.rolling_revenue_30d,
    "rolling_revenue_30d_by_category": star.rolling_revenue_30d_by_category,
    "cohort_ltv": star.cohort_ltv,
    "customer_base_by_month": star.customer_base_by_month,
    "active_customers_30d": star.active_customers_30d,
    "customer_lifetime_curve": star.customer_lifetime_curve,
    "repartition_warehouse": upkeep.repartition_warehouse_job,
    "load_products": warehouse_jobs.load_products_job,
    "load_sales": warehouse_jobs.load_sales_job,
}


def _sql_or_skip(name: str) -> str:
    try:
        return reference_sql(name)
    except FileNotFoundError:
        pytest.skip(f"no reference SQL for {name}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    sql = _sql_or_skip(name)
    folder = tables_dir(scale)
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)
