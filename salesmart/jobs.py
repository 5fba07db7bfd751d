"""Job registry, grouped by subject. A job takes a session and locations and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from salesmart.plans.changes import history, incremental, merging, restatement
from salesmart.plans.marts import monthly, sales
from salesmart.plans.models import (
    categories,
    delivery,
    forecast,
    recommendations,
    segments,
)
from salesmart.plans.quality import (
    duplicates,
    exports,
    integrity,
    reconciliation,
    smoke,
)
from salesmart.plans.reports import customers, products, revenue, shipping, staff
from salesmart.plans.sketches import estimates, screening
from salesmart.plans.staging import batches, late, losses, quarantine, relational
from salesmart.plans.warehouse import daily, drills, star
from salesmart.streaming import continuous, live_marts, loading, matching, monitoring

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: Mapping[str, Sequence[Job]] = {
    "The daily run": (
        daily.run_daily,
        daily.daily_elt_run,
        drills.daily_elt_resume,
        drills.stage_overlapping_runs,
        smoke.word_count,
    ),
    "Staging": (
        batches.stage_exports,
        batches.stage_source_batches,
        batches.stage_orders_insert_new,
        batches.stage_order_details_insert_new,
        batches.stage_territory_assignments,
        late.stage_landed_by,
        late.stage_late_records,
        quarantine.stage_with_quarantine,
        quarantine.quarantine_retry,
        losses.records_to_resend,
        relational.stage_into_database,
        relational.extract_table,
    ),
    "Marts": (
        monthly.supplier_monthly_revenue,
        monthly.top_selling_category,
        monthly.top_employee_by_revenue,
        monthly.publish_monthly_marts,
        monthly.employee_monthly_rank,
        monthly.preview_supplier_revenue,
        sales.order_line_revenue,
    ),
    "Star schema and warehouse": (
        star.publish_star_schema,
        star.publish_output,
        star.export_employees_csv,
        star.load_warehouse_table,
        star.warehouse_truncate_load,
        star.warehouse_detected_types,
    ),
    "Checks of the exports": (
        exports.read_orders_csv,
        exports.export_completeness,
        exports.source_missing_values,
        exports.detect_csv_schema,
        exports.source_type_violations,
        exports.source_primary_key_violations,
        exports.skipped_changes_audit,
    ),
    "Checks of the staged tables and marts": (
        integrity.foreign_key_orphans,
        integrity.unreferenced_rows,
        integrity.double_counted_lines,
        integrity.line_price_outliers,
        duplicates.customer_name_matches,
        duplicates.customer_duplicate_groups,
        reconciliation.mart_reconciliation,
        reconciliation.vanished_winners,
    ),
    "Changes and corrections": (
        merging.orders_upsert,
        merging.order_details_apply_corrections,
        history.customer_history,
        history.line_list_price_as_of,
        incremental.supplier_revenue_incremental,
        restatement.top_employee_restatement,
        restatement.fact_month_backfill,
    ),
    "Reports": (
        revenue.revenue_rollup,
        revenue.supplier_revenue_trend,
        revenue.region_monthly_revenue,
        revenue.price_waterfall,
        revenue.discount_response,
        products.top_products_per_category,
        products.product_stock_cover,
        products.product_abc,
        products.products_bought_together,
        products.frequent_product_sets,
        customers.top_customer_per_country,
        customers.customer_rfm,
        customers.customer_cohorts,
        shipping.shipper_performance,
        shipping.open_order_backlog,
        shipping.freight_allocation,
        staff.employee_reporting_chain,
        staff.manager_team_revenue,
    ),
    "Estimates and samples": (
        estimates.approx_rolling_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_keys,
        estimates.approx_column_profile,
        screening.approx_staged_key_filter,
        screening.order_audit_sample,
    ),
    "Models": (
        forecast.category_revenue_forecast,
        delivery.late_shipment_risk,
        delivery.freight_estimate,
        segments.customer_segments,
        recommendations.product_recommendations,
        categories.product_category_suggestion,
    ),
    "Streams": (
        continuous.follow_stream,
        loading.stream_stage_orders,
        loading.stream_products_upsert,
        live_marts.stream_supplier_monthly_revenue,
        live_marts.stream_top_category,
        matching.stream_match_lines_to_orders,
        monitoring.stream_intake_monitor,
        monitoring.stream_overdue_orders,
    ),
}
JOBS: Mapping[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
