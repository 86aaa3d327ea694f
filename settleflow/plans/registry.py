"""Catalogue of the jobs by name, for the command line and the test suite."""

from __future__ import annotations

from settleflow.plans import check_jobs as ck
from settleflow.plans import courier_jobs as cj
from settleflow.plans import customer_counts, delivery_reports, journal, key_registry, load_reports, price_audit
from settleflow.plans import flows as pl
from settleflow.plans import reports as rp
from settleflow.plans import settlement_jobs as sj
from settleflow.plans import staging_jobs as sg
from settleflow.streaming import late_payments

JOBS = {
    "courier_ledger": cj.run_courier_ledger,
    "courier_ledger_corrected": cj.run_courier_ledger_corrected,
    "courier_ledger_month": cj.run_courier_ledger_month,
    "courier_month_stats": cj.run_courier_month_stats,
    "tiered_payout": cj.run_tiered_payout,
    "monthly_rating_attach": cj.run_monthly_rating_attach,
    "fact_deliveries": cj.run_fact_deliveries,
    "delivery_quarantine": cj.run_delivery_quarantine,
    "dim_couriers_scd1": cj.run_dim_couriers_scd1,
    "dim_order_timestamps": cj.run_dim_order_timestamps,
    "dim_delivery_timestamps": cj.run_dim_delivery_timestamps,
    "role_playing_lookup": cj.run_role_playing_lookup,
    "restaurant_settlement": sj.run_restaurant_settlement,
    "restaurant_settlement_corrected": sj.run_restaurant_settlement_corrected,
    "restaurant_day_totals": sj.run_restaurant_day_totals,
    "fact_product_sales": sj.run_fact_product_sales,
    "fact_product_sales_corrected": sj.run_fact_product_sales_corrected,
    "dim_restaurants": sj.run_dim_restaurants,
    "dim_products": sj.run_dim_products,
    "dim_users": sj.run_dim_users,
    "dim_orders": sj.run_dim_orders,
    "product_key_conflicts": sj.run_product_key_conflicts,
    "dimension_lookup": sj.run_dimension_lookup,
    "required_lookup": sj.run_required_lookup,
    "snowflake_join": sj.run_snowflake_join,
    "bonus_event_quarantine": sj.run_bonus_event_quarantine,
    "json_fields": sj.run_json_fields,
    "json_unnest": sj.run_json_unnest,
    "late_order_recovery": sj.run_late_order_recovery,
    "surrogate_keys": sj.run_surrogate_keys,
    "order_payment_reconciliation": sj.run_order_payment_reconciliation,
    "check_not_null": ck.run_check_not_null,
    "check_unique": ck.run_check_unique,
    "check_values": ck.run_check_values,
    "check_references": ck.run_check_references,
    "conform_schema": ck.run_conform_schema,
    "scan_after_id": sg.run_scan_after_id,
    "scan_after_ts": sg.run_scan_after_ts,
    "document_envelope": sg.run_document_envelope,
    "stage_bonus_events": sg.run_stage_bonus_events,
    "stage_bonus_ranks": sg.run_stage_bonus_ranks,
    "stage_bonus_users": sg.run_stage_bonus_users,
    "stage_orders": sg.run_stage_orders,
    "stage_restaurants": sg.run_stage_restaurants,
    "stage_users": sg.run_stage_users,
    "stage_couriers": sg.run_stage_couriers,
    "stage_deliveries": sg.run_stage_deliveries,
    "cursor_state": sg.run_cursor_state,
    "bonus_system_sync": sg.run_bonus_system_sync,
    "order_system_sync": sg.run_order_system_sync,
    "catch_up_loads": sg.run_catch_up_loads,
    "settlement_end_to_end": pl.run_settlement_end_to_end,
    "courier_end_to_end": pl.run_courier_end_to_end,
    "day_slice": pl.run_day_slice,
    "ledger_history": rp.run_ledger_history,
    "settlement_adjustments": rp.run_settlement_adjustments,
    "order_settlement_breakdown": rp.run_order_settlement_breakdown,
    "menu_price_history": rp.run_menu_price_history,
    "loyalty_account_state": rp.run_loyalty_account_state,
    "sales_price_audit": price_audit.run_sales_price_audit,
    "settlement_journal": journal.run_settlement_journal,
    "restaurant_customer_counts": customer_counts.run_restaurant_customer_counts,
    "restaurant_delivery_times": delivery_reports.run_restaurant_delivery_times,
    "delivery_page_load": delivery_reports.run_delivery_page_load,
    "key_registry": key_registry.run_key_registry,
    "load_fault_report": load_reports.run_load_fault_report,
    "outbox_backfill": load_reports.run_outbox_backfill,
    "stream_late_payments": late_payments.run_stream_late_payments,
}
