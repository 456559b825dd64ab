"""Every exact query against its specification SQL, run by DuckDB over the same tables."""

import os

import pytest

from strata.plans import audits, baskets, bronze, changes, deliveries, dependencies, gold, history, known_costs, lasting_keys, mistyped_ids, reports, silver, warehouse
from strata.sources import extracts
from tests.compare import assert_same_rows

CASES = [
    (silver.silver_crm_cust_info, silver.CLEAN_CUSTOMERS_SQL),
    (silver.silver_crm_prd_info, silver.CLEAN_PRODUCTS_SQL),
    (silver.silver_crm_sales_details, silver.CLEAN_ORDER_LINES_SQL),
    (silver.silver_erp_cust_az12, silver.CLEAN_DEMOGRAPHICS_SQL),
    (silver.silver_erp_loc_a101, silver.CLEAN_LOCATIONS_SQL),
    (silver.silver_erp_px_cat_g1v2, silver.CLEAN_CATEGORIES_SQL),
    (gold.dim_customers, gold.DIM_CUSTOMERS_SQL),
    (gold.dim_products, gold.DIM_PRODUCTS_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
    (bronze.extract_rejects, extracts.EXTRACT_REJECTS_SQL),
    (bronze.load_bronze, bronze.LOAD_BRONZE_SQL),
    (warehouse.load_silver, warehouse.LOAD_SILVER_SQL),
    (warehouse.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL),
    (warehouse.publish_gold_views, warehouse.PUBLISH_GOLD_VIEWS_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (history.dim_customers_history, history.DIM_CUSTOMERS_HISTORY_SQL),
    (history.sales_at_product_version, history.SALES_AT_PRODUCT_VERSION_SQL),
    (history.restated_months, history.RESTATED_MONTHS_SQL),
    (deliveries.update_star_from_deliveries, deliveries.UPDATE_STAR_FROM_DELIVERIES_SQL),
    (deliveries.withdraw_delivery, deliveries.WITHDRAW_DELIVERY_SQL),
    (known_costs.product_costs_as_known, known_costs.PRODUCT_COSTS_AS_KNOWN_SQL),
    (changes.delivery_row_changes, changes.DELIVERY_ROW_CHANGES_SQL),
    (dependencies.column_dependencies, dependencies.COLUMN_DEPENDENCIES_SQL),
    (lasting_keys.lasting_star_keys, lasting_keys.LASTING_STAR_KEYS_SQL),
    (mistyped_ids.mistyped_erp_ids, mistyped_ids.MISTYPED_ERP_IDS_SQL),
]
CASES += [(getattr(bronze, f"bronze_{t}"), sql) for t, sql in extracts.BRONZE_SQL.items()]
for name in [
    "sales_by_product_line", "monthly_sales", "sales_by_country", "sales_by_category", "customer_sales_summary",
    "top_products_by_category", "shipping_performance", "sales_by_age_band", "sales_by_gender_and_marital_status",
    "new_customers_by_month", "order_summary", "yearly_category_growth", "gross_margin_by_category",
    "customer_cohort_sales", "repeat_purchase_rate", "rfm_segments", "sales_cube",
]:
    CASES.append((getattr(reports, name), getattr(reports, name.upper() + "_SQL")))
for name in [
    "raw_null_profile", "code_value_audit", "duplicate_customer_records", "sales_repair_audit", "sales_date_audit",
    "unmatched_fact_keys", "crm_erp_alignment", "erp_ids_without_customer", "product_version_anomalies",
    "category_orphans", "fact_reconciliation", "customer_gender_conflicts", "late_extract_batches",
]:
    CASES.append((getattr(audits, name), getattr(audits, name.upper() + "_SQL")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_specification_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
