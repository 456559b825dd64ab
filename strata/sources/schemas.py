"""Fixed schemas of the raw (bronze), clean (silver) and star (gold) tables.

Schemas are declared, never inferred. Raw tables mirror the source files
column for column; clean tables add a load timestamp, the product category
id and parsed order-line dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

BRONZE_DDL = {
    "crm_cust_info": "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id int, prd_key string, prd_nm string, prd_cost decimal(10,2), prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"] + ", dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost decimal(10,2), "
    "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz, dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "dwh_create_date timestamp_ntz",
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"] + ", dwh_create_date timestamp_ntz",
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"] + ", dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"] + ", dwh_create_date timestamp_ntz",
}

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id int, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, birth_date date, create_date date",
    "dim_products": "product_key bigint, product_id int, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, cost decimal(10,2), "
    "product_line string, start_date timestamp_ntz",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales int, quantity int, price int",
}

#: The fact with one row for a line and a run of its customer's keys (see `strata.plans.gold.fact_lines`).
FACT_LINES_DDL = GOLD_DDL["fact_sales"].replace("customer_key bigint", "first_customer_key bigint, customer_keys int")


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a 'name type, ...' list, without needing a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


@dataclass(frozen=True)
class SourceFile:
    """One delivered extract file: its path inside a delivery and its field layout.

    kinds: 'int', 'text', 'date', 'decimal' (decimal(10,2)), 'timestamp'.
    """

    path: str
    table: str
    kinds: tuple[str, ...]
    text_limits: tuple[int, ...]

    @property
    def columns(self) -> list[str]:
        return column_names(BRONZE_DDL[self.table])


# Delivery layout: the six files in load order, their raw tables and field kinds.
SOURCE_FILES = (
    SourceFile("source_crm/cust_info.csv", "crm_cust_info",
               ("int", "text", "text", "text", "text", "text", "date"), (0, 50, 50, 50, 50, 50, 0)),
    SourceFile("source_crm/prd_info.csv", "crm_prd_info",
               ("int", "text", "text", "decimal", "text", "timestamp", "timestamp"), (0, 50, 50, 0, 50, 0, 0)),
    SourceFile("source_crm/sales_details.csv", "crm_sales_details",
               ("text", "text", "int", "int", "int", "int", "int", "int", "int"), (50, 50, 0, 0, 0, 0, 0, 0, 0)),
    SourceFile("source_erp/cust_az12.csv", "erp_cust_az12", ("text", "date", "text"), (50, 0, 10)),
    SourceFile("source_erp/loc_a101.csv", "erp_loc_a101", ("text", "text"), (50, 50)),
    SourceFile("source_erp/px_cat_g1v2.csv", "erp_px_cat_g1v2", ("text", "text", "text", "text"), (50, 50, 50, 50)),
)

SOURCE_BY_TABLE = {s.table: s for s in SOURCE_FILES}
SOURCE_BY_PATH = {s.path: s for s in SOURCE_FILES}
