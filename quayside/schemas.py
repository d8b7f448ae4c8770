"""Declared schemas, column widths and the labels the audit trail uses.

Landing tables are all text so that ingestion never fails on a bad value;
types arrive in staging. Label texts are stored in the audit tables and read
by dashboards, so they are fixed values.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Landing: raw feed columns as delivered, plus the delivery batch and arrival time.
LANDING_CUSTOMERS = T.StructType([
    T.StructField("raw_customer_id", S), T.StructField("raw_name", S),
    T.StructField("raw_phone", S), T.StructField("raw_email", S),
    T.StructField("raw_country", S),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
LANDING_PRODUCTS = T.StructType([
    T.StructField("raw_product_id", S), T.StructField("raw_product_name", S),
    T.StructField("raw_category", S), T.StructField("raw_price", S),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
LANDING_SALES = T.StructType([
    T.StructField("raw_order_id", S), T.StructField("raw_customer_id", S),
    T.StructField("raw_product_id", S), T.StructField("raw_sale_date", S),
    T.StructField("raw_quantity", S), T.StructField("raw_price", S),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

QUALITY_ISSUES = T.StructType([
    T.StructField("issue_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("table_name", S),
    T.StructField("record_id", S),
    T.StructField("rule_violated", S),
    T.StructField("bad_value", S),
    T.StructField("detected_date", T.TimestampNTZType()),
])
RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("procedure_name", S),
    T.StructField("status", S),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])
ERROR_LOG = T.StructType([
    T.StructField("error_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("error_type", S),
    T.StructField("error_message", S),
    T.StructField("table_name", S),
    T.StructField("record_id", S),
    T.StructField("log_time", T.TimestampNTZType()),
])
STAGED_SALES = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("source_customer_id", T.IntegerType()),
    T.StructField("customer_name", S), T.StructField("phone", S),
    T.StructField("email", S), T.StructField("country", S),
    T.StructField("is_active", T.BooleanType()),
])
DIM_PRODUCT = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("source_product_id", T.IntegerType()),
    T.StructField("product_name", S), T.StructField("category", S),
    T.StructField("standard_price", T.DecimalType(18, 2)),
])
FACT_SALES = T.StructType([
    T.StructField("sales_key", T.LongType()),
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("profit", T.DecimalType(18, 2)),
])
MONTHLY_TOTALS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("issues", T.LongType()),
    T.StructField("customers", T.BinaryType()),
    T.StructField("last_sales_key", T.LongType()),
    T.StructField("last_issue_id", T.LongType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("calendar_year", T.IntegerType()),
    T.StructField("calendar_quarter", T.IntegerType()),
    T.StructField("month_number_of_year", T.IntegerType()),
    T.StructField("month_name", S),
])

MONEY = T.DecimalType(18, 2)

# Audited staging table names, as stored in quality_issues.table_name.
STG_CUSTOMERS = "stg_Customers"
STG_PRODUCTS = "stg_Products"
STG_SALES = "stg_Sales"

# Rule labels, as stored in quality_issues.rule_violated.
RULE_EMAIL = "Missing or Invalid Email"
RULE_PHONE = "Invalid Phone Length"
RULE_DUPLICATE_NAME = "Duplicate Customer Name Identity"
RULE_TOO_LONG = "Value Too Long"
RULE_MISSING_CATEGORY = "Missing Category"
RULE_INVALID_PRICE = "Invalid Price"
RULE_INVALID_QUANTITY = "Invalid Quantity"
RULE_FUTURE_DATE = "Future Sale Date"
RULE_ORPHAN_CUSTOMER = "Orphan Customer"
RULE_UNKNOWN_PRODUCT = "Unknown Product"
RULE_DATE_NOT_IN_CALENDAR = "Date Not In Calendar"
# Reasons given to quarantined rows whose id did not parse.
REASON_UNPARSED_ID = "Unparsed Id"
REASON_UNPARSED_ORDER_ID = "Unparsed Order Id"
REASON_REVENUE_TOO_LARGE = "Revenue Too Large"

# Staging column widths (characters) enforced by the 'Value Too Long' rule.
CUSTOMER_WIDTHS = {"clean_name": 150, "clean_phone": 50, "clean_email": 150, "country": 100}
PRODUCT_WIDTHS = {"clean_product_name": 150, "category": 100}

# Load procedure names, as stored in run_events.procedure_name.
PROC_CUSTOMERS = "usp_Load_Customers"
PROC_RELOAD_CUSTOMERS = "reload_corrected_customers"
PROC_PRODUCTS = "usp_Load_Products"
PROC_SALES = "usp_Load_Sales"
PROC_REFRESH = "usp_Refresh_DataWarehouse"

STATUS_RUNNING = "RUNNING"
STATUS_SUCCESS = "SUCCESS"
STATUS_FAILED = "FAILED"

# Customer value tiers by lifetime value.
TIER_1 = "Tier 1 (Enterprise)"
TIER_2 = "Tier 2 (Mid-Market)"
TIER_3 = "Tier 3 (SMB)"

# Health-count labels.
HEALTH_FACTS = "FactSales Count"
HEALTH_CUSTOMERS = "DimCustomer Count"
HEALTH_PRODUCTS = "DimProduct Count"
HEALTH_ISSUES = "Logged DQ Violations"
