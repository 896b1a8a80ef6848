"""Column lists, value lists and output types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
QTY = T.DecimalType(18, 4)

# Validity flags of a sales line, exactly as the POS exports them.
NOT_STORNED = "FALSE"
NOT_DELETED = "NOT_DELETED"

# Order types of delivery orders: courier delivery and pickup.
DELIVERY_ORDER_TYPES = ("Delivery by courier", "Доставка самовывоз")

# Delivery service types that form the courier and pickup channels.
COURIER = "COURIER"
PICKUP = "PICKUP"

# Courier label the POS puts on pickup orders.
PICKUP_COURIER = "Самовывоз"

# Label given to sales without a discount type ("no discount").
NO_DISCOUNT = "Без скидки"

# Measures of a sales line: revenue, discount and cost.
SALES_MEASURES = ("dish_sum_int", "discount_sum", "product_cost")

MARGIN_COLUMNS = (
    "department", "oper_day",
    "revenue", "discount", "product_cost",
    "revenue_courier", "discount_courier", "product_cost_courier",
    "revenue_pickup", "discount_pickup", "product_cost_pickup",
)
MARGIN_KEY = ("department", "oper_day")
MARGIN_TOTAL = ("revenue", "discount", "product_cost")
MARGIN_COURIER = ("revenue_courier", "discount_courier", "product_cost_courier")
MARGIN_PICKUP = ("revenue_pickup", "discount_pickup", "product_cost_pickup")

# The fourteen order fields of the CRM report, in report order.
CRM_DIMENSIONS = (
    "close_time", "delivery_close_time", "delivery_customer_name", "delivery_phone",
    "delivery_customer_phone", "order_num", "table_num", "department", "banquet",
    "delivery_service_type", "order_discount_type", "delivery_email", "pay_types_combo",
    "origin_name",
)
CRM_KEY = ("close_time", "department", "order_num", "pay_types_combo")
CRM_COLUMNS = (
    "close_time", "department", "order_num", "pay_types_combo", "banquet",
    "delivery_close_time", "delivery_customer_name", "delivery_phone",
    "delivery_customer_phone", "delivery_email", "delivery_service_type", "table_num",
    "order_discount_type", "origin_name", "dish_sum_int", "discount_sum", "product_cost",
)

# The seventeen columns of a delivery record, in report order.
DELIVERY_FIELDS = (
    "delivery_cooking_finish_time", "open_time", "delivery_print_time", "delivery_send_time",
    "delivery_actual_time", "delivery_close_time", "delivery_expected_time", "open_date",
    "delivery_source_key", "delivery_comment", "department", "delivery_region",
    "delivery_number", "delivery_customer_name", "delivery_phone", "delivery_address",
    "delivery_courier",
)
DELIVERY_KEY = ("department", "delivery_cooking_finish_time", "delivery_number")
# Columns the first load of a delivery fixes for good.
DELIVERY_FIRST_ONLY = ("open_time", "open_date", "delivery_region")
DELIVERY_COLUMNS = (
    "department", "delivery_cooking_finish_time", "delivery_number", "open_time", "open_date",
    "delivery_print_time", "delivery_send_time", "delivery_actual_time", "delivery_close_time",
    "delivery_expected_time", "delivery_source_key", "delivery_comment", "delivery_region",
    "delivery_customer_name", "delivery_phone", "delivery_address", "delivery_courier",
)

# Payroll sheet cells by position: day, four payroll columns, department, two ad columns.
PAYROLL_AMOUNTS = {
    1: "fot_povar", 2: "fot_kur", 3: "fot_ofis", 4: "fot_uborsh",
    6: "reklama_budget", 7: "fot_reklamy",
}
PAYROLL_DAY_CELL = 0
PAYROLL_DEPARTMENT_CELL = 5
PAYROLL_COLUMNS = (
    "department", "oper_day", "fot_povar", "fot_kur", "fot_ofis", "fot_uborsh",
    "reklama_budget", "fot_reklamy",
)

STOCK_COLUMNS = (
    "department", "product_num", "document", "transaction_type", "oper_day",
    "product_name", "product_type", "measure_unit", "turnover",
)
# Candidate names of the quantity column of a stored stock table, in order of preference.
STOCK_QUANTITY_CANDIDATES = ("turnover", "store_in_out", "amount_store_in_out", "amount")

BALANCE_COLUMNS = (
    "department", "product_num", "product_name", "snapshot_day", "production_day", "qty_closing",
)
DISCREPANCY_COLUMNS = (
    "department", "product_num", "product_name", "anchor_day", "production_day",
    "plan_qty", "fact_qty", "diff_qty",
)
