"""The monthly report, customer records, clean sales lines and the replenishment plan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablier import jobs
from tablier.plans import oracles
from tablier.plans.replenishment import replenishment_plan
from tests.oracle import compare, duck, normalize

MONTH_REPORT = """
WITH pay AS ({margin_with_payroll}), late AS ({delivery_lateness_daily}), diff AS ({discrepancy_summary}),
lines AS (
    SELECT DISTINCT department, date_trunc('month', open_date) AS month, order_id, nullif(regexp_replace(delivery_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND department <> '' AND year(open_date) = 2025
), rows AS (
    SELECT department, date_trunc('month', oper_day) AS month, revenue, product_cost, labor_cost, CASE WHEN labor_cost IS NOT NULL THEN revenue END AS paid,
           NULL AS order_id, NULL AS phone, NULL AS deliveries, NULL AS late, NULL AS counted, NULL AS mismatched FROM pay
    UNION ALL SELECT department, month, NULL, NULL, NULL, NULL, order_id, phone, NULL, NULL, NULL, NULL FROM lines
    UNION ALL SELECT department, date_trunc('month', open_date), NULL, NULL, NULL, NULL, NULL, NULL, deliveries, late, NULL, NULL FROM late WHERE year(open_date) = 2025
    UNION ALL SELECT department, date_trunc('month', anchor_day), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, batch_rows, mismatched FROM diff WHERE year(anchor_day) = 2025
)
SELECT department, CAST(month AS DATE) AS month, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue, CAST(coalesce(sum(product_cost), 0) AS DECIMAL(18,4)) AS product_cost,
       count(DISTINCT order_id) AS orders, count(DISTINCT phone) AS customers, CAST(coalesce(sum(deliveries), 0) AS BIGINT) AS deliveries, CAST(coalesce(sum(late), 0) AS BIGINT) AS late,
       CAST(coalesce(sum(counted), 0) AS BIGINT) AS counted_batches, CAST(coalesce(sum(mismatched), 0) AS BIGINT) AS mismatched,
       CAST(sum(labor_cost) AS DECIMAL(18,4)) AS labor_cost, CAST(sum(labor_cost) AS DOUBLE) / CAST(nullif(sum(paid), 0) AS DOUBLE) AS labor_share
FROM rows WHERE department <> '' GROUP BY GROUPING SETS ((department, month), (month))
"""

# Contacts and histories, given the groups of identifiers as a view.
CUSTOMERS = r"""
WITH l AS (
    SELECT DISTINCT order_id, line_id, open_time, open_date, dish_sum_int, delivery_phone, delivery_customer_phone, delivery_email,
           nullif(regexp_replace(delivery_customer_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS name, nullif(regexp_replace(delivery_address, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS address
    FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND coalesce(delivery_phone, delivery_customer_phone, delivery_email) IS NOT NULL
), o AS (
    SELECT DISTINCT order_id, group_id FROM l JOIN groups ON identifier IN (
        regexp_replace(delivery_phone, '[^0-9]', '', 'g'), regexp_replace(delivery_customer_phone, '[^0-9]', '', 'g'), lower(regexp_replace(delivery_email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
)
SELECT group_id AS customer_id, arg_max(name, (open_time, line_id)) FILTER (name IS NOT NULL) AS name, arg_max(address, (open_time, line_id)) FILTER (address IS NOT NULL) AS address,
       count(DISTINCT order_id) AS orders, CAST(sum(coalesce(dish_sum_int, 0)) AS DECIMAL(18,4)) AS revenue, min(open_date) AS first_day, max(open_date) AS last_day
FROM l JOIN o USING (order_id) GROUP BY 1
"""


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_customer_records_follow_from_their_groups(spark, request, tables):
    base = request.getfixturevalue(tables)
    groups = jobs.customer_identity_groups(spark, base).toPandas()
    records = jobs.customer_master(spark, base)
    con = duck(base)
    con.register("groups", groups)
    rows = [tuple(r) for r in records.drop("phones", "emails").collect()]
    assert normalize(rows) == normalize(con.execute(CUSTOMERS).fetchall())
    listed = records.select("customer_id", F.explode(F.concat("phones", "emails")).alias("identifier")).toPandas()
    assert set(map(tuple, listed.values)) == set(map(tuple, groups[["group_id", "identifier"]].values))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_clean_lines_and_those_set_aside_are_all_lines(spark, request, tmp_path, tables):
    base = request.getfixturevalue(tables)
    clean = jobs.sales_lines_curated(spark, base, aside_dir=str(tmp_path))
    compare(clean, oracles.sql("sales_lines_curated"), base)
    aside = spark.read.parquet(f"{tmp_path}/version=*")
    lines = spark.read.parquet(f"{base}/pos_lines.parquet")
    assert clean.count() + aside.count() == lines.select("line_id").distinct().count()
    assert aside.join(clean, "line_id").count() == 0


def test_predicted_use_beats_repeating_the_last_period(spark, sf001):
    """Judged at earlier cut-offs too, each with only what was known then."""
    moves = spark.read.parquet(f"{sf001}/stock_moves.parquet")
    for cutoff in (dt.date(2025, 9, 8), dt.date(2025, 11, 3), dt.date(2025, 12, 1)):
        plan = replenishment_plan(moves, cutoff)
        once = moves.where("turnover < 0").dropDuplicates(["move_id"])
        used = lambda first, name: once.where((F.col("oper_day") >= F.lit(first)) & (F.col("oper_day") < F.date_add(F.lit(first), 28))).groupBy("department", "product_num").agg(
            (-F.sum("turnover")).cast("double").alias(name)
        )
        judged = plan.join(used(cutoff, "real"), ["department", "product_num"], "left").join(used(cutoff - dt.timedelta(28), "last"), ["department", "product_num"], "left").fillna(0.0)
        model, repeated = judged.select(F.avg((F.col("predicted_use") - F.col("real")) ** 2), F.avg((F.col("last") - F.col("real")) ** 2)).first()
        assert model <= repeated
        assert plan.where("predicted_use < 0 OR to_order < 0 OR to_order > predicted_use").isEmpty()


def test_plan_without_earlier_use(spark):
    row = lambda k, day, qty: (k, "A", "1", day, qty)
    schema = "move_id bigint, department string, product_num string, oper_day date, turnover int"
    one = spark.createDataFrame([row(1, dt.date(2025, 11, 20), 3), row(2, dt.date(2025, 11, 21), -5), row(2, dt.date(2025, 11, 21), -5), row(3, dt.date(2025, 12, 1), 9)], schema)
    assert [(r["predicted_use"], r["on_hand"], r["to_order"]) for r in replenishment_plan(one).collect()] == [(5.0, -2, 5.0)]
    assert replenishment_plan(one.limit(0)).count() == 0
