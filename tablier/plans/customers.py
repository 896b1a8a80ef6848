"""Customer views of the sales lines, keyed by the digits of the delivery phone.

One placeholder phone stands on a large share of all lines, so every plan
here keeps that key from concentrating raw rows in one task: lines are first
reduced per order (a uniform key), and only then grouped by phone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablier.functions.cleaning import blank_to_null, phone_digits, strip_ws
from tablier.functions.predicates import valid_sales_condition
from tablier.plans.sales import counted_lines
from tablier.schemas import MONEY
from tablier.session import checkpoint_dir

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2026, 1, 1)


def phone_lines(lines: DataFrame, department: str | None) -> DataFrame:
    """Valid lines that have a phone; ``department`` as in ``counted_lines``."""
    counted = counted_lines(lines, department=department)
    return counted.select(
        phone_digits("delivery_phone").alias("phone"), "order_id", "line_id", "department", "open_date", "dish_sum_int"
    ).where(F.col("phone").isNotNull())


def customer_summary(lines: DataFrame) -> DataFrame:
    """One row per phone: orders, revenue, first and last day, restaurants used."""
    p = phone_lines(lines, department=None).repartition("order_id")
    per_line = p.groupBy("phone", "order_id", "department", "line_id").agg(
        F.any_value("open_date").alias("open_date"), F.any_value("dish_sum_int").alias("dish_sum_int")
    )
    per_order = per_line.groupBy("phone", "order_id", "department").agg(
        F.sum(F.coalesce(F.col("dish_sum_int"), F.lit(0))).alias("revenue"),
        F.min("open_date").alias("first_day"), F.max("open_date").alias("last_day"),
    )
    return per_order.groupBy("phone").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.count_distinct("department").alias("departments"),
    )


def new_customers_monthly(lines: DataFrame) -> DataFrame:
    """Per restaurant and month: customers, and those ordering for the first time anywhere."""
    p = phone_lines(lines, department="nonempty")
    cells = p.groupBy("department", F.trunc("open_date", "month").alias("month"), "phone").agg(
        F.min("open_date").alias("__first_here")
    )
    first = cells.groupBy("phone").agg(F.trunc(F.min("__first_here"), "month").alias("__first_month"))
    joined = cells.join(first, "phone")
    return joined.groupBy("department", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("__first_month") == F.col("month"), 1)).alias("new_customers"),
    )


def approx_distinct_customers_daily(lines: DataFrame, start=YEAR_START, end=YEAR_END, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct phones per restaurant and day (HyperLogLog++, relative error ``rsd``).

    Each partition keeps a fixed-size sketch per group and sketches merge
    across the shuffle, so memory does not grow with the number of phones.
    """
    counted = counted_lines(lines, start, end)
    p = counted.select("department", "open_date", phone_digits("delivery_phone").alias("phone")).where(F.col("phone").isNotNull())
    return p.groupBy("department", "open_date").agg(F.approx_count_distinct("phone", rsd).cast("double").alias("customers_est"))


def order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate median and p90 of order value per restaurant.

    ``orders`` is the order-totals table; orders with no valid line or no
    restaurant are left out. The values returned are order values.
    """
    o = orders.where((F.col("valid_lines") > 0) & F.col("department").isNotNull())
    q = o.groupBy("department").agg(
        F.count(F.lit(1)).alias("orders"), F.percentile_approx("revenue", [0.5, 0.9], accuracy).alias("__q")
    )
    return q.select("department", "orders", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90"))


def _contact_lines(lines: DataFrame) -> DataFrame:
    """Valid lines that carry a phone or an e-mail."""
    known = F.coalesce("delivery_phone", "delivery_customer_phone", "delivery_email").isNotNull()
    return lines.where(valid_sales_condition() & known)


def identifiers(lines: DataFrame, max_names: int = 20) -> DataFrame:
    """Phone and e-mail identifiers per order of valid delivery lines, placeholders removed.

    A placeholder is an identifier seen on lines with more than ``max_names``
    distinct customer names.
    """
    d = _contact_lines(lines)
    email = F.lower(strip_ws("delivery_email"))
    ids = F.array(
        F.struct(phone_digits("delivery_phone").alias("identifier"), F.lit("phone").alias("kind")),
        F.struct(phone_digits("delivery_customer_phone").alias("identifier"), F.lit("phone").alias("kind")),
        F.struct(F.when(email != "", email).alias("identifier"), F.lit("email").alias("kind")),
    )
    exploded = d.select("order_id", "delivery_customer_name", F.explode(ids).alias("__i")).select(
        "order_id", "delivery_customer_name", "__i.identifier", "__i.kind"
    ).where(F.col("identifier").isNotNull())
    names = exploded.groupBy("identifier").agg(F.count_distinct("delivery_customer_name").alias("__names"))
    placeholders = names.where(F.col("__names") > max_names).select("identifier")
    kept = exploded.join(placeholders, "identifier", "left_anti")
    return kept.select("order_id", "identifier", "kind").distinct()


def identity_groups(spark: SparkSession, lines: DataFrame, max_names: int = 20) -> DataFrame:
    """Connected components of identifiers that share delivery orders.

    Each order links its identifiers to the order's least identifier (a star,
    never all pairs). Components come from iterative minimum-label
    propagation over those links with pointer jumping, so the number of
    rounds grows with the logarithm of the longest chain of links; every
    round is checkpointed to the shared
    checkpoint folder, which keeps the plan short and survives lost executors.
    ``group_id`` is the least identifier of the component.
    """
    checkpoint_dir(spark)
    return _linked(identifiers(lines, max_names).checkpoint())


def _linked(ids: DataFrame) -> DataFrame:
    """Groups of the identifiers that ``identifiers`` gave, stored beforehand."""
    hub = ids.groupBy("order_id").agg(F.min("identifier").alias("hub"))
    links = ids.join(hub, "order_id").where(F.col("identifier") != F.col("hub")).select(
        F.col("identifier").alias("a"), F.col("hub").alias("b")
    ).distinct()
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    vertices = ids.select("identifier", "kind").distinct()
    labels = vertices.select(F.col("identifier").alias("v"), F.col("identifier").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels, edges.b == labels.v).groupBy(edges.a.alias("v")).agg(F.min("label").alias("offer"))
        stepped = labels.join(offered, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        # Pointer jumping: take the label of one's label too, which halves
        # the remaining depth each round instead of shrinking it by one.
        hop = stepped.select(F.col("v").alias("__via"), F.col("label").alias("__hop"))
        updated = stepped.join(hop, stepped.label == hop.__via, "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("__hop"), F.col("label"))).alias("label")
        )
        updated = updated.join(labels.select("v", F.col("label").alias("__old")), "v").select(
            "v", "label", (F.col("label") < F.col("__old")).alias("__moved")
        ).checkpoint()
        moved = updated.where(F.col("__moved")).limit(1).count()
        labels = updated.select("v", "label")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = vertices.join(labels, vertices.identifier == labels.v).join(sizes, "label")
    return out.select("identifier", "kind", F.col("label").alias("group_id"), "group_size")


def customer_master(lines: DataFrame, max_names: int = 20) -> DataFrame:
    """One record per customer, that is per group of linked phones and e-mails.

    An order belongs to the customer of its identifiers, with all its valid
    lines that carry a contact. Name and address are the latest that aren't
    blank, each on its own. Orders with only placeholder contacts belong to
    no one. Lines are reduced to orders before they meet their customer.
    """
    checkpoint_dir(lines.sparkSession)
    ids = identifiers(lines, max_names).checkpoint()
    # Written once: both the contacts and the orders need the groups.
    groups = _linked(ids).checkpoint()
    owner = ids.groupBy("order_id").agg(F.min("identifier").alias("identifier")).join(groups, "identifier").select("order_id", "group_id")
    latest = lambda c: F.when(blank_to_null(c).isNotNull(), F.struct("open_time", "line_id", blank_to_null(c).alias("text")))
    d = _contact_lines(lines).select(
        "order_id", "line_id", "open_date", "dish_sum_int", latest("delivery_customer_name").alias("name"), latest("delivery_address").alias("address")
    ).repartition("order_id")
    single = d.groupBy("order_id", "line_id").agg(*[F.any_value(c).alias(c) for c in ("open_date", "dish_sum_int", "name", "address")])
    orders = single.groupBy("order_id").agg(
        F.sum(F.coalesce("dish_sum_int", F.lit(0))).alias("revenue"), F.min("open_date").alias("first_day"), F.max("open_date").alias("last_day"),
        F.max("name").alias("name"), F.max("address").alias("address"),
    )
    history = orders.join(owner, "order_id").groupBy("group_id").agg(
        F.max("name").alias("name"), F.max("address").alias("address"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
    )
    of_kind = lambda kind: F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("identifier"))))
    contacts = groups.groupBy("group_id").agg(of_kind("phone").alias("phones"), of_kind("email").alias("emails"))
    return contacts.join(history, "group_id").select(
        F.col("group_id").alias("customer_id"), F.col("name.text").alias("name"), F.col("address.text").alias("address"),
        "phones", "emails", "orders", "revenue", "first_day", "last_day",
    )
