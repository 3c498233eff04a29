"""Conversion reports: purchase funnel, cart abandonment and order attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    countDistinct,
    expr,
    when,
)

from tagloom.functions.columns import evaluate_once
from tagloom.functions.numbers import integer_divide
from tagloom.functions.urls import extract_host
from tagloom.operators.actions import (
    CART_ADDITION,
    ORDER,
    PRODUCT_VIEW,
    filter_timeline_actions,
)
from tagloom.operators.lookup import Lookup
from tagloom.operators.timeline import with_nearest
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import SECONDS_PER_DAY
from tagloom.sinks.text import write_lists
from tagloom.workspace import materialize


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each advertiser's users at each sequential funnel step: product view, cart, order."""
    actions = filter_timeline_actions(
        Warehouse(spark, data_dir).actions("uid", "sid", "event_time", "action_type")
    )
    # Pre-aggregate by hour (at most 3600 cart times) so even the busiest user has few, small rows.
    hourly_activity = actions.groupBy(
        "uid", "sid", integer_divide("event_time", 3600)
    ).agg(
        F.min(_event_time_for(PRODUCT_VIEW)).alias("first_view"),
        collect_set(_event_time_for(CART_ADDITION)).alias("cart_times"),
        F.max(_event_time_for(ORDER)).alias("last_order"),
    )
    user_funnels = (
        hourly_activity.withColumn(
            "first_view", F.min("first_view").over(Window.partitionBy("uid", "sid"))
        )
        .groupBy("uid", "sid", "first_view")
        .agg(
            expr(
                "min(array_min(filter(cart_times, cart -> cart >= first_view))) AS first_cart"
            ),
            F.max("last_order").alias("last_order"),
        )
    )
    return user_funnels.groupBy("sid").agg(
        count("*").alias("visitors"),
        count("first_view").alias("viewers"),
        count("first_cart").alias("carters"),
        expr("count_if(last_order >= first_cart) AS buyers"),
    )


def cart_abandoners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each advertiser's retargeting list: products added to the cart with no later order.

    ``views`` counts the distinct seconds in which the user viewed the product.
    """
    warehouse = Warehouse(spark, data_dir)
    actions = filter_timeline_actions(
        warehouse.actions("uid", "sid", "page", "event_time", "action_type")
    )
    funnel_actions = materialize(
        actions.filter(col("action_type").isin(PRODUCT_VIEW, CART_ADDITION, ORDER))
    )
    orders = funnel_actions.filter(col("action_type") == ORDER).groupBy("uid", "sid")
    last_order_lookup = Lookup(
        orders.agg(F.max("event_time").alias("last_order")), ["uid", "sid"]
    )
    products = funnel_actions.groupBy("sid", "uid", "page").agg(
        F.max(_event_time_for(CART_ADDITION)).alias("last_added"),
        countDistinct(_event_time_for(PRODUCT_VIEW)).alias("views"),
    )
    abandoned = materialize(
        last_order_lookup.join(
            products.filter("page <> '' AND last_added IS NOT NULL"), "left"
        )
        .filter("last_order IS NULL OR last_order < last_added")
        .select(*products.columns)
    )
    write_lists(abandoned, "sid", warehouse.output(out_dir, "abandoned_carts"))
    return abandoned


def order_attribution(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Attribute each order to the last external referrer within ``window_days`` (last touch).

    A touch is any action whose referrer host differs from its page host, including the order
    itself. Unattributed orders have a null ``ref_host``.
    """
    columns = ("uid", "sid", "event_time", "action_type", "url", "ref")
    actions = (
        filter_timeline_actions(Warehouse(spark, data_dir).actions(*columns))
        .withColumn("ref_host", evaluate_once(extract_host("ref")))
        .withColumn("host", evaluate_once(extract_host("url")))
    )
    is_touch = "host <> '' AND ref_host NOT IN ('', host)"
    events = (
        actions.filter(f"action_type = {ORDER} OR {is_touch}")
        .groupBy("uid", "sid", "event_time")
        .agg(
            expr(f"min(ref_host) FILTER (WHERE {is_touch}) AS sender"),
            bool_or(col("action_type") == ORDER).alias("is_order"),
        )
    )
    attributed = with_nearest(
        events, ["uid", "sid"], col("sender"), -window_days * SECONDS_PER_DAY
    )
    return attributed.filter("is_order").selectExpr(
        "uid",
        "sid",
        "event_time AS order_time",
        "nearest.value AS ref_host",
        "nearest.time AS touch_time",
    )


def _event_time_for(action_type: int) -> Column:
    return when(col("action_type") == action_type, col("event_time"))
