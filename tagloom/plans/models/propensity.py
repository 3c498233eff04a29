"""Propensity models for visiting an advertiser and placing an order."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    log1p,
    size,
    to_date,
    when,
)

from tagloom.operators.actions import CART_ADDITION, ORDER, PRODUCT_VIEW
from tagloom.plans.models.learning import score_users, with_token_features
from tagloom.plans.warehouse import Warehouse
from tagloom.settings import parse_day
from tagloom.workspace import materialize, run_concurrently

LAST_HISTORY_DAY = "2024-03-07"


def lookalike_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    advertiser: str | None = None,
    num_features: int = 2**15,
) -> DataFrame:
    """Train on stored profiles to predict an advertiser's later visitors, and score every user.

    The advertiser defaults to the one with the most users. The log supplies only the label. The
    features are the ids in a user's profile and their source sites, hashed into ``num_features``
    dimensions. Holdout metrics are written to a report.
    """
    data = Warehouse(spark, data_dir)
    tokens = F.expr(
        "concat(transform(entries.id, id -> 'id:' || id),"
        " transform(array_distinct(flatten(entries.advs)), adv -> 'site:' || adv))"
    )
    user_tokens = (
        data.user_profiles()
        .select("uid", explode(tokens).alias("token"))
        .groupBy("uid")
        .agg(collect_set("token").alias("tokens"))
    )
    visits = data.actions("uid", "sid").filter("uid <> '' AND sid <> ''").distinct()
    user_tokens, visits = run_concurrently(
        spark, lambda: materialize(user_tokens), lambda: materialize(visits)
    )
    if advertiser is None:
        top_advertiser = (
            visits.groupBy("sid").count().orderBy(desc("count"), "sid").first()
        )
        advertiser = top_advertiser.sid if top_advertiser else ""
    visitors = visits.filter(col("sid") == advertiser).selectExpr(
        "uid", "true AS is_visitor"
    )
    users = user_tokens.join(visitors, "uid", "left").fillna({"is_visitor": False})
    classifier = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=20, tol=1e-4
    )
    examples = with_token_features(users, "tokens", num_features)
    return score_users(
        examples, "is_visitor", classifier, data.output(out_dir, "lookalike")
    )


def order_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str = LAST_HISTORY_DAY,
) -> DataFrame:
    """Score users by how likely they are to order after ``day``, from their behaviour up to it.

    The features measure the volume, frequency and recency of browsing, cart and order activity.
    Later actions supply only the label. Holdout metrics are written to a report.
    """
    data = Warehouse(spark, data_dir)
    actions = data.actions("day_id", "uid", "action_type", "is_new").filter("uid <> ''")
    days_ago = datediff(lit(parse_day(day)), to_date("day_id"))
    in_history = days_ago >= 0
    action_type = col("action_type")
    feature_exprs = {
        "actions": count_if(in_history),
        "views": count_if(in_history & (action_type == PRODUCT_VIEW)),
        "carts": count_if(in_history & (action_type == CART_ADDITION)),
        "orders": count_if(in_history & (action_type == ORDER)),
        "new_cookies": count_if(in_history & (col("is_new") == 1)),
        "active_days": size(collect_set(when(in_history, days_ago))),
        "idle_days": F.min(when(in_history, days_ago)),
    }
    users = actions.groupBy("uid").agg(
        (count_if(~in_history & (action_type == ORDER)) > 0).alias("ordered"),
        *[log1p(expr).alias(name) for name, expr in feature_exprs.items()],
    )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    examples = assembler.transform(users.filter("actions > 0"))
    classifier = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
    return score_users(
        examples, "ordered", classifier, data.output(out_dir, "order_propensity")
    )
