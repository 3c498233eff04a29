"""Predict each user's next interests.

Ids are encoded as their popularity ``rank``, so that every large join and aggregation uses small
integer keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_list, count, desc, expr, lit

from tagloom.operators.cooccurrence import count_cooccurrences
from tagloom.operators.lookup import Lookup, get_shuffle_partitions
from tagloom.operators.ranking import rank_within_groups, top_n_per_group
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.tables import write_report
from tagloom.workspace import materialize, materialize_with_metrics

# Added to the confidence denominator so that rare ids do not produce high-confidence rules.
_SMOOTHING_PSEUDOCOUNT = 20


def tag_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_n: int = 10,
    min_shared_users: int = 3,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Recommend the ``top_n`` most likely new ids for each user in the whole profile.

    An id's score is the fraction of users who have it plus the confidence of every association
    rule from one of the user's ids to it. Daily profiles are used only for evaluation: the hit
    rate is reported alongside a popularity baseline. A rule requires a support count of at least
    ``min_shared_users`` and a confidence of at least ``min_confidence``.
    """
    data = Warehouse(spark, data_dir)
    is_held = expr("bool_or(origin = 'whole') AS is_held")
    user_tags = materialize(data.held_ids().groupBy("uid", "rule_id").agg(is_held))
    popularity = _build_popularity_lookup(user_tags.filter("is_held"))
    users, metrics = materialize_with_metrics(
        _ranks_per_user(user_tags, popularity), everyone=count("*")
    )
    suggestions = _build_suggestions(
        users, popularity.table, min_shared_users, min_confidence
    )
    candidates = _score_candidates(users, Lookup(suggestions, ["cue"]), top_n)
    score = expr(f"holders / {metrics['everyone']} + confidence")
    top_recs = top_n_per_group(
        candidates.withColumn("score", score), ["uid"], [desc("score"), "rank"], top_n
    )
    top_recs = materialize(top_recs.select("uid", "place", "rank", "score"))
    write_report(
        _compute_hit_rates(users, top_recs, top_n),
        data.output(out_dir, "tag_recommendations"),
    )
    return popularity.join(top_recs, on=["rank"], stored=True).select(
        "uid", "place", "rule_id", "score"
    )


def _build_popularity_lookup(user_tags: DataFrame) -> Lookup:
    tag_counts = user_tags.groupBy("rule_id").agg(
        count("*").alias("holders"), lit(1).alias("chart")
    )
    ranked = rank_within_groups(tag_counts, ["chart"], [desc("holders"), "rule_id"])
    return Lookup(
        ranked.selectExpr("rule_id", "int(place) AS rank", "holders"), ["rule_id"]
    )


def _ranks_per_user(user_tags: DataFrame, popularity: Lookup) -> DataFrame:
    """Collect existing (``held``) and new (``gained``) ranks per user; flag users with new ids."""
    by_user = popularity.join(user_tags, "left", stored=True).groupBy("uid")
    return by_user.agg(
        expr("collect_list(rank) FILTER (WHERE is_held) AS held"),
        expr("collect_list(rank) FILTER (WHERE NOT is_held) AS gained"),
        expr("bool_or(NOT is_held) AS is_tested"),
    ).filter("size(held) > 0")


def _build_suggestions(
    users: DataFrame,
    popularity: DataFrame,
    min_shared_users: int,
    min_confidence: float,
) -> DataFrame:
    """Build the table that maps the join key ``cue`` to each candidate ``rank``.

    A positive key is a rank the user has. It maps to the consequents of its association rules, and
    to itself so that it can be excluded. The key ``-n`` maps to rank n as a popularity fallback.
    """
    directed_pairs = count_cooccurrences(
        users, "held", "held", min_shared_users
    ).selectExpr(
        "shared_users",
        "stack(2, item_a, users_a, item_b, users_b, item_b, users_b, item_a, users_a)"
        " AS (cue, cue_holders, rank, holders)",
    )
    # Decimal sums are order-independent, which keeps the ranking deterministic.
    confidence = f"shared_users / (cue_holders + {_SMOOTHING_PSEUDOCOUNT})"
    rules = directed_pairs.filter(f"{confidence} >= {min_confidence}").selectExpr(
        "cue", "rank", "holders", f"cast({confidence} AS decimal(7,6)) AS confidence"
    )
    identity_and_fallback = popularity.selectExpr(
        "explode(array(rank, -rank))", "rank", "holders", "0.0"
    )
    return rules.union(identity_and_fallback)


def _score_candidates(users: DataFrame, suggestions: Lookup, top_n: int) -> DataFrame:
    """Return the ``holders`` and summed ``confidence`` of each user's candidate ranks.

    An id without a rule scores on popularity alone, so for a user with n ids only the first
    n + ``top_n`` ranks are needed as fallbacks. Users are repartitioned before the explode, so no
    later step shuffles if the suggestions are broadcast.
    """
    lookup_keys = users.repartition(get_shuffle_partitions(users), "uid").selectExpr(
        "uid", f"explode(concat(held, sequence(-1, -size(held) - {top_n}))) AS cue"
    )
    return (
        suggestions.join(lookup_keys)
        .groupBy("uid", "rank")
        .agg(
            F.max("holders").alias("holders"),
            F.sum("confidence").alias("confidence"),
            expr("bool_or(cue = rank) AS is_held"),
        )
        .filter("NOT is_held")
    )


def _compute_hit_rates(users: DataFrame, top_recs: DataFrame, top_n: int) -> dict:
    """Compute the model and popularity baseline hit rates over users who later gained an id."""
    suggested = top_recs.groupBy("uid").agg(collect_list("rank").alias("suggested"))
    test_users = users.filter("is_tested").join(suggested, "uid", "left")
    baseline_position = "top_gain - size(filter(held, rank -> rank < top_gain))"
    hit_rates = test_users.withColumn("top_gain", array_min("gained")).selectExpr(
        "count(*) AS test_users",
        "avg(if(arrays_overlap(gained, suggested), 1D, 0D)) AS hit_rate",
        f"avg(if({baseline_position} <= {top_n}, 1D, 0D)) AS baseline_hit_rate",
    )
    return hit_rates.first().asDict()
