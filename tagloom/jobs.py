"""Job registry. Each job takes a SparkSession and a data folder, and returns a DataFrame."""

from tagloom.plans.audiences.affinity import (
    advertiser_audiences,
    audience_overlap,
    tag_itemsets,
)
from tagloom.plans.audiences.expansion import audience_expansion, similar_users
from tagloom.plans.audiences.reach_plan import audience_reach_plan
from tagloom.plans.audiences.selection import (
    audience_top_users,
    segment_members,
    user_top_tags,
)
from tagloom.plans.audiences.sizes import (
    audience_churn,
    audience_sizes,
    audience_trend,
    channel_tag_reach,
)
from tagloom.plans.identity.clusters import identity_clusters, identity_profiles
from tagloom.plans.logs.health import log_field_census, log_quality
from tagloom.plans.logs.ingest import log_ingest
from tagloom.plans.models.credit import credit_estimate
from tagloom.plans.models.propensity import lookalike_audience, order_propensity
from tagloom.plans.models.recommendations import tag_recommendations
from tagloom.plans.models.segments import user_clusters
from tagloom.plans.models.titles import title_group_suggestions
from tagloom.plans.profiles.daily import daily_profile, daily_profile_backfill
from tagloom.plans.profiles.erasure import profile_erasure
from tagloom.plans.profiles.increment import incr_profile, incr_split
from tagloom.plans.profiles.inspection import profile_audit, profile_entries
from tagloom.plans.profiles.nightly import nightly_run
from tagloom.plans.profiles.recency import profile_decay, profile_window
from tagloom.plans.profiles.reconciliation import merge_reconciliation
from tagloom.plans.profiles.tables import profile_to_user_tags, whole_profile_upsert
from tagloom.plans.profiles.whole import tag_list_combine, whole_profile
from tagloom.plans.serving.checks import (
    export_rejects,
    serving_key_conflicts,
    serving_readback,
)
from tagloom.plans.serving.drift import store_drift
from tagloom.plans.serving.exports import (
    export_app_capped,
    export_app_incr,
    export_app_trial_cap,
    export_app_whole,
    export_pc_incr,
    export_pc_whole,
    export_pc_whole_latest,
    serving_delta,
)
from tagloom.plans.serving.hit_rate import serving_hit_rate
from tagloom.plans.serving.loading import site_delivery, store_bulk_load
from tagloom.plans.serving.planning import (
    expiry_forecast,
    reshard_plan,
    store_expected_state,
)
from tagloom.plans.serving.run import export_run
from tagloom.plans.serving.snapshots import app_tags_upsert, pc_tags_upsert
from tagloom.plans.serving.upkeep import export_opt_outs, reshard_moves
from tagloom.plans.sketches.distributions import (
    approx_hot_keys,
    approx_weight_quantiles,
)
from tagloom.plans.sketches.reach import (
    approx_audience_reach,
    approx_known_users,
    approx_site_overlap,
)
from tagloom.plans.tagging.rule_files import group_dict_load, private_rules_load
from tagloom.plans.tagging.rule_reports import (
    retired_tags,
    rule_change_impact,
    rule_coverage,
    untagged_pages,
)
from tagloom.plans.tagging.taggers import (
    tag_actions,
    tag_by_keyword,
    tag_by_search_phrase,
    tag_by_url_prefix,
)
from tagloom.plans.traffic.purchases import (
    cart_abandoners,
    order_attribution,
    purchase_funnel,
)
from tagloom.plans.traffic.visitors import (
    browser_features,
    cohort_retention,
    site_traffic,
    suspect_users,
)
from tagloom.plans.traffic.visits import visit_sessions
from tagloom.streaming.activity import (
    stream_audience_activity,
    stream_cart_followup,
    stream_sessions,
)
from tagloom.streaming.exports import stream_export_pc
from tagloom.streaming.ingest import stream_log_ingest
from tagloom.streaming.profiles import (
    stream_daily_profile,
    stream_incr_profile,
    stream_whole_profile,
)
from tagloom.streaming.traffic import stream_site_traffic

__all__ = [
    "advertiser_audiences",
    "app_tags_upsert",
    "approx_audience_reach",
    "approx_hot_keys",
    "approx_known_users",
    "approx_site_overlap",
    "approx_weight_quantiles",
    "audience_churn",
    "audience_expansion",
    "audience_overlap",
    "audience_reach_plan",
    "audience_sizes",
    "audience_top_users",
    "audience_trend",
    "browser_features",
    "cart_abandoners",
    "channel_tag_reach",
    "cohort_retention",
    "credit_estimate",
    "daily_profile",
    "daily_profile_backfill",
    "expiry_forecast",
    "export_app_capped",
    "export_app_incr",
    "export_app_trial_cap",
    "export_app_whole",
    "export_opt_outs",
    "export_pc_incr",
    "export_pc_whole",
    "export_pc_whole_latest",
    "export_rejects",
    "export_run",
    "group_dict_load",
    "identity_clusters",
    "identity_profiles",
    "incr_profile",
    "incr_split",
    "log_field_census",
    "log_ingest",
    "log_quality",
    "lookalike_audience",
    "merge_reconciliation",
    "nightly_run",
    "order_attribution",
    "order_propensity",
    "pc_tags_upsert",
    "private_rules_load",
    "profile_audit",
    "profile_decay",
    "profile_entries",
    "profile_erasure",
    "profile_to_user_tags",
    "profile_window",
    "purchase_funnel",
    "reshard_moves",
    "reshard_plan",
    "retired_tags",
    "rule_change_impact",
    "rule_coverage",
    "segment_members",
    "serving_delta",
    "serving_hit_rate",
    "serving_key_conflicts",
    "serving_readback",
    "similar_users",
    "site_delivery",
    "site_traffic",
    "store_bulk_load",
    "store_drift",
    "store_expected_state",
    "stream_audience_activity",
    "stream_cart_followup",
    "stream_daily_profile",
    "stream_export_pc",
    "stream_incr_profile",
    "stream_log_ingest",
    "stream_sessions",
    "stream_site_traffic",
    "stream_whole_profile",
    "suspect_users",
    "tag_actions",
    "tag_by_keyword",
    "tag_by_search_phrase",
    "tag_by_url_prefix",
    "tag_itemsets",
    "tag_list_combine",
    "tag_recommendations",
    "title_group_suggestions",
    "untagged_pages",
    "user_clusters",
    "user_top_tags",
    "visit_sessions",
    "whole_profile",
    "whole_profile_upsert",
]
