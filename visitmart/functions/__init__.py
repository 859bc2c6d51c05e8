"""Column-level building blocks. Each returns a Spark ``Column`` built only
from built-in functions, so it stays inside whole-stage code generation."""

from visitmart.functions.channels import ChannelRule, channel_label, rule_passes, rules_from_frame
from visitmart.functions.dates import month_key, month_range, parse_date
from visitmart.functions.goals import goal_row_ids, tracked_list
from visitmart.functions.urls import landing_path, site_key, url_host

__all__ = [
    "ChannelRule",
    "channel_label",
    "goal_row_ids",
    "landing_path",
    "month_key",
    "month_range",
    "parse_date",
    "rule_passes",
    "rules_from_frame",
    "site_key",
    "tracked_list",
    "url_host",
]
