"""DataFrame-level steps of the mart. Each takes and returns a lazy
``DataFrame``; none collects rows or calls Python per row."""

from visitmart.operators.dimensions import bounded_broadcast
from visitmart.operators.goals import explode_tracked_goals, name_goal_rows, with_tracked_goals
from visitmart.operators.regions import attach_region, unmatched_visits, with_site_key
from visitmart.operators.channels import label_channel

__all__ = [
    "attach_region",
    "bounded_broadcast",
    "explode_tracked_goals",
    "label_channel",
    "name_goal_rows",
    "unmatched_visits",
    "with_site_key",
    "with_tracked_goals",
]
