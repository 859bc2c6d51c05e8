"""Readers of the input tables and of the stored mart."""

from visitmart.sources.tables import (
    Inputs,
    load_feed,
    load_inputs,
    read_goals,
    read_hosts,
    read_rules,
    read_visits,
    stream_visits,
)

__all__ = [
    "Inputs",
    "load_feed",
    "load_inputs",
    "read_goals",
    "read_hosts",
    "read_rules",
    "read_visits",
    "stream_visits",
]
