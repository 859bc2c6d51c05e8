"""Channel labelling of visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitmart.functions.channels import ChannelRule, channel_label, rules_from_frame


def as_rules(rules: DataFrame | Sequence[ChannelRule]) -> list[ChannelRule]:
    if isinstance(rules, DataFrame):
        return rules_from_frame(rules)
    return sorted(rules, key=lambda r: r.rule_no)


def label_channel(
    visits: DataFrame, rules: DataFrame | Sequence[ChannelRule], column: str = "sources"
) -> DataFrame:
    """Add ``column``: the label of the first channel rule the visit passes."""
    return visits.withColumn(column, channel_label(as_rules(rules)))
