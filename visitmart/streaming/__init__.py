"""Structured Streaming jobs over visits arriving as Parquet files."""

from visitmart.streaming.jobs import (
    HOURLY_CHANNEL_VISITS_SQL,
    daily_counts_watermarked,
    dedupe_visits,
    hourly_channel_visits,
    visits_to_mart,
)

__all__ = [
    "HOURLY_CHANNEL_VISITS_SQL","daily_counts_watermarked", "dedupe_visits", "hourly_channel_visits", "visits_to_mart"]
