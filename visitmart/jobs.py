"""Runnable jobs: each takes a SparkSession and the folder holding the
input tables (``visits``, ``mrf_dict``, ``goals``, ``channel_rules``) and
returns a lazy DataFrame.

Jobs that store a table write it under the session's shared scratch folder
(``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.operators.channels import as_rules
from visitmart.plans import deliveries, lost_hosts, month_close, quality, reports, rule_ideas, stages, store, summaries
from visitmart.plans import text_export, visitors, visits
from visitmart.plans.mart import mart_rows
from visitmart.session import scratch_path
from visitmart.sources.tables import Inputs, load_feed, load_inputs


def _mart(inputs: Inputs) -> DataFrame:
    return mart_rows(inputs.visits, inputs.hosts, inputs.goals, inputs.rules)


# ------------------------------------------------------------- mart stages


def site_key_of_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit record with the site key its landing URL gives."""
    return stages.site_keys(load_inputs(spark, folder))


def region_of_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit records joined to every host row matching their site key; unknown sites dropped."""
    return stages.regions(load_inputs(spark, folder))


def channel_of_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit record with the label of the first channel rule it passes."""
    return stages.channels(load_inputs(spark, folder))


def tracked_goals_of_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit record with its tracked goal ids, in order, repeats kept."""
    return stages.tracked_goals(load_inputs(spark, folder))


def explode_tracked_goals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tracked goal occurrence of each record, or one row with goal 0."""
    return stages.goal_rows(load_inputs(spark, folder))


def name_goal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Goal rows with their catalog names ('' when a goal has no catalog row)."""
    return stages.named_goal_rows(load_inputs(spark, folder))


def visits_in_date_range(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-12-01", end: dt.date | str = "2024-12-31"
) -> DataFrame:
    """Visit records dated in an inclusive range (December 2024 by default)."""
    return stages.visits_between(load_inputs(spark, folder), start, end)


def conversion_mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The mart rows as a lazy plan, without storing them."""
    return _mart(load_inputs(spark, folder))


# ------------------------------------------------------------- stored mart


def build_conversion_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the mart from all history into a new table and read it back."""
    target = target or scratch_path(spark, "conversion-mart")
    store.build_mart(spark, load_inputs(spark, folder), target)
    return store.read_mart(spark, target)


def build_conversion_mart_range(
    spark: SparkSession,
    folder: str,
    start: dt.date | str = "2024-02-01",
    end: dt.date | str = "2024-03-15",
    target: str | None = None,
) -> DataFrame:
    """Build the mart rows of a date range into a new staging table and read it back."""
    target = target or scratch_path(spark, "conversion-mart-range")
    store.build_mart_range(spark, load_inputs(spark, folder), target, start, end)
    return store.read_mart(spark, target)


def read_mart_date_range(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-02-10", end: dt.date | str = "2024-04-20"
) -> DataFrame:
    """Build the mart, then read back a date range touching only its months."""
    target = scratch_path(spark, "conversion-mart")
    store.build_mart(spark, load_inputs(spark, folder), target)
    return store.read_mart(spark, target, start, end)


def staging_vs_mart_diff(
    spark: SparkSession, folder: str, start: dt.date | str = "2024-02-01", end: dt.date | str = "2024-03-15"
) -> DataFrame:
    """Build the mart and a staging table for a range, then compare them month by month."""
    inputs = load_inputs(spark, folder)
    mart, staging = scratch_path(spark, "conversion-mart"), scratch_path(spark, "conversion-mart-range")
    store.build_mart(spark, inputs, mart)
    store.build_mart_range(spark, inputs, staging, start, end)
    return store.staging_vs_mart(spark, staging, mart, start, end)


def mart_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, then verify it month by month (rows, visits, order, NULLs)."""
    target = scratch_path(spark, "conversion-mart")
    store.build_mart(spark, load_inputs(spark, folder), target)
    return store.partition_counts(spark, target)


def resume_monthly_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Backfill the mart month by month, resumably, and read it back."""
    target = target or scratch_path(spark, "conversion-mart-backfill")
    store.resume_monthly_backfill(spark, load_inputs(spark, folder), target)
    return store.read_mart(spark, target)


def quarantine_unmatched_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the visit records the mart drops, with the reason, and read them back."""
    target = scratch_path(spark, "quarantine")
    store.write_quarantine(spark, load_inputs(spark, folder), target)
    return store.read_quarantine(spark, target)


# ------------------------------------------------------------- visit analytics


def client_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: visits, converting visits, records, first and last date."""
    return visits.client_visit_summary(load_inputs(spark, folder))


def client_first_touch_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per converting client: first channel, converting channel, days and visits between."""
    return visits.client_first_touch_channel(load_inputs(spark, folder))


def monthly_new_vs_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: active, new and returning known clients."""
    return visits.monthly_new_vs_returning(load_inputs(spark, folder))


def client_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of new clients and the share active k months later."""
    return visits.client_cohort_retention(load_inputs(spark, folder))


def goal_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Visits reaching both goals of each pair of tracked goals."""
    return visits.goal_pair_cooccurrence(load_inputs(spark, folder))


def hourly_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate by hour of day and channel on known sites."""
    return visits.hourly_conversion_rate(load_inputs(spark, folder))


def landing_path_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per landing path with at least 100 visits."""
    return visits.landing_path_conversion(load_inputs(spark, folder))


def bounce_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of one-page, under-15-second records per channel."""
    return visits.bounce_rate_by_channel(load_inputs(spark, folder))


def engagement_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of depth and duration per served region."""
    return visits.engagement_by_region(load_inputs(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, conversions and goal occurrences per paid UTM campaign."""
    return visits.campaign_performance(load_inputs(spark, folder))


def heavy_clients_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Client-days with more than 30 visits, such as crawlers."""
    return visits.heavy_clients_daily(load_inputs(spark, folder))


# ------------------------------------------------------------- data quality


def unmatched_site_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Site keys matching no host, with the traffic lost through each."""
    return quality.unmatched_site_keys(load_inputs(spark, folder))


def ambiguous_host_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Host keys held by several dictionary rows."""
    return quality.ambiguous_host_keys(load_inputs(spark, folder))


def url_host_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """(site key, real host) pairs that differ, with their record counts."""
    return quality.url_host_mismatches(load_inputs(spark, folder))


def untracked_goal_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Goals reached but not tracked, by occurrences and visits."""
    return quality.untracked_goal_frequency(load_inputs(spark, folder))


def tracked_goal_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each tracked goal against the goal catalog: missing, unnamed, duplicate or ok."""
    return quality.tracked_goal_catalog_check(load_inputs(spark, folder))


def redelivered_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit ids delivered more than once, and whether the copies agree."""
    return quality.redelivered_visits(load_inputs(spark, folder))


def late_visit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records arriving more than a day behind the latest earlier visit."""
    return quality.late_visit_records(load_inputs(spark, folder))


def other_sources_utm_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most common UTM pairs left to the catch-all channel."""
    return quality.other_sources_utm_pairs(load_inputs(spark, folder))


def channel_input_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Raw channel values with stray case, blanks or control characters."""
    return quality.channel_input_noise(load_inputs(spark, folder))


def null_channel_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per month in the inputs the mart defaults."""
    return quality.null_channel_inputs(load_inputs(spark, folder))


def channel_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel rule: records it passes, records it labels, and the shadowed rest."""
    return quality.channel_rule_hits(load_inputs(spark, folder))


def mart_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: mart rows predicted by the row law against rows produced."""
    return quality.mart_row_reconciliation(load_inputs(spark, folder))


def relabel_impact(spark: SparkSession, folder: str, rule_no: int = 3, column: str = "social") -> DataFrame:
    """Channel moves if rule ``rule_no`` lost its ``column`` test."""
    inputs = load_inputs(spark, folder)
    return quality.relabel_impact(inputs, quality.without_pattern(as_rules(inputs.rules), rule_no, column))


# ------------------------------------------------------------- mart reports


def monthly_channel_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and channel: visits, converting visits and goal rows of the mart."""
    return reports.monthly_channel_conversions(_mart(load_inputs(spark, folder)))


def daily_channel_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and channel: visits and converting visits of the mart."""
    return reports.daily_channel_visits(_mart(load_inputs(spark, folder)))


def region_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per macro-region and region: visits, converting visits and their ratio."""
    return reports.region_conversion_rate(_mart(load_inputs(spark, folder)))


def mrf_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of its macro-region's visits."""
    return reports.mrf_channel_share(_mart(load_inputs(spark, folder)))


def goal_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and tracked goal: visits reaching the goal."""
    return reports.goal_funnel_by_channel(_mart(load_inputs(spark, folder)))


def top_regions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The five regions with the most converting visits per month."""
    return reports.top_regions_monthly(_mart(load_inputs(spark, folder)))


def channel_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of converting visits per channel."""
    inputs = load_inputs(spark, folder)
    return reports.channel_month_over_month(_mart(inputs), inputs.rules)


def region_running_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily converting visits per region and their running total."""
    return reports.region_running_conversions(_mart(load_inputs(spark, folder)))


def region_channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Region by channel-rule grid of visits."""
    inputs = load_inputs(spark, folder)
    return reports.region_channel_pivot(_mart(inputs), inputs.rules)


def conversions_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Goal rows and visits rolled up from host to region to macro-region to total."""
    return reports.conversions_rollup(_mart(load_inputs(spark, folder)))


def daily_region_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Region-days deviating more than three deviations from their last four weeks."""
    return reports.daily_region_traffic_anomalies(_mart(load_inputs(spark, folder)))


# ------------------------------------------------------------- streaming


def _stream_source(spark: SparkSession, folder: str) -> DataFrame:
    from visitmart.sources.tables import VISITS, stream_visits, table_path

    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table_path(folder, VISITS))
    if path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        return stream_visits(spark, folder, file_glob=path.getName())
    return stream_visits(spark, path.toString())


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_visits_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visits of ``folder`` into a mart until caught up, then
    read the mart back."""
    from visitmart.schemas import STORED_MART_SCHEMA, MART_COLUMNS
    from visitmart.streaming import visits_to_mart

    inputs = load_inputs(spark, folder)
    base = scratch_path(spark, "stream-mart")
    q = visits_to_mart(
        _stream_source(spark, folder), inputs.hosts, inputs.goals, inputs.rules, f"{base}/mart", f"{base}/checkpoint", available_now=True
    )
    _run_to_end(q)
    return spark.read.schema(STORED_MART_SCHEMA).parquet(f"{base}/mart").select(*MART_COLUMNS)


def stream_hourly_channel_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visits into live hourly counts per channel, then read the counts."""
    from visitmart.streaming import hourly_channel_visits

    inputs = load_inputs(spark, folder)
    base = scratch_path(spark, "stream-hourly")
    _run_to_end(hourly_channel_visits(_stream_source(spark, folder), inputs.rules, f"{base}/counts", f"{base}/checkpoint", available_now=True))
    return spark.read.schema("hour_start TIMESTAMP_NTZ, sources STRING, visits BIGINT").parquet(f"{base}/counts")


def stream_dedupe_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visits keeping each id's first arrival, then read the result."""
    from visitmart.schemas import VISITS_SCHEMA
    from visitmart.streaming import dedupe_visits

    base = scratch_path(spark, "stream-dedupe")
    _run_to_end(dedupe_visits(_stream_source(spark, folder), f"{base}/visits", f"{base}/checkpoint", available_now=True))
    return spark.read.schema(VISITS_SCHEMA).parquet(f"{base}/visits")


def stream_daily_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Stream daily counts per channel finalised after a lateness bound."""
    from visitmart.streaming import daily_counts_watermarked

    inputs = load_inputs(spark, folder)
    base = scratch_path(spark, "stream-daily")
    _run_to_end(
        daily_counts_watermarked(_stream_source(spark, folder), inputs.rules, f"{base}/counts", f"{base}/checkpoint", available_now=True)
    )
    return spark.read.schema("day DATE, sources STRING, visits BIGINT").parquet(f"{base}/counts")


# ------------------------------------------------------------- approximate, sampled, predictive


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per month and channel (HyperLogLog++)."""
    from visitmart.plans.approx import approx_distinct_clients as run

    return run(load_inputs(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per channel."""
    from visitmart.plans.approx import approx_duration_quantiles as run

    return run(load_inputs(spark, folder))


def approx_top_utm_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent UTM sources."""
    from visitmart.plans.approx import approx_top_utm_sources as run

    return run(load_inputs(spark, folder))


def stratified_visit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible hash sample of visit ids, all records of each kept visit."""
    from visitmart.plans.approx import sample_visits

    return sample_visits(load_inputs(spark, folder), fraction, seed)


def conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on visits to September 2024 and score later visits' conversion chance."""
    from visitmart.plans.models import conversion_propensity

    return conversion_propensity(load_inputs(spark, folder))


def conversion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's converting visits per channel and region from a linear trend."""
    from visitmart.plans.models import conversion_forecast as run

    return run(_mart(load_inputs(spark, folder)))


def markov_channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions credited to channels by Markov-chain removal effect."""
    from visitmart.plans.attribution import markov_attribution

    return markov_attribution(load_inputs(spark, folder))


# ------------------------------------------------------------- deliveries, lost visits, visitors


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries of ``visit_feed`` into a new mart; the log of what was loaded."""
    target = scratch_path(spark, "mart-deliveries")
    deliveries.load_deliveries(spark, load_feed(spark, folder), target)
    return deliveries.load_log(spark, target)


def close_report_months(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries, freeze the figures of closed months, and show them beside the current ones."""
    base = scratch_path(spark, "month-close")
    deliveries.load_deliveries(spark, load_feed(spark, folder), f"{base}/mart")
    month_close.close_months(spark, f"{base}/mart", f"{base}/closed")
    return month_close.closed_months_report(spark, f"{base}/mart", f"{base}/closed")


def export_mart_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, write it as text files by month, and read their lines."""
    base = scratch_path(spark, "mart-text")
    store.build_mart(spark, load_inputs(spark, folder), f"{base}/mart")
    return text_export.read_export(spark, text_export.export_mart(spark, f"{base}/mart", f"{base}/text"))


def monthly_mart_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, make the monthly report from the stored mart alone, and read it."""
    base = scratch_path(spark, "monthly-report")
    store.build_mart(spark, load_inputs(spark, folder), f"{base}/mart")
    return spark.read.parquet(summaries.store_monthly_report(spark, f"{base}/mart", f"{base}/report"))


def recover_lost_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of visits that the mart loses only because of their URL's form."""
    inputs = load_inputs(spark, folder)
    return lost_hosts.recover_lost_visits(inputs.visits, inputs.hosts)


def visitors_of_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors of all ranges of whole months in 2023 and 2024, from stored daily summaries."""
    target = visitors.add_visitor_days(spark, load_inputs(spark, folder), scratch_path(spark, "visitors"))
    firsts = spark.range(24).select(F.add_months(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("first_day"))
    lasts = firsts.select(F.last_day("first_day").alias("last_day"))
    ranges = firsts.join(F.broadcast(lasts), F.col("first_day") < F.col("last_day"))
    return visitors.visitors_of_ranges(spark.read.parquet(target), ranges)


def suggest_channel_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Channel rules that would each move at least one in a hundred unlabelled visits."""
    inputs = load_inputs(spark, folder)
    return rule_ideas.suggest_channel_rules(inputs.visits, inputs.rules)
