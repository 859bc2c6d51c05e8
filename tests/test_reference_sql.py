"""Each query against its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from visitmart import jobs, streaming
from visitmart.plans import approx, deliveries, lost_hosts, mart, month_close, quality, reports, rule_ideas, stages, store
from visitmart.plans import summaries, text_export, visits
from tests.conftest import data_dir, multiset

PAIRS = {
    "conversion_mart_rows": mart.CONVERSION_MART_SQL,
    "build_conversion_mart": mart.CONVERSION_MART_SQL,
    "build_conversion_mart_range": stages.CONVERSION_MART_RANGE_SQL,
    "resume_monthly_backfill": mart.CONVERSION_MART_SQL,
    "site_key_of_visits": stages.SITE_KEY_OF_VISITS_SQL,
    "region_of_visits": stages.REGION_OF_VISITS_SQL,
    "channel_of_visits": stages.CHANNEL_OF_VISITS_SQL,
    "tracked_goals_of_visits": stages.TRACKED_GOALS_OF_VISITS_SQL,
    "explode_tracked_goals": stages.EXPLODE_TRACKED_GOALS_SQL,
    "name_goal_rows": stages.NAME_GOAL_ROWS_SQL,
    "visits_in_date_range": stages.VISITS_IN_DATE_RANGE_SQL,
    "client_visit_summary": visits.CLIENT_VISIT_SUMMARY_SQL,
    "client_first_touch_channel": visits.CLIENT_FIRST_TOUCH_CHANNEL_SQL,
    "monthly_new_vs_returning": visits.MONTHLY_NEW_VS_RETURNING_SQL,
    "client_cohort_retention": visits.CLIENT_COHORT_RETENTION_SQL,
    "goal_pair_cooccurrence": visits.GOAL_PAIR_COOCCURRENCE_SQL,
    "hourly_conversion_rate": visits.HOURLY_CONVERSION_RATE_SQL,
    "landing_path_conversion": visits.LANDING_PATH_CONVERSION_SQL,
    "bounce_rate_by_channel": visits.BOUNCE_RATE_BY_CHANNEL_SQL,
    "engagement_by_region": visits.ENGAGEMENT_BY_REGION_SQL,
    "campaign_performance": visits.CAMPAIGN_PERFORMANCE_SQL,
    "heavy_clients_daily": visits.HEAVY_CLIENTS_DAILY_SQL,
    "unmatched_site_keys": quality.UNMATCHED_SITE_KEYS_SQL,
    "ambiguous_host_keys": quality.AMBIGUOUS_HOST_KEYS_SQL,
    "url_host_mismatches": quality.URL_HOST_MISMATCHES_SQL,
    "untracked_goal_frequency": quality.UNTRACKED_GOAL_FREQUENCY_SQL,
    "tracked_goal_catalog_check": quality.TRACKED_GOAL_CATALOG_CHECK_SQL,
    "redelivered_visits": quality.REDELIVERED_VISITS_SQL,
    "other_sources_utm_pairs": quality.OTHER_SOURCES_UTM_PAIRS_SQL,
    "channel_input_noise": quality.CHANNEL_INPUT_NOISE_SQL,
    "null_channel_inputs": quality.NULL_CHANNEL_INPUTS_SQL,
    "channel_rule_hits": quality.CHANNEL_RULE_HITS_SQL,
    "relabel_impact": quality.RELABEL_IMPACT_SQL,
    "mart_row_reconciliation": quality.MART_ROW_RECONCILIATION_SQL,
    "staging_vs_mart_diff": store.STAGING_VS_MART_DIFF_SQL,
    "monthly_channel_conversions": reports.MONTHLY_CHANNEL_CONVERSIONS_SQL,
    "daily_channel_visits": reports.DAILY_CHANNEL_VISITS_SQL,
    "region_conversion_rate": reports.REGION_CONVERSION_RATE_SQL,
    "mrf_channel_share": reports.MRF_CHANNEL_SHARE_SQL,
    "goal_funnel_by_channel": reports.GOAL_FUNNEL_BY_CHANNEL_SQL,
    "top_regions_monthly": reports.TOP_REGIONS_MONTHLY_SQL,
    "channel_month_over_month": reports.CHANNEL_MONTH_OVER_MONTH_SQL,
    "region_running_conversions": reports.REGION_RUNNING_CONVERSIONS_SQL,
    "region_channel_pivot": reports.REGION_CHANNEL_PIVOT_SQL,
    "conversions_rollup": reports.CONVERSIONS_ROLLUP_SQL,
    "daily_region_traffic_anomalies": reports.DAILY_REGION_TRAFFIC_ANOMALIES_SQL,
    "approx_top_utm_sources": approx.APPROX_TOP_UTM_SOURCES_SQL,
    "mart_partition_counts": store.MART_PARTITION_COUNTS_SQL,
    "read_mart_date_range": store.READ_MART_DATE_RANGE_SQL,
    "quarantine_unmatched_visits": store.QUARANTINE_UNMATCHED_VISITS_SQL,
    "stream_hourly_channel_visits": streaming.HOURLY_CHANNEL_VISITS_SQL,
    "load_deliveries": deliveries.LOAD_DELIVERIES_SQL,
    "close_report_months": month_close.CLOSED_MONTHS_SQL,
    "export_mart_files": text_export.EXPORT_MART_SQL,
    "monthly_mart_report": summaries.MONTHLY_REPORT_SQL,
    "recover_lost_visits": lost_hosts.RECOVER_LOST_VISITS_SQL,
    "suggest_channel_rules": rule_ideas.SUGGEST_CHANNEL_RULES_SQL,
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in ("visits", "visit_feed", "mrf_dict", "goals", "channel_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(PAIRS[name])
    assert df.columns == rel.columns
    assert multiset(df.collect()) == multiset(rel.fetchall())
