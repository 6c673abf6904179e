"""Each batch job equals its reference SQL on the shared test tables (sf0.01 and the odd copy)."""

from __future__ import annotations

import pytest

from keytally.plans import dumps, ingest, leaderboards, publishing, reconcile, state_tables, topic_health
from tests.conftest import assert_same_rows, duck_for

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "key_by_last_field": (ingest.key_by_last_field, ingest.KEY_BY_LAST_FIELD_SQL, False),
    "malformed_line_quarantine": (ingest.malformed_line_quarantine, ingest.MALFORMED_LINE_QUARANTINE_SQL, False),
    "redelivery_dedup": (ingest.redelivery_dedup, ingest.REDELIVERY_DEDUP_SQL, False),
    "record_audit_listing": (ingest.record_audit_listing, ingest.RECORD_AUDIT_LISTING_SQL, False),
    "partials_audit_listing": (ingest.partials_audit_listing, ingest.PARTIALS_AUDIT_LISTING_SQL, False),
    "window_listing": (ingest.window_listing, ingest.WINDOW_LISTING_SQL, False),
    "count_by_key": (ingest.count_by_key, ingest.COUNT_BY_KEY_SQL, False),
    "bucket_count": (ingest.bucket_count, ingest.BUCKET_COUNT_SQL, False),
    "window_sum": (ingest.window_sum, ingest.WINDOW_SUM_SQL, False),
    "raw_window_count": (ingest.raw_window_count, ingest.RAW_WINDOW_COUNT_SQL, False),
    "multi_level_rollup": (ingest.multi_level_rollup, ingest.MULTI_LEVEL_ROLLUP_SQL, False),
    "distinct_keys_per_window": (ingest.distinct_keys_per_window, ingest.DISTINCT_KEYS_PER_WINDOW_SQL, False),
    "key_first_last_seen": (ingest.key_first_last_seen, ingest.KEY_FIRST_LAST_SEEN_SQL, False),
    "new_keys_per_day": (ingest.new_keys_per_day, ingest.NEW_KEYS_PER_DAY_SQL, False),
    "hot_key_share": (ingest.hot_key_share, ingest.HOT_KEY_SHARE_SQL, False),
    "key_variant_report": (ingest.key_variant_report, ingest.KEY_VARIANT_REPORT_SQL, False),
    "on_time_bucket_count": (ingest.on_time_bucket_count, ingest.ON_TIME_BUCKET_COUNT_SQL, False),
    "busy_network_report": (ingest.busy_network_report, ingest.BUSY_NETWORK_REPORT_SQL, False),
    "client_sessions": (ingest.client_sessions, ingest.CLIENT_SESSIONS_SQL, False),
    "leaderboard_settling_report": (publishing.leaderboard_settling_report,
                                    publishing.LEADERBOARD_SETTLING_REPORT_SQL, False),
    "tier_delay_report": (publishing.tier_delay_report, publishing.TIER_DELAY_REPORT_SQL, False),
    "lookback_leaderboard": (leaderboards.lookback_leaderboard, leaderboards.LOOKBACK_LEADERBOARD_SQL, True),
    "lookback_filter": (leaderboards.lookback_filter, leaderboards.LOOKBACK_FILTER_SQL, False),
    "latest_per_window": (leaderboards.latest_per_window, leaderboards.LATEST_PER_WINDOW_SQL, False),
    "sum_across_windows": (leaderboards.sum_across_windows, leaderboards.SUM_ACROSS_WINDOWS_SQL, False),
    "latest_count_per_key": (leaderboards.latest_count_per_key, leaderboards.LATEST_COUNT_PER_KEY_SQL, False),
    "alltime_leaderboard": (leaderboards.alltime_leaderboard, leaderboards.ALLTIME_LEADERBOARD_SQL, True),
    "per_window_top_keys": (leaderboards.per_window_top_keys, leaderboards.PER_WINDOW_TOP_KEYS_SQL, False),
    "daily_top_keys": (leaderboards.daily_top_keys, leaderboards.DAILY_TOP_KEYS_SQL, False),
    "leaderboard_movers": (leaderboards.leaderboard_movers, leaderboards.LEADERBOARD_MOVERS_SQL, True),
    "hourly_leaderboard_series": (leaderboards.hourly_leaderboard_series,
                                  leaderboards.HOURLY_LEADERBOARD_SERIES_SQL, False),
    "raw_lookback_leaderboard": (leaderboards.raw_lookback_leaderboard,
                                 leaderboards.RAW_LOOKBACK_LEADERBOARD_SQL, True),
    "partials_lookback_leaderboard": (leaderboards.partials_lookback_leaderboard,
                                      leaderboards.PARTIALS_LOOKBACK_LEADERBOARD_SQL, True),
    "lookback_distinct_keys": (leaderboards.lookback_distinct_keys, leaderboards.LOOKBACK_DISTINCT_KEYS_SQL, False),
    "window_revision_report": (leaderboards.window_revision_report, leaderboards.WINDOW_REVISION_REPORT_SQL, False),
    "offsets_for_time": (topic_health.offsets_for_time, topic_health.OFFSETS_FOR_TIME_SQL, False),
    "replay_from_time": (topic_health.replay_from_time, topic_health.REPLAY_FROM_TIME_SQL, False),
    "late_record_split": (topic_health.late_record_split, topic_health.LATE_RECORD_SPLIT_SQL, False),
    "partition_summary": (topic_health.partition_summary, topic_health.PARTITION_SUMMARY_SQL, False),
    "offset_gap_report": (topic_health.offset_gap_report, topic_health.OFFSET_GAP_REPORT_SQL, False),
    "idle_gap_report": (topic_health.idle_gap_report, topic_health.IDLE_GAP_REPORT_SQL, False),
    "watermark_delay_loss": (topic_health.watermark_delay_loss, topic_health.WATERMARK_DELAY_LOSS_SQL, False),
    "late_records_by_key": (topic_health.late_records_by_key, topic_health.LATE_RECORDS_BY_KEY_SQL, False),
    "offset_reset_report": (topic_health.offset_reset_report, topic_health.OFFSET_RESET_REPORT_SQL, False),
    "resume_from_commits": (topic_health.resume_from_commits, topic_health.RESUME_FROM_COMMITS_SQL, False),
    "consumer_lag": (topic_health.consumer_lag, topic_health.CONSUMER_LAG_SQL, False),
    "dump_partition_summary": (dumps.dump_partition_summary, dumps.DUMP_PARTITION_SUMMARY_SQL, False),
    "corrupt_record_report": (dumps.corrupt_record_report, dumps.CORRUPT_RECORD_REPORT_SQL, False),
    "encode_partials_wire": (dumps.encode_partials_wire, dumps.ENCODE_PARTIALS_WIRE_SQL, False),
    "encode_window_changelog_wire": (dumps.encode_window_changelog_wire, dumps.ENCODE_WINDOW_CHANGELOG_WIRE_SQL,
                                     False),
    "partials_reconcile": (reconcile.partials_reconcile, reconcile.PARTIALS_RECONCILE_SQL, False),
    "window_log_reconcile": (reconcile.window_log_reconcile, reconcile.WINDOW_LOG_RECONCILE_SQL, False),
    "count_log_reconcile": (reconcile.count_log_reconcile, reconcile.COUNT_LOG_RECONCILE_SQL, False),
    "partials_coverage_by_day": (reconcile.partials_coverage_by_day, reconcile.PARTIALS_COVERAGE_BY_DAY_SQL, False),
    "window_log_compaction_write": (state_tables.window_log_compaction_write,
                                    state_tables.WINDOW_LOG_COMPACTION_WRITE_SQL, False),
    "window_state_upsert": (state_tables.window_state_upsert, state_tables.WINDOW_STATE_UPSERT_SQL, False),
    "count_state_upsert": (state_tables.count_state_upsert, state_tables.COUNT_STATE_UPSERT_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf, duck, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, sf), duck, sql, ordered)


@pytest.fixture(scope="module")
def odd_duck(data_root):
    return duck_for(f"{data_root}/odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, odd_duck, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/odd"), odd_duck, sql, ordered)
