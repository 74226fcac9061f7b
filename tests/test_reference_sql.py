"""Each plan against its reference SQL in DuckDB, on the smallest tables and
on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import compare, duck_connection
from eventide.plans import ads, clickstream, keyed, logins, marketing, payments, sensors, text, visits, web

PAIRS = [
    (clickstream.ingest_user_behavior, clickstream.INGEST_USER_BEHAVIOR_SQL),
    (clickstream.behavior_line_quarantine, clickstream.BEHAVIOR_LINE_QUARANTINE_SQL),
    (clickstream.item_view_counts, clickstream.ITEM_VIEW_COUNTS_SQL),
    (clickstream.hot_items, clickstream.HOT_ITEMS_SQL),
    (clickstream.hot_items_per_category, clickstream.HOT_ITEMS_PER_CATEGORY_SQL),
    (clickstream.hot_items_job, clickstream.HOT_ITEMS_JOB_SQL),
    (clickstream.page_views_hourly, clickstream.PAGE_VIEWS_HOURLY_SQL),
    (clickstream.unique_visitors_hourly, clickstream.UNIQUE_VISITORS_HOURLY_SQL),
    (clickstream.unique_visitors_bitmap, clickstream.UNIQUE_VISITORS_BITMAP_SQL),
    (clickstream.running_unique_visitors_bitmap, clickstream.RUNNING_UNIQUE_VISITORS_BITMAP_SQL),
    (clickstream.uv_bitmap_undercount_audit, clickstream.UV_BITMAP_UNDERCOUNT_AUDIT_SQL),
    (clickstream.ascending_watermark_audit, clickstream.ASCENDING_WATERMARK_AUDIT_SQL),
    (clickstream.replay_payload, clickstream.REPLAY_PAYLOAD_SQL),
    (clickstream.behavior_funnel_hourly, clickstream.BEHAVIOR_FUNNEL_HOURLY_SQL),
    (web.ingest_access_log, web.INGEST_ACCESS_LOG_SQL),
    (web.access_log_quarantine, web.ACCESS_LOG_QUARANTINE_SQL),
    (web.url_view_counts, web.URL_VIEW_COUNTS_SQL),
    (web.hot_urls, web.HOT_URLS_SQL),
    (web.hot_urls_job, web.HOT_URLS_JOB_SQL),
    (web.bounded_watermark_audit, web.BOUNDED_WATERMARK_AUDIT_SQL),
    (web.lateness_loss_by_delay, web.LATENESS_LOSS_BY_DELAY_SQL),
    (ads.ad_click_cap, ads.AD_CLICK_CAP_SQL),
    (ads.ad_blacklist_warnings, ads.AD_BLACKLIST_WARNINGS_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.ad_clicks_by_province_uncapped, ads.AD_CLICKS_BY_PROVINCE_UNCAPPED_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (marketing.marketing_channel_daily_funnel, marketing.MARKETING_CHANNEL_DAILY_FUNNEL_SQL),
    (logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_triples, logins.LOGIN_FAIL_TRIPLES_SQL),
    (logins.login_ip_history, logins.LOGIN_IP_HISTORY_SQL),
    (payments.tx_matched, payments.TX_MATCHED_SQL),
    (payments.tx_unmatched_payments, payments.TX_UNMATCHED_PAYMENTS_SQL),
    (payments.tx_unmatched_receipts, payments.TX_UNMATCHED_RECEIPTS_SQL),
    (payments.tx_match_delay_by_channel, payments.TX_MATCH_DELAY_BY_CHANNEL_SQL),
    (payments.ingest_transactions, payments.INGEST_TRANSACTIONS_SQL),
    (sensors.readings_above_threshold, sensors.READINGS_ABOVE_THRESHOLD_SQL),
    (sensors.even_sensor_readings, sensors.EVEN_SENSOR_READINGS_SQL),
    (sensors.shard_readings, sensors.SHARD_READINGS_SQL),
    (sensors.split_select_readings, sensors.SPLIT_SELECT_READINGS_SQL),
    (sensors.freezing_alarms, sensors.FREEZING_ALARMS_SQL),
    (sensors.sensor_window_min_max, sensors.SENSOR_WINDOW_MIN_MAX_SQL),
    (sensors.sensor_window_avg, sensors.SENSOR_WINDOW_AVG_SQL),
    (sensors.sensor_window_min, sensors.SENSOR_WINDOW_MIN_SQL),
    (sensors.sensor_window_sum_first, sensors.SENSOR_WINDOW_SUM_FIRST_SQL),
    (sensors.arrival_time_window_counts, sensors.ARRIVAL_TIME_WINDOW_COUNTS_SQL),
    (sensors.arrival_time_min_max, sensors.ARRIVAL_TIME_MIN_MAX_SQL),
    (sensors.sensor_hourly_profile, sensors.SENSOR_HOURLY_PROFILE_SQL),
    (sensors.switch_gate_readings, sensors.SWITCH_GATE_READINGS_SQL),
    (sensors.late_row_split, sensors.LATE_ROW_SPLIT_SQL),
    (keyed.ingest_keyed_times, keyed.INGEST_KEYED_TIMES_SQL),
    (keyed.window_last_arrived, keyed.WINDOW_LAST_ARRIVED_SQL),
    (keyed.window_last_value_drop_late, keyed.WINDOW_LAST_VALUE_DROP_LATE_SQL),
    (keyed.punctuated_watermark_audit, keyed.PUNCTUATED_WATERMARK_AUDIT_SQL),
    (keyed.allowed_lateness_firings, keyed.ALLOWED_LATENESS_FIRINGS_SQL),
    (ads.ad_conversion_job, ads.AD_CONVERSION_SQL),
    (logins.login_attack_incidents, logins.LOGIN_ATTACK_INCIDENTS_SQL),
    (payments.order_payment_timeouts, payments.ORDER_PAYMENT_TIMEOUTS_SQL),
    (sensors.sensor_gap_report, sensors.SENSOR_GAP_REPORT_SQL),
    (visits.clickstream_sessions_job, visits.CLICKSTREAM_SESSIONS_SQL),
    (visits.visitor_retention_daily, visits.VISITOR_RETENTION_DAILY_SQL),
    (visits.categories_bought_together, visits.CATEGORIES_BOUGHT_TOGETHER_SQL),
    (marketing.install_to_purchase_funnel, marketing.INSTALL_TO_PURCHASE_FUNNEL_SQL),
    (web.page_navigation_flows, web.PAGE_NAVIGATION_FLOWS_SQL),
    (sensors.sensor_outlier_readings, sensors.SENSOR_OUTLIER_READINGS_SQL),
    (text.word_count_windows, text.WORD_COUNT_WINDOWS_SQL),
    (text.search_index_documents, text.SEARCH_INDEX_DOCUMENTS_SQL),
]

# The odd copy is as large as sf0.01; the widest window job runs on the
# smallest tables only to keep the suite quick.
SMALL_ONLY = {marketing.marketing_total}


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck_connection(os.path.join(data_root, name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("plan,sql", PAIRS, ids=[p.__name__ for p, _ in PAIRS])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_plan_matches_reference_sql(spark, data_root, connections, plan, sql, tables):
    if tables == "odd" and plan in SMALL_ONLY:
        pytest.skip("covered on the smallest tables")
    folder = os.path.join(data_root, tables)
    got, want = compare(plan(spark, folder), connections[tables], sql)
    assert len(got) == len(want)
    assert got == want
