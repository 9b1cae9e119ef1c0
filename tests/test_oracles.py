"""Each query against a DuckDB statement of the same result, on the small and the odd tables."""

import pytest

from tests.helpers import assert_same, duck
from tidemark.plans import behavior_jobs, ingest, items, pageviews, sensor_quality, sensors, shoppers, urls, visits, words

CASES = [
    (ingest.ingest_behavior, ingest.INGEST_BEHAVIOR_SQL),
    (ingest.ingest_access_log, ingest.INGEST_ACCESS_LOG_SQL),
    (ingest.ingest_sensor, ingest.INGEST_SENSOR_SQL),
    (items.item_window_counts, items.ITEM_WINDOW_COUNTS_SQL),
    (items.hot_items, items.HOT_ITEMS_SQL),
    (items.hot_items_all_behaviors, items.HOT_ITEMS_ALL_BEHAVIORS_SQL),
    (items.mean_event_time, items.MEAN_EVENT_TIME_SQL),
    (behavior_jobs.hot_items_job, behavior_jobs.HOT_ITEMS_JOB_SQL),
    (behavior_jobs.hot_items_all_behaviors_job, behavior_jobs.HOT_ITEMS_ALL_BEHAVIORS_JOB_SQL),
    (pageviews.hourly_page_views, pageviews.HOURLY_PAGE_VIEWS_SQL),
    (pageviews.hourly_page_views_salted, pageviews.HOURLY_PAGE_VIEWS_SQL),
    (behavior_jobs.hourly_page_views_job, behavior_jobs.HOURLY_PAGE_VIEWS_JOB_SQL),
    (behavior_jobs.page_views_salted_job, behavior_jobs.HOURLY_PAGE_VIEWS_JOB_SQL),
    (shoppers.category_conversion_report, shoppers.CATEGORY_CONVERSION_SQL),
    (shoppers.abandoned_carts_report, shoppers.ABANDONED_CARTS_SQL),
    (shoppers.hourly_unique_visitors, shoppers.HOURLY_UNIQUE_VISITORS_SQL),
    (shoppers.shopper_retention_report, shoppers.SHOPPER_RETENTION_SQL),
    (visits.web_visits_job, visits.WEB_VISITS_SQL),
    (visits.page_paths_report, visits.PAGE_PATHS_SQL),
    (sensor_quality.sensor_quality_report, sensor_quality.SENSOR_QUALITY_SQL),
    (urls.url_window_counts, urls.URL_WINDOW_COUNTS_SQL),
    (urls.hot_urls, urls.HOT_URLS_SQL),
    (urls.hot_urls_job, urls.HOT_URLS_JOB_SQL),
    (urls.url_counts_allowed_lateness, urls.URL_COUNTS_ALLOWED_LATENESS_SQL),
    (urls.late_events, urls.LATE_EVENTS_SQL),
    (urls.hot_urls_revised, urls.HOT_URLS_REVISED_SQL),
    (sensors.split_by_threshold, sensors.SPLIT_HIGH_SQL),
    (sensors.merge_branches, sensors.MERGE_BRANCHES_SQL),
    (sensors.connect_and_map, sensors.CONNECT_AND_MAP_SQL),
    (sensors.route_side_output, sensors.ROUTE_SIDE_OUTPUT_SQL),
    (sensors.running_min_by, sensors.RUNNING_MIN_BY_SQL),
    (sensors.latest_ts_min_temp, sensors.LATEST_TS_MIN_TEMP_SQL),
    (sensors.latest_ts_max_temp, sensors.LATEST_TS_MAX_TEMP_SQL),
    (sensors.sensor_window_sizes, sensors.SENSOR_WINDOW_SIZES_SQL),
    (sensors.sensor_tumbling_reduce, sensors.SENSOR_TUMBLING_REDUCE_SQL),
    (sensors.sensor_sessions, sensors.SENSOR_SESSIONS_SQL),
    (sensors.table_group_count, sensors.TABLE_GROUP_COUNT_SQL),
    (sensors.table_select_filter, sensors.TABLE_SELECT_FILTER_SQL),
    (sensors.sql_filter, sensors.SQL_FILTER_SQL),
    (sensors.columns_by_name, sensors.COLUMNS_BY_NAME_SQL),
    (sensors.columns_by_position, sensors.COLUMNS_BY_POSITION_SQL),
    (sensors.event_time_column, sensors.EVENT_TIME_COLUMN_SQL),
    (sensors.retract_stream, sensors.RETRACT_STREAM_SQL),
    (words.tokenize, words.TOKENS_SQL),
    (words.filter_nonempty, words.NONEMPTY_TOKENS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same(query(spark, base), duck(base), sql)
