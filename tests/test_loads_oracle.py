"""The loads and staging operators agree with their reference SQL on the shared
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from gridstage.plans import loads, loads_sql, reports, staging

from oracle import assert_same_rows

CASES = [
    (loads.load_areas, loads_sql.LOAD_AREAS_SQL),
    (loads.load_states, loads_sql.LOAD_STATES_SQL),
    (loads.load_locations, loads_sql.LOAD_LOCATIONS_SQL),
    (loads.load_terminals, loads_sql.LOAD_TERMINALS_SQL),
    (loads.load_events, loads_sql.LOAD_EVENTS_SQL),
    (loads.load_event_links, loads_sql.LOAD_EVENT_LINKS_SQL),
    (loads.load_event_markers, loads_sql.LOAD_EVENT_MARKERS_SQL),
    (staging.filter_header_rows, loads_sql.FILTER_HEADER_ROWS_SQL),
    (loads.dropped_event_rows_report, loads_sql.DROPPED_EVENT_ROWS_SQL),
    (staging.clean_decimal_text, loads_sql.CLEAN_DECIMAL_TEXT_SQL),
    (staging.clean_voltage_text, loads_sql.CLEAN_SCALED_DIGITS_SQL),
    (staging.clean_index_text, loads_sql.CLEAN_OPTIONAL_INT_SQL),
    (staging.sort_numeric_text, loads_sql.SORT_NUMERIC_TEXT_SQL),
    (staging.assign_surrogate_keys, loads_sql.ASSIGN_SURROGATE_KEYS_SQL),
    (staging.join_first_match, loads_sql.JOIN_FIRST_MATCH_SQL),
    (reports.metadata_row_outcomes_of, loads_sql.METADATA_ROW_OUTCOMES_SQL),
    (reports.validate_metadata_strict_of, loads_sql.VALIDATE_METADATA_STRICT_SQL),
    (reports.distinct_metadata_rows_of, loads_sql.DISTINCT_METADATA_ROWS_SQL),
    (loads.load_terminal_metadata_summary, loads_sql.LOAD_TERMINAL_METADATA_SQL),
    (loads.load_event_log_summary, loads_sql.LOAD_EVENT_LOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), sql, root)


def test_hierarchy_counts_match_reference_sql(spark, sf_small):
    assert_same_rows(reports.event_counts_by_hierarchy_of(spark, sf_small),
                     loads_sql.EVENT_COUNTS_BY_HIERARCHY_SQL, sf_small)
