"""Audits and warehouse reports agree with their reference SQL."""

import os

import pytest

from gridstage.operators import audits_sql as q
from gridstage.plans import events, reports

from oracle import assert_same_rows

CASES = [
    (reports.audit_not_null_of, q.AUDIT_NOT_NULL_SQL),
    (reports.audit_primary_key_of, q.AUDIT_PRIMARY_KEY_SQL),
    (reports.audit_unique_of, q.AUDIT_UNIQUE_SQL),
    (reports.audit_domain_of, q.AUDIT_DOMAIN_SQL),
    (reports.audit_foreign_key_of, q.AUDIT_FOREIGN_KEY_SQL),
    (reports.audit_duplicate_points_of, q.AUDIT_DUPLICATE_POINTS_SQL),
    (reports.audit_duplicate_terminals_of, q.AUDIT_DUPLICATE_TERMINALS_SQL),
    (reports.capture_quality_summary_of, q.CAPTURE_QUALITY_SUMMARY_SQL),
    (reports.capture_rate_by_voltage_of, q.CAPTURE_RATE_BY_VOLTAGE_SQL),
    (reports.terminal_silence_of, q.TERMINAL_SILENCE_SQL),
    (reports.busiest_terminals_of, q.BUSIEST_TERMINALS_SQL),
    (reports.voltage_level_profile_of, q.VOLTAGE_LEVEL_PROFILE_SQL),
    (reports.validation_status_counts_of, q.VALIDATION_STATUS_COUNTS_SQL),
    (reports.state_area_conflicts_of, q.STATE_AREA_CONFLICTS_SQL),
    (events.agent_terminal_coverage_of, q.AGENT_TERMINAL_COVERAGE_SQL),
    (events.duplicate_file_deliveries_of, q.DUPLICATE_FILE_DELIVERIES_SQL),
    (reports.event_detail_view_of, q.EVENT_DETAIL_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_constraints_sums_the_audits(spark, folder):
    from gridstage.operators import audits
    from gridstage.sources.warehouse import Warehouse
    tables = Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).tables()
    report = {(r.table_name, r.check_kind): (r.violations, r.passed)
              for r in audits.audit_all_constraints(spark, tables).collect()}
    assert len(report) == 23
    sums = {}
    for kind, df in [("not_null", audits.audit_not_null(tables)), ("primary_key", audits.audit_primary_key(tables)),
                     ("unique", audits.audit_unique(tables)), ("foreign_key", audits.audit_foreign_key(tables))]:
        for r in df.collect():
            sums[(r.table_name, kind)] = sums.get((r.table_name, kind), 0) + r.rows
    for r in audits.audit_domain(tables).collect():
        sums[("evento", "domain")] = sums.get(("evento", "domain"), 0) + r.rows
    for key, (violations, passed) in report.items():
        assert violations == sums.get(key, 0) and passed == (violations == 0)
