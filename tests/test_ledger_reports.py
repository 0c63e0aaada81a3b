import pytest

from pagewright.plans import ledger as jobs
from tests.compare import assert_same

CASES = [
    (jobs.apply_controls, jobs.APPLY_CONTROLS_SQL),
    (jobs.runnable_pages, jobs.RUNNABLE_PAGES_SQL),
    (jobs.recover_expired_leases, jobs.RECOVER_EXPIRED_LEASES_SQL),
    (jobs.sweep_to_fixpoint, jobs.SWEEP_TO_FIXPOINT_SQL),
    (jobs.lease_sweep_counts, jobs.LEASE_SWEEP_COUNTS_SQL),
    (jobs.redispatch_pages, jobs.REDISPATCH_PAGES_SQL),
    (jobs.request_counts, jobs.REQUEST_COUNTS_SQL),
    (jobs.status_counts, jobs.STATUS_COUNTS_SQL),
    (jobs.request_progress, jobs.REQUEST_PROGRESS_SQL),
    (jobs.backlog, jobs.BACKLOG_SQL),
    (jobs.health_summary, jobs.HEALTH_SUMMARY_SQL),
    (jobs.worker_liveness, jobs.WORKER_LIVENESS_SQL),
    (jobs.live_workers_by_source, jobs.LIVE_WORKERS_BY_SOURCE_SQL),
    (jobs.source_status, jobs.SOURCE_STATUS_SQL),
    (jobs.latest_request_owners, jobs.LATEST_REQUEST_OWNERS_SQL),
    (jobs.reconcile_unloaded, jobs.RECONCILE_UNLOADED_SQL),
    (jobs.dead_letters, jobs.DEAD_LETTERS_SQL),
    (jobs.stuck_pages, jobs.STUCK_PAGES_SQL),
    (jobs.known_sources, jobs.KNOWN_SOURCES_SQL),
    (jobs.pages_per_owner, jobs.PAGES_PER_OWNER_SQL),
    (jobs.error_frequencies, jobs.ERROR_FREQUENCIES_SQL),
    (jobs.check_constraints, jobs.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
