"""Landing against the upstream and the stored bodies, page durations, and day summaries."""

import pytest

from pagewright.plans import evidence, fold
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (evidence.compare_upstream, evidence.COMPARE_UPSTREAM_SQL), (evidence.verify_landing_against_raw, evidence.VERIFY_LANDING_AGAINST_RAW_SQL),
    (fold.page_durations, fold.PAGE_DURATIONS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
