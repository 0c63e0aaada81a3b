"""Jobs over tables without a row end with an empty result, or with a total of nothing."""

import pytest

from pagewright.plans import  storage, upstream
from pagewright.session import new_work_dir
from pagewright.sources.tables import read_table, table_path
from tests.compare import STORES


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir) -> str:
    root = new_work_dir(spark, "empty_tables")
    for name in STORES:
        read_table(spark, small_dir, name).limit(0).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("job", [storage.explosion_factor, storage.approx_explosion_factor])
def test_explosion_factor_keeps_its_overall_row(spark, empty_dir, job):
    [total] = job(spark, empty_dir).collect()
    assert sum(v == 0 for v in total) >= 3
