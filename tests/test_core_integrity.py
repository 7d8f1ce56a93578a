"""The loaded core tables keep every declared constraint."""

import pytest

from starwright.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_core_constraints_hold_after_four_loads(spark, data_dir, folder):
    rows = jobs.core_integrity(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == 72
    assert [tuple(r) for r in rows if r.violations != 0] == []
