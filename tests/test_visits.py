import pytest
from compare import diff, duck

from eventlens.plans import behavior, behavior_sql


@pytest.mark.parametrize("name", ["hourly_traffic", "purchase_attribution", "user_sessions"])
def test_matches_reference_sql(spark, table_set, name):
    found = getattr(behavior, name)(spark, table_set)
    assert diff(found, duck(table_set), getattr(behavior_sql, name.upper())) == ""


@pytest.mark.parametrize(
    "written, computed",
    [
        (behavior.stored_behavior, behavior.behavior),
        (behavior.quarantined_records, behavior.rejected_records),
        (behavior.stored_late_views, behavior.late_views),
    ],
)
def test_written_tables_hold_the_computed_rows(spark, data_root, written, computed):
    base = f"{data_root}/odd"
    a, b = written(spark, base), computed(spark, base)
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
