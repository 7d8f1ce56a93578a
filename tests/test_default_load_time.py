from datetime import datetime, timedelta, timezone

from starwright.plans import jobs, loads


def test_staging_is_stamped_with_the_current_time(spark, data_dir):
    wh = jobs.new_warehouse(spark)
    loads.update_staging(wh, jobs.sources_at(spark, f"{data_dir}/sf0.001", jobs.LOAD_TIMES[0]))
    ((stamp, _),) = wh.history("last_update")
    age = datetime.now(timezone.utc).replace(tzinfo=None) - datetime.fromisoformat(stamp)
    assert timedelta(0) <= age < timedelta(hours=1)


def test_full_load_logs_one_current_time(spark, data_dir):
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = jobs.full_load_current_time(spark, f"{data_dir}/sf0.001").collect()
    assert {r.table_name for r in rows} == {"staging.inventory", "staging.staff"}
    (stamp,) = {r.update_dt for r in rows}
    assert before <= stamp <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert all(r.staged_rows > 0 for r in rows)
