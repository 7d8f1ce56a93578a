from pyspark.sql import functions as F

from starwright.plans import jobs, loads


def test_incremental_staging_sets_invalid_rows_aside(spark, data_dir):
    ts = jobs.LOAD_TIMES[0]
    sources = jobs.sources_at(spark, f"{data_dir}/sf0.001", ts)
    disc, person = sources["src_inventory"], sources["src_staff"]
    # made-up faults: discs without a store, employees with names that are too long
    sources["src_inventory"] = disc.withColumn("store_id", F.lit(None).cast("bigint"))
    sources["src_staff"] = person.withColumn("first_name", F.repeat(F.lit("x"), 99))
    wh = jobs.new_warehouse(spark)
    run = wh.begin("stage_incremental", ts)
    loads.stage_incremental(run, sources, ts)
    run.commit()
    reasons = {r.reason for r in wh.table("quarantine").select("reason").distinct().collect()}
    assert {"null:store_id", "too_long:first_name"} <= reasons
