"""The command line: a calendar load, a full load and row counts."""

import uuid

from starwright.__main__ import main
from starwright.plans import jobs
from starwright.plans.warehouse import Warehouse


def test_load_date_and_full_load(spark, data_dir, capsys):
    root = f"{jobs.checkpoint_root(spark)}/cli-{uuid.uuid4().hex}"
    main(["--warehouse", root, "load-date", "2023-01-01", "730"])
    main(["--warehouse", root, "full-load", f"{data_dir}/sf0.001", "2023-07-01 00:00:00"])
    wh = Warehouse(spark, root)
    assert wh.table("dim_date").count() == 731
    assert wh.table("fact_rental").count() > 0
    assert "fact_payment" in capsys.readouterr().out
