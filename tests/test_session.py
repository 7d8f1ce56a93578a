from starwright.session import keep_state_on_disk, warehouse_conf


def test_partitions_grow_with_input_and_respect_cores():
    small = warehouse_conf(10 * 1024**2, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = warehouse_conf(100 * 1024**4, total_cores=8000)  # 100 TiB on 1000 executors of 8 cores
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    few = warehouse_conf(100 * 1024**4, total_cores=1000)  # fewer cores, same partition size
    assert few["spark.sql.shuffle.partitions"] == big["spark.sql.shuffle.partitions"]
    mid = warehouse_conf(1024**4, total_cores=800)  # 1 TiB
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_streams_save_only_changed_state(spark):
    keep_state_on_disk(spark)
    rocksdb = "spark.sql.streaming.stateStore.rocksdb"
    assert spark.conf.get(f"{rocksdb}.changelogCheckpointing.enabled") == "true"
    assert spark.conf.get(f"{rocksdb}.trackTotalNumberOfRows") == "false"
