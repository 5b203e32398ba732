from tunestar.tuning import scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
