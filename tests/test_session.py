from orderwell.session import ADVISORY_PARTITION_BYTES, recommended_conf


def test_recommended_conf_sizes_shuffle_partitions_from_input():
    small = recommended_conf(None, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    big = recommended_conf(100 * 1024 ** 4, cores=8)  # 100 TB of input
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // ADVISORY_PARTITION_BYTES
    assert big["spark.ui.enabled"] == "false"
