from cinelake.session import recommended_settings


def test_partitions_follow_input_size():
    small = recommended_settings(10 * (1 << 30))
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = recommended_settings(100 * (1 << 40))
    assert big["spark.sql.shuffle.partitions"] == "409600"
    mid = recommended_settings(500 * (1 << 30))
    assert mid["spark.sql.shuffle.partitions"] == "2000"
    assert mid["spark.sql.adaptive.enabled"] == "true"
