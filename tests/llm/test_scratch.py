import pytest

from tieout.llm import scratch


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_write_ends(spark):
    original_value = spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF)
    first, second = (scratch._shuffle_cleanup_enabled(spark) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == original_value == "false"


def test_failed_write_restores_shuffle_cleanup_conf(spark):
    with pytest.raises(Exception, match="broken row"):
        scratch.materialize(
            spark.range(1).selectExpr("INT(raise_error('broken row')) AS n")
        )
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == "false"
