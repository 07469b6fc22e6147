"""Tests for the default SparkSession configuration."""

from shelftalk.session import get_spark


def test_defaults_to_64_mib_splits_with_spark_ui_disabled(spark):
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert spark.sparkContext.uiWebUrl is None


def test_explicit_config_is_not_overridden(configure):
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    assert (
        get_spark(log_level="OFF").conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    )
