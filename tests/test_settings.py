import pytest

from mailtide import settings
from mailtide.session import build_session
from mailtide.settings import configured


def test_parse_size_follows_spark_size_format():
    assert [settings.parse_size(text) for text in ("-1", "12b", "2k", " 64MB ")] == [
        -1,
        12,
        2_048,
        64 * 2**20,
    ]
    with pytest.raises(ValueError, match="Not a size"):
        settings.parse_size("large")


def test_thresholds_derive_from_partition_size_unless_overridden(spark):
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        assert settings.HOT_KEY_ROWS.get(spark) == 1_024
        with configured(spark, {settings.HOT_KEY_ROWS.key: "7"}):
            assert settings.HOT_KEY_ROWS.get(spark) == 7


def test_recommended_settings_do_not_override_existing_config(spark):
    assert (
        build_session().conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    )
