"""Session defaults never override a running session's own scale settings."""

from costlake.session import build_session


def test_existing_session_keeps_its_shuffle_width(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "123")
    try:
        s = build_session()
        assert s.conf.get("spark.sql.shuffle.partitions") == "123"
        assert s.conf.get("spark.sql.session.timeZone") == "UTC"
        assert s.conf.get("spark.sql.adaptive.enabled") == "true"
        assert s.sparkContext.master == spark.sparkContext.master
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
