"""Streams give the batch result however a delivery is cut into files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlake.operators.deliveries import POD_MEASURES
from costlake.sources.tables import AWS_BILL, POD_USAGE
from costlake.streaming import cluster_usage, marks


def rows_of(spark, schema, rows):
    """Rows with the given columns of a raw table; the others are NULL."""
    given = spark.createDataFrame([{k: str(v) if k != "manifest_id" else v for k, v in r.items()} for r in rows],
                                  ", ".join(f"{c} {'bigint' if c == 'manifest_id' else 'string'}" for c in rows[0]))
    return given.select(*[(F.col(f.name) if f.name in rows[0] else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


@pytest.fixture()
def manifests(spark):
    day = dt.datetime(2026, 10, 2)
    return spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=1))], "manifest_id bigint, manifest_creation_datetime timestamp")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_daily_usage_of_a_delivery_in_several_files(spark, manifests, tmp_path, order):
    pod = lambda manifest, hour, cores: {
        "source": "s", "manifest_id": manifest, "interval_start": f"2026-10-01 {hour:02d}:00:00 +0000 UTC", "namespace": "n", "pod": "p", "node": "m",
        **dict.fromkeys(POD_MEASURES, 0.0), "pod_usage_cpu_core_seconds": 3600.0 * cores}
    files = [[pod(2, h, 1) for h in range(10)], [pod(2, h, 1) for h in range(10, 24)], [pod(1, h, 5) for h in range(12)], [pod(2, 3, 1), pod(2, 23, 1)]]
    landing, store, progress = (str(tmp_path / x) for x in ("landing", "store", "progress"))
    for n in order:
        rows_of(spark, POD_USAGE, files[n]).coalesce(1).write.mode("append").parquet(landing)
        cluster_usage.start(spark, landing, manifests, store, progress, max_files_per_trigger=1)
    assert [r.cpu_usage_core_hours for r in cluster_usage.read_daily(spark, store).collect()] == [24.0]
    # The day is stored once, whatever the number of batches: 24 hours of one delivery and 12 of the other.
    assert spark.read.parquet(f"{store}/rows").count() == 36 and len(list((tmp_path / "store" / "rows").rglob("*.parquet"))) == 1


def test_marks_of_a_delivery_in_several_files(spark, manifests, tmp_path):
    line = lambda manifest, hour: {"manifest_id": manifest, "identity_line_item_id": f"line-{hour}", "line_item_resource_id": "i-1", "product_instance_type": "m5",
                                   "line_item_usage_start_date": f"2026-10-01 {hour:02d}:00:00"}
    files = [[line(1, 7)], [line(1, 5), line(1, 7)], [line(2, 9), line(2, 5)], [line(2, 8), line(2, 6)]]
    landing, store, progress = (str(tmp_path / x) for x in ("landing", "store", "progress"))
    for rows in files:
        rows_of(spark, AWS_BILL, rows).coalesce(1).write.mode("append").parquet(landing)
        marks.start(spark, landing, manifests, store, progress, max_files_per_trigger=1)
    found = marks.read_marks(spark, store).collect()
    assert [(r.mark.hour, r.emitted) for r in found] == [(9, 4)]
