"""Column functions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from costlake.functions.cloud import azure_quantity_unit, gcp_first_credit
from costlake.functions.labels import (
    azure_tags, bad_label_pieces, kv_array_to_map, overlay, parse_cluster_labels,
)
from costlake.functions.times import azure_date, cluster_date, cluster_time
from costlake.plans.tags import remap_tags


def test_cluster_labels(spark):
    rows = [
        ("label_app:web|label_env:prod", {"app": "web", "env": "prod"}, 0),
        ("", {}, 1),
        (None, {}, 1),
        ("label_broken", {}, 1),
        ("label_a:b:c|label_x:1", {"x": "1"}, 1),
        ("label_k:1|label_k:2", {"k": "2"}, 0),
        ("label_label_z:q|plain:v|label_e:", {"label_z": "q", "plain": "v", "e": ""}, 0),
        ("label_a:1|", {"a": "1"}, 1),
        ("a:1|a:2|b:3|a:4", {"a": "4", "b": "3"}, 0),
        ("label_App:Prod| label_sp : x ", {"App": "Prod", " label_sp ": " x "}, 0),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = df.select(parse_cluster_labels(F.col("t")).alias("m"), bad_label_pieces(F.col("t")).alias("b")).collect()
    for (text, want, bad), g in zip(rows, got):
        assert g["m"] == want, text
        assert g["b"] == bad, text


def test_overlay_right_wins(spark):
    df = spark.createDataFrame([({"a": "1", "b": "1"}, {"b": "2"}, {"a": "3", "c": "3"})],
                               "n map<string,string>, s map<string,string>, p map<string,string>")
    assert df.select(overlay(F.col("n"), F.col("s"), F.col("p"))).first()[0] == {"a": "3", "b": "2", "c": "3"}


def test_azure_fields(spark):
    # made up for the test: Azure tag texts in each shape, and dates in both formats
    df = spark.createDataFrame([
        ('{"app": "web","environment": "Prod"}', "2026-11-13"),
        ('"app": "cron","environment": "dev"', "11/23/2026"),
        ("", "junk"),
        ("not json at all", None),
    ], "tags string, d string")
    got = df.select(azure_tags(F.col("tags")).alias("t"), azure_date(F.col("d")).alias("d")).collect()
    assert got[0]["t"] == {"app": "web", "environment": "Prod"} and got[0]["d"] == dt.date(2026, 11, 13)
    assert got[1]["t"] == {"app": "cron", "environment": "dev"} and got[1]["d"] == dt.date(2026, 11, 23)
    assert got[2]["t"] == {} and got[2]["d"] is None
    assert got[3]["t"] == {}


def test_azure_units(spark):
    df = spark.createDataFrame([(2.0, "10 Hours", "Virtual Machines"), (2.0, "100 Hours", "Virtual Machines"),
                                (2.0, "100 Hours", "Storage"), (2.0, "1 Hour", "Virtual Machines"),
                                (2.0, "1 GB/Month", "Storage"), (2.0, "1 Count", "Bandwidth"), (2.0, "1/Month", "Storage")],
                               "q double, u string, c string")
    q, u = azure_quantity_unit(F.col("q"), F.col("u"), F.col("c"))
    assert [tuple(r) for r in df.select(q, u).collect()] == [
        (20.0, "Hrs"), (2.0, "Hrs"), (200.0, "Hrs"), (2.0, "Hrs"), (2.0, "GB-Mo"), (2.0, "Count"), (2.0, "1/Month")]


def test_gcp_parsing(spark):
    # made up for the test: credits in JSON, Python-style and junk forms
    df = spark.createDataFrame([
        ("[{'name': 'SUD', 'amount': -0.5, 'full_name': None}, {'name': 'Promo', 'amount': -0.25}]",),
        ('[{"name": "SUD", "amount": -0.125, "full_name": ""}]',),
        ("[]",), ("junk",), (None,),
    ], "c string")
    assert [r[0] for r in df.select(gcp_first_credit(F.col("c"))).collect()] == [-0.5, -0.125, 0.0, 0.0, 0.0]
    labels = spark.createDataFrame([('[{"key": "a", "value": "1"}, {"key": "a", "value": "2"}, {"key": "b", "value": "x"}]',),
                                    ("junk",), ("[]",)], "t string")
    assert [r[0] for r in labels.select(kv_array_to_map(F.col("t"))).collect()] == [{"a": "2", "b": "x"}, {}, {}]


def test_cluster_times(spark):
    df = spark.createDataFrame([("2026-10-11 23:00:00 +0000 UTC",)], "t string")
    r = df.select(cluster_time(F.col("t")).alias("ts"), cluster_date(F.col("t")).alias("d")).first()
    assert r["d"] == dt.date(2026, 10, 11)
    assert r["ts"] == dt.datetime(2026, 10, 11, 23, 0)


def test_remap_tags(spark):
    mapping = {"environment": "env", "team": "owner", "openshift_project": "project", "squad": "owner"}
    df = spark.createDataFrame([
        ({"environment": "prod", "app": "web"},),
        ({"environment": "prod", "env": "dev", "team": "a"},),
        ({"team": "a", "squad": "b"},),
        ({},),
    ], "t map<string,string>")
    got = [r[0] for r in df.select(remap_tags(F.col("t"), mapping)).collect()]
    assert got[0] == {"env": "prod", "app": "web"}
    assert got[1] == {"env": "dev"}
    assert got[2] == {"owner": "b"}
    assert got[3] == {}
