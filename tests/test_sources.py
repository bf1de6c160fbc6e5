"""Delivered CSV reports read back into the declared tables: exact round trips of the sample
tables, every header form, and cells that do not parse."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.plans.cloud import aws_lines
from costlake.sources.reports import CSV_TABLES, header_mapping, read_delivery, snake_name
from costlake.sources.tables import SCHEMAS, read_table


def _as_text(df, table):
    """Every declared column as CSV text (timestamps in ISO form with a Z)."""
    out = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def _write_csv(df, headers):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "delivery")
    (df.toDF(*headers).write.option("header", True).option("escape", '"').option("compression", "gzip")
     .csv(path))
    return path


def _empty_as_null(df):
    """What a CSV round trip keeps: CSV has no NULL, so an empty text cell reads as NULL and
    an empty measure as 0."""
    def kept(c, t):
        if t == "string":
            return F.when(F.col(c) != "", F.col(c)).alias(c)
        if t in ("double", "bigint", "int"):
            return F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
        return F.col(c)
    return df.select(*[kept(c, t) for c, t in df.dtypes])


def test_header_forms_map_to_declared_columns():
    m = header_mapping("aws_bill", ["lineItem/UsageAmount", "bill/BillingEntity", "savingsPlan/SavingsPlanEffectiveCost",
                                    "resourceTags/user:app", "resourceTags/user:cost-center", "costCategory/team",
                                    "product/sku", "identity/LineItemId"])
    assert m == {"lineItem/UsageAmount": "line_item_usage_amount", "bill/BillingEntity": "bill_billing_entity",
                 "savingsPlan/SavingsPlanEffectiveCost": "savings_plan_savings_plan_effective_cost",
                 "resourceTags/user:app": "resource_tags_user_app",
                 "resourceTags/user:cost-center": "resource_tags_user_cost_center",
                 "costCategory/team": "cost_category_team", "identity/LineItemId": "identity_line_item_id"}
    assert header_mapping("azure_bill", ["ResourceGroupName", "InstanceName", "meterCategory"]) == {
        "ResourceGroupName": "ResourceGroup", "InstanceName": "ResourceId", "meterCategory": "MeterCategory"}
    assert snake_name("lineItem/UnblendedCost") == "line_item_unblended_cost"


def test_aws_bill_round_trip_with_camel_case_headers(spark, sf_small):
    original = read_table(spark, sf_small, "aws_bill")
    text = _as_text(original, "aws_bill")
    camel = {"line_item_usage_amount": "lineItem/UsageAmount", "line_item_unblended_cost": "lineItem/UnblendedCost",
             "line_item_usage_start_date": "lineItem/UsageStartDate", "product_region": "product/region",
             "resource_tags_user_app": "resourceTags/user:app", "cost_category_cost_center": "costCategory/cost_center"}
    path = _write_csv(text, [camel.get(c, c) for c in text.columns])
    back = read_delivery(spark, [path], "aws_bill")
    assert back.columns == original.columns
    assert back.count() == original.count()
    expected = _empty_as_null(original)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


@pytest.mark.parametrize("table", CSV_TABLES)
def test_round_trip_of_every_delivered_table(spark, sf_small, table):
    original = read_table(spark, sf_small, table)
    path = _write_csv(_as_text(original, table), original.columns)
    back = read_delivery(spark, [path], table)
    expected = _empty_as_null(original)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_cells_that_do_not_parse(spark):
    # Made-up delivery rows: a measure that is not a number, an empty measure and a
    # missing column (node_role), with the source and manifest given by the caller.
    header = ["interval_start", "namespace", "pod", "node", "pod_usage_cpu_core_seconds", "pod_request_cpu_core_seconds"]
    rows = [("2026-11-01 00:00:00 +0000 UTC", "ns", "p1", "n1", "n/a", "3600"),
            ("2026-11-01 01:00:00 +0000 UTC", "ns", "p1", "n1", None, "7.5")]
    path = _write_csv(spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(6))), header)
    got = sorted(read_delivery(spark, [path], "pod_usage", source="s", manifest_id=9).collect(),
                 key=lambda r: r["interval_start"])
    assert [r["pod_usage_cpu_core_seconds"] for r in got] == [0.0, 0.0]
    assert [r["pod_request_cpu_core_seconds"] for r in got] == [3600.0, 7.5]
    assert all(r["source"] == "s" and r["manifest_id"] == 9 and r["node_role"] is None for r in got)
    assert got[0]["interval_start"] == "2026-11-01 00:00:00 +0000 UTC"


def test_azure_old_names_and_dates(spark):
    # Made-up rows in an older Azure export layout.
    header = ["ResourceGroupName", "InstanceName", "Date", "Quantity", "BillingPeriodStartDate"]
    rows = [("rg", "/subscriptions/x/vm1", "11/02/2026", "2.5", "11/01/2026")]
    path = _write_csv(spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(5))), header)
    r = read_delivery(spark, [path], "azure_bill", source="a", manifest_id=1).first()
    assert (r["ResourceGroup"], r["ResourceId"], r["Date"], r["Quantity"]) == ("rg", "/subscriptions/x/vm1", "11/02/2026", 2.5)
    assert r["BillingPeriodStartDate"].strftime("%Y-%m-%d") == "2026-11-01"


def test_undeclared_aws_tags_reach_the_tag_map(spark):
    # Made-up lines of a plain (not gzip) two-file delivery with a tag key the schema does not declare.
    header = ["identity/LineItemId", "lineItem/UsageStartDate", "lineItem/UnblendedCost",
              "resourceTags/user:app", "resourceTags/user:cost-center", "costCategory/team"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("l1", "2026-11-01T00:00:00Z", "1.5", "web", "cc-1", "blue"),
            ("l2", "2026-11-01T01:00:00Z", "oops", "", "cc-2", "")]
    (spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(6))).toDF(*header).repartition(2)
     .write.option("header", True).option("escape", '"').csv(os.path.join(folder, "d")))
    bill = read_delivery(spark, [os.path.join(folder, "d")], "aws_bill", source="s", manifest_id=1)
    manifests = spark.createDataFrame([], SCHEMAS["manifests"])
    got = {r["identity_line_item_id"]: r for r in aws_lines(bill, manifests).collect()}
    assert got["l1"]["tags"] == {"app": "web", "cost_center": "cc-1"}
    assert got["l1"]["cost_category"] == {"team": "blue"}
    assert got["l2"]["tags"] == {"cost_center": "cc-2"} and got["l2"]["cost_category"] == {}
    assert (got["l1"]["line_item_unblended_cost"], got["l2"]["line_item_unblended_cost"]) == (1.5, 0.0)
    assert got["l1"]["usage_date"].isoformat() == "2026-11-01"
