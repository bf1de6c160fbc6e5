"""Values of ledger and extract jobs that only show on rows built for them."""

import pytest
from pyspark.sql import functions as F

from costlake.operators.deliveries import clean_pods
from costlake.plans import attribution, cloud, extracts, ledger, rating
from costlake.plans.cluster import pod_ledger
from costlake.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return Tables(spark, sf_small)


def test_vms_that_share_a_node_pay_for_their_own_use(tables):
    pods = ledger.vm_pod_rows(tables.pod_usage).select(*tables.pod_usage.columns)
    twins = pods.withColumn("pod", F.concat("pod", F.lit("-twin"))).withColumn(
        "pod_labels", F.regexp_replace("pod_labels", r"(label_vm_kubevirt_io_name:[^|]*)", "$1-twin"))
    total = lambda p: ledger.vm_summary(p, tables.storage_usage, tables.manifests, tables.price_lists).agg(F.sum("compute_cost"), F.count("*")).first()
    alone, both = total(pods), total(pods.union(twins))
    assert alone[0] > 0 and both[0] == pytest.approx(2 * alone[0]) and both[1] == 2 * alone[1]


def test_metering_has_one_record_per_tagged_instance_hour(tables):
    lines = cloud.aws_lines(tables.aws_bill, tables.manifests)
    records = extracts.metering_records(lines).cache()
    assert records.count() == records.select("record_id").distinct().count() > 0
    untagged = lines.withColumn("tags", F.create_map().cast("map<string,string>"))
    assert extracts.metering_records(untagged).isEmpty()
    assert extracts.metering_records(lines.withColumn("line_item_line_item_type", F.lit("SavingsPlanNegation"))).isEmpty()


def test_recomputed_days_bring_an_earlier_ledger_up_to_date(spark, tables, sf_small):
    rows = lambda df: {(r.source, r.usage_date, r.namespace, r.node): round(r.cpu_usage_core_hours, 6) for r in df.collect()}
    current = rows(pod_ledger(clean_pods(tables.pod_usage, tables.manifests)))
    earlier = rows(pod_ledger(clean_pods(ledger.before_latest_delivery(tables.pod_usage, tables.manifests), tables.manifests)))
    assert earlier != current
    assert rows(ledger.replace_source_days_job(spark, sf_small)) == current


def test_markup_takes_the_first_list_of_all_matched_clusters(spark):
    line = spark.createDataFrame([("l1", "i-1", 100.0)], "identity_line_item_id string, line_item_resource_id string, cost double").select(
        "identity_line_item_id", "line_item_resource_id", F.to_date(F.lit("2026-10-05")).alias("usage_date"), F.col("line_item_resource_id").alias("resource_id"),
        *[F.col("cost").alias(c) for c in ("line_item_unblended_cost", "line_item_blended_cost", "savings_plan_savings_plan_effective_cost", "amortized_cost")])
    pods = spark.createDataFrame([("a", "n1", "i-1"), ("b", "n2", "i-1")], "source string, node string, resource_id string")
    lists = spark.sql("""SELECT id AS price_list_id, 'm' AS cost_model_id, 'USD' AS currency, 'cpu' AS distribution, array(source) AS source_uuids,
        named_struct('value', percent, 'unit', 'percent') AS markup, DATE'2026-10-01' AS effective_start_date, DATE'2026-12-31' AS effective_end_date,
        priority, TIMESTAMP'2026-09-01' AS updated_timestamp FROM VALUES (1L, 'a', 10D, 5), (2L, 'b', 20D, 1) AS v(id, source, percent, priority)""")
    assert [r.unblended_markup for r in attribution.apply_markup(line, pods, lists).collect()] == [20.0]


def test_equal_machine_names_in_two_namespaces_stay_apart(tables):
    pods = ledger.vm_pod_rows(tables.pod_usage).select(*tables.pod_usage.columns)
    summary = lambda p: {(r.source, r.namespace, r.vm_name): r.compute_cost for r in ledger.vm_summary(p, tables.storage_usage, tables.manifests, tables.price_lists).collect()}
    once, twice = summary(pods), summary(pods.union(pods.withColumn("namespace", F.lit("elsewhere"))))
    assert sum(once.values()) > 0 and len(twice) == 2 * len(once)
    assert all(twice[key] == pytest.approx(cost) == twice[key[0], "elsewhere", key[2]] for key, cost in once.items())


PRICE_LIST = """SELECT 1L AS price_list_id, 'm' AS cost_model_id, 'USD' AS currency, 'cpu' AS distribution, array('s') AS source_uuids,
    named_struct('value', 0D, 'unit', 'percent') AS markup, DATE'2026-01-01' AS effective_start_date, DATE'2026-12-31' AS effective_end_date, 1 AS priority,
    TIMESTAMP'2026-01-01' AS updated_timestamp, array(named_struct('metric', named_struct('name', '{metric}'), 'cost_type', 'Supplementary',
    'tiered_rates', array(named_struct('value', {flat}D, 'unit', 'USD', 'usage_start', 0D, 'usage_end', 0D)), 'tag_rates', {tags})) AS rates"""
TAG_RATES = """named_struct('tag_key', '{key}', 'tag_values', array(named_struct('tag_value', '{value}', 'value', 300D, 'unit', 'USD', 'default', false, 'description', ''),
    named_struct('tag_value', 'rest', 'value', 30D, 'unit', 'USD', 'default', true, 'description', '')))"""


def test_gpus_pay_tag_rates_only(spark):
    gpu = spark.createDataFrame(
        [(f"2026-11-03 {hour:02}:00:00 +0000 UTC", "s", 1, "ai", "n", f"p{model}", model, "nvidia.com/gpu", model, None, profile, 3600.0)
         for hour in range(12) for model, profile in (("A100", "3g.20gb"), ("T4", None))],
        "interval_start string, source string, manifest_id bigint, namespace string, node string, pod string, gpu_uuid string, gpu_vendor_name string, "
        "gpu_model_name string, mig_instance_id string, mig_profile string, gpu_pod_uptime double")
    manifests = spark.sql("SELECT 1L AS manifest_id, TIMESTAMP'2026-11-04' AS manifest_creation_datetime")
    cost = lambda **terms: {r.gpu_uuid: r.cost for r in rating.rate_gpus(gpu, manifests, spark.sql(PRICE_LIST.format(metric="gpu_cost_per_month", **terms))).collect()}
    tagged = TAG_RATES.format(key="nvidia_com_gpu", value="A100")
    assert cost(flat=0, tags=tagged) == pytest.approx({"A100": 300 / 30 * 0.5 * 3 / 7, "T4": 30 / 30 * 0.5})
    assert cost(flat=50, tags="CAST(NULL AS STRUCT<tag_key: STRING, tag_values: ARRAY<STRUCT<tag_value: STRING, value: DOUBLE, unit: STRING, default: BOOLEAN, description: STRING>>>)") == {}


def test_projects_pay_by_the_labels_of_the_whole_day(spark):
    """The fee's key stands only on the first row; the second delivery changes the value of another key."""
    labels = spark.createDataFrame(
        [("2026-11-03 01:00:00 +0000 UTC", "s", 1, "web", "label_tier:gold|label_env:a"), ("2026-11-03 02:00:00 +0000 UTC", "s", 2, "web", "label_env:b")],
        "interval_start string, source string, manifest_id bigint, namespace string, namespace_labels string")
    pods = spark.createDataFrame([("2026-11-03 01:00:00 +0000 UTC", "s", "web", node) for node in ("n1", "n2")], "interval_start string, source string, namespace string, node string")
    fees = lambda key, value: [(r.node, r.tag_value, r.cost) for r in rating.rate_projects_by_tag(labels, pods, spark.sql(
        PRICE_LIST.format(metric="project_per_month", flat=0, tags=TAG_RATES.format(key=key, value=value)))).orderBy("node").collect()]
    assert fees("tier", "gold") == [("n1", "gold", 5.0), ("n2", "gold", 5.0)]
    assert fees("env", "b") == [("n1", "b", 5.0), ("n2", "b", 5.0)]
