"""Declared schemas of the raw cost and usage tables, and a reader for them.

Schemas are declared, never inferred: a bill whose file lacks a column still
reads with that column as NULL, and a column of the wrong type fails loudly at
the scan instead of deep inside a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PERIOD = [("report_period_start", S), ("report_period_end", S), ("interval_start", S),
           ("interval_end", S), ("source", S), ("manifest_id", L)]

POD_USAGE = _schema(
    *_PERIOD, ("namespace", S), ("pod", S), ("node", S), ("resource_id", S), ("node_role", S),
    ("pod_usage_cpu_core_seconds", D), ("pod_request_cpu_core_seconds", D),
    ("pod_limit_cpu_core_seconds", D), ("pod_usage_memory_byte_seconds", D),
    ("pod_request_memory_byte_seconds", D), ("pod_limit_memory_byte_seconds", D),
    ("node_capacity_cpu_cores", D), ("node_capacity_cpu_core_seconds", D),
    ("node_capacity_memory_bytes", D), ("node_capacity_memory_byte_seconds", D),
    ("pod_labels", S),
)

STORAGE_USAGE = _schema(
    *_PERIOD, ("namespace", S), ("pod", S), ("persistentvolumeclaim", S), ("persistentvolume", S),
    ("storageclass", S), ("persistentvolumeclaim_capacity_bytes", D),
    ("persistentvolumeclaim_capacity_byte_seconds", D), ("volume_request_storage_byte_seconds", D),
    ("persistentvolumeclaim_usage_byte_seconds", D), ("persistentvolume_labels", S),
    ("persistentvolumeclaim_labels", S), ("node", S), ("csi_driver", S), ("csi_volume_handle", S),
)

NODE_LABELS = _schema(*_PERIOD, ("node", S), ("node_labels", S))

NAMESPACE_LABELS = _schema(*_PERIOD, ("namespace", S), ("namespace_labels", S))

GPU_USAGE = _schema(
    *_PERIOD, ("namespace", S), ("node", S), ("pod", S), ("gpu_uuid", S), ("gpu_model_name", S),
    ("gpu_vendor_name", S), ("gpu_memory_capacity_mib", D), ("gpu_pod_uptime", D),
    ("mig_instance_id", S), ("mig_profile", S), ("mig_strategy", S),
)

VM_USAGE = _schema(
    *_PERIOD, ("namespace", S), ("node", S), ("resource_id", S), ("vm_name", S), ("vm_instance_type", S), ("vm_os", S),
    ("vm_uptime_total_seconds", D), ("vm_cpu_request_cores", D), ("vm_cpu_request_core_seconds", D),
    ("vm_cpu_usage_total_seconds", D), ("vm_memory_request_bytes", D), ("vm_memory_request_byte_seconds", D),
    ("vm_memory_usage_byte_seconds", D), ("vm_disk_allocated_size_byte_seconds", D), ("vm_labels", S),
)

AWS_BILL = _schema(
    ("source", S), ("manifest_id", L), ("identity_line_item_id", S), ("identity_time_interval", S),
    ("bill_invoice_id", S), ("bill_billing_entity", S), ("bill_bill_type", S),
    ("bill_payer_account_id", S), ("bill_billing_period_start_date", TS),
    ("bill_billing_period_end_date", TS), ("line_item_usage_account_id", S),
    ("line_item_line_item_type", S), ("line_item_usage_start_date", TS),
    ("line_item_usage_end_date", TS), ("line_item_product_code", S), ("line_item_usage_type", S),
    ("line_item_operation", S), ("line_item_availability_zone", S), ("line_item_resource_id", S),
    ("line_item_usage_amount", D), ("line_item_normalization_factor", D),
    ("line_item_normalized_usage_amount", D), ("line_item_currency_code", S),
    ("line_item_unblended_rate", D), ("line_item_unblended_cost", D), ("line_item_blended_rate", D),
    ("line_item_blended_cost", D), ("line_item_line_item_description", S),
    ("line_item_legal_entity", S), ("product_product_name", S), ("product_product_family", S),
    ("product_region", S), ("product_instance_type", S), ("product_operating_system", S),
    ("product_vcpu", S), ("product_memory", S), ("pricing_unit", S),
    ("pricing_public_on_demand_cost", D), ("pricing_public_on_demand_rate", D),
    ("savings_plan_savings_plan_effective_cost", D),
    ("resource_tags_user_app", S), ("resource_tags_user_environment", S),
    ("resource_tags_user_team", S), ("resource_tags_user_openshift_project", S),
    ("resource_tags_user_openshift_cluster", S), ("resource_tags_user_openshift_node", S),
    ("cost_category_cost_center", S),
)

AZURE_BILL = _schema(
    ("source", S), ("manifest_id", L), ("SubscriptionId", S), ("SubscriptionName", S),
    ("ResourceGroup", S), ("ResourceLocation", S), ("Date", S), ("MeterCategory", S),
    ("MeterSubCategory", S), ("MeterName", S), ("UnitOfMeasure", S), ("Quantity", D),
    ("EffectivePrice", D), ("CostInBillingCurrency", D), ("UnitPrice", D), ("PayGPrice", D),
    ("ResourceId", S), ("Tags", S), ("AdditionalInfo", S), ("BillingCurrencyCode", S),
    ("BillingPeriodStartDate", TS), ("BillingPeriodEndDate", TS), ("PublisherType", S),
    ("PublisherName", S), ("ChargeType", S), ("ServiceFamily", S), ("ConsumedService", S),
)

GCP_BILL = _schema(
    ("source", S), ("manifest_id", L), ("billing_account_id", S), ("service_id", S),
    ("service_description", S), ("sku_id", S), ("sku_description", S), ("usage_start_time", TS),
    ("usage_end_time", TS), ("project_id", S), ("project_name", S), ("project_labels", S),
    ("labels", S), ("system_labels", S), ("location_region", S), ("location_zone", S),
    ("export_time", TS), ("cost", D), ("currency", S), ("currency_conversion_rate", D),
    ("usage_amount", D), ("usage_unit", S), ("usage_amount_in_pricing_units", D),
    ("usage_pricing_unit", S), ("credits", S), ("invoice_month", S), ("cost_type", S),
    ("resource_name", S), ("resource_global_name", S), ("partition_date", S),
)

MANIFESTS = _schema(
    ("manifest_id", L), ("assembly_id", S), ("source", S), ("provider_type", S), ("cluster_id", S),
    ("cluster_alias", S), ("billing_period_start", DT), ("manifest_creation_datetime", TS),
    ("manifest_completed_datetime", TS), ("num_total_files", I), ("num_processed_files", I),
    ("operator_version", S), ("report_start", TS), ("report_end", TS),
)

_TIER = T.StructType([T.StructField("value", D), T.StructField("unit", S),
                      T.StructField("usage_start", D), T.StructField("usage_end", D)])
_TAG_VALUE = T.StructType([T.StructField("tag_value", S), T.StructField("value", D),
                           T.StructField("unit", S), T.StructField("default", B),
                           T.StructField("description", S)])
_RATE = T.StructType([
    T.StructField("metric", T.StructType([T.StructField("name", S)])),
    T.StructField("cost_type", S),
    T.StructField("tiered_rates", T.ArrayType(_TIER)),
    T.StructField("tag_rates", T.StructType([T.StructField("tag_key", S),
                                             T.StructField("tag_values", T.ArrayType(_TAG_VALUE))])),
])

PRICE_LISTS = _schema(
    ("price_list_id", L), ("cost_model_id", S), ("cost_model_name", S),
    ("source_uuids", T.ArrayType(S)), ("currency", S),
    ("markup", T.StructType([T.StructField("value", D), T.StructField("unit", S)])),
    ("distribution", S),
    ("distribution_info", T.StructType([T.StructField(n, B) for n in (
        "platform_cost", "worker_cost", "network_unattributed", "storage_unattributed",
        "gpu_unallocated")])),
    ("effective_start_date", DT), ("effective_end_date", DT), ("priority", I), ("enabled", B),
    ("rates", T.ArrayType(_RATE)), ("updated_timestamp", TS),
)

ORG_UNITS = _schema(
    ("org_unit_id", S), ("org_unit_name", S), ("org_unit_path", S), ("level", I), ("account_id", S),
    ("account_alias", S), ("created_timestamp", DT), ("deleted_timestamp", DT),
)

EXCHANGE_RATES = _schema(("currency_type", S), ("exchange_rate", D))

SCHEMAS: dict[str, T.StructType] = {
    "pod_usage": POD_USAGE,
    "storage_usage": STORAGE_USAGE,
    "node_labels": NODE_LABELS,
    "namespace_labels": NAMESPACE_LABELS,
    "gpu_usage": GPU_USAGE,
    "vm_usage": VM_USAGE,
    "aws_bill": AWS_BILL,
    "azure_bill": AZURE_BILL,
    "gcp_bill": GCP_BILL,
    "manifests": MANIFESTS,
    "price_lists": PRICE_LISTS,
    "org_units": ORG_UNITS,
    "exchange_rates": EXCHANGE_RATES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.root, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> list[str]:
        return sorted(SCHEMAS)
