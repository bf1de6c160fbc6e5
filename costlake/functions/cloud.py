"""Cost-basis, service and unit rules of the three cloud bills."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AWS line types whose amortised cost is the savings-plan effective cost.
SAVINGS_PLAN_AMORTISED_TYPES = ["SavingsPlanCoveredUsage", "SavingsPlanRecurringFee", "SavingsPlanNegation"]
# The daily summary also amortises upfront fees.
SAVINGS_PLAN_AMORTISED_TYPES_SUMMARY = SAVINGS_PLAN_AMORTISED_TYPES + ["SavingsPlanUpfrontFee"]


def aws_amortized_cost(types: list[str] = SAVINGS_PLAN_AMORTISED_TYPES) -> Column:
    """Amortised cost: savings-plan effective cost for savings-plan lines, unblended otherwise."""
    return F.when(F.col("line_item_line_item_type").isin(types),
                  F.col("savings_plan_savings_plan_effective_cost")).otherwise(F.col("line_item_unblended_cost"))


def aws_usage_amount() -> Column:
    """Usage amount, counting 0 for savings-plan negation lines."""
    return F.when(F.col("line_item_line_item_type") == "SavingsPlanNegation", F.lit(0.0)) \
        .otherwise(F.col("line_item_usage_amount"))


def aws_service() -> Column:
    """Marketplace lines are named by product name, all others by product code."""
    return F.when(F.col("bill_billing_entity") == "AWS Marketplace", F.col("product_product_name")) \
        .otherwise(F.col("line_item_product_code"))


def nonempty(c: Column) -> Column:
    """Empty text becomes NULL."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def gcp_first_credit(text: Column) -> Column:
    """Amount of the first element of a GCP ``credits`` text.

    The text is JSON or Python-style (single quotes, ``None``); ``[]`` or junk gives 0.
    Only the first credit counts.
    """
    js = F.regexp_replace(text, "'", '"')
    js = F.regexp_replace(js, r"\bNone\b", "null")
    js = F.regexp_replace(js, r"\bTrue\b", "true")
    js = F.regexp_replace(js, r"\bFalse\b", "false")
    amount = F.get_json_object(js, "$[0].amount")
    return F.coalesce(amount.try_cast("double"), F.lit(0.0))


def gcp_instance_type(system_labels_map: Column) -> Column:
    return F.try_element_at(system_labels_map, F.lit("compute.googleapis.com/machine_spec"))


def azure_instance_type(additional_info: Column) -> Column:
    """``ServiceType`` of Azure's ``AdditionalInfo`` JSON, else NULL."""
    return F.get_json_object(additional_info, "$.ServiceType")


def azure_quantity_unit(quantity: Column, unit: Column, meter_category: Column) -> tuple[Column, Column]:
    """Normalise Azure quantities and units.

    ``10 Hours`` -> quantity × 10, unit ``Hrs``; ``100 Hours`` stays as is on virtual
    machines (already hours) and is × 100 elsewhere, unit ``Hrs``; ``1 Hour`` -> ``Hrs``;
    ``1 GB/Month`` -> ``GB-Mo``; other units lose a leading ``1 ``.
    """
    is_vm = meter_category == "Virtual Machines"
    qty = (F.when(unit == "10 Hours", quantity * 10)
           .when((unit == "100 Hours") & ~F.coalesce(is_vm, F.lit(False)), quantity * 100)
           .otherwise(quantity))
    out_unit = (F.when(unit.isin("10 Hours", "100 Hours", "1 Hour"), F.lit("Hrs"))
                .when(unit == "1 GB/Month", F.lit("GB-Mo"))
                .when(unit.startswith("1 "), F.substring(unit, 3, 1 << 20))
                .otherwise(unit))
    return qty, out_unit


def azure_hours(quantity: Column, unit: Column, meter_category: Column) -> Column:
    """Quantity in hours of an Azure VM row, as used for hourly records."""
    qty, _ = azure_quantity_unit(quantity, unit, meter_category)
    return qty


def azure_vm_name(resource_id: Column) -> Column:
    """9th ``/``-separated segment of an Azure resource ID, lower-cased."""
    return F.lower(F.split_part(resource_id, F.lit("/"), F.lit(9)))
