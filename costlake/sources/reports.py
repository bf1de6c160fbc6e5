"""Delivered report files (CSV, plain or gzip) read into the declared raw-table shapes.

A delivery is a set of CSV files that share one header. Headers come in several
forms: AWS exports use ``lineItem/UsageAmount`` paths or ``line_item_usage_amount``
snake case, Azure exports change their column names between versions, and cluster
reports are already snake case. Each header is matched to the declared table column
by its letters and digits only, case-insensitively, so every form lands in the same
column. Measures that do not parse become 0 (not NULL), as the summaries expect.

Spark reads the files in parallel (gzip files one task per file; plain CSV split by
size), and every conversion is a column expression; nothing passes through the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.sources.tables import SCHEMAS

# Tables that arrive as CSV deliveries.
CSV_TABLES = ("pod_usage", "storage_usage", "node_labels", "namespace_labels", "gpu_usage",
              "aws_bill", "azure_bill", "gcp_bill")

# Older Azure export names of declared columns (compared in matching form).
AZURE_ALIASES = {"resourcegroupname": "resourcegroup", "instancename": "resourceid", "product": "productname"}

# AWS header prefixes of user tag and cost-category columns; they are kept as extra string
# columns (resource_tags_user_<key>, cost_category_<key>) and folded into maps by the jobs.
AWS_DYNAMIC_PREFIXES = ("resourceTags/", "resource_tags_", "costCategory/", "cost_category_")


def matching_form(name: str) -> str:
    """Letters and digits of a header, lower case: the form headers are matched in."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def snake_name(name: str) -> str:
    """``resourceTags/user:cost-center`` -> ``resource_tags_user_cost_center``: camel-case words
    split, runs of non-word characters to ``_``, lower case."""
    split = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    return re.sub(r"\W+", "_", split).strip("_").lower()


def header_mapping(table: str, header: list[str]) -> dict[str, str]:
    """Raw header -> stored column name, for the headers of one delivery.

    Declared columns are found by matching form (Azure's older names through their
    aliases); AWS tag and cost-category columns keep a snake-case name; other headers
    are not read."""
    declared = {matching_form(f.name): f.name for f in SCHEMAS[table].fields}
    out: dict[str, str] = {}
    for h in header:
        key = matching_form(h)
        if table == "azure_bill":
            key = AZURE_ALIASES.get(key, key)
        if key in declared and declared[key] not in out.values():
            out[h] = declared[key]
        elif table == "aws_bill" and h.startswith(AWS_DYNAMIC_PREFIXES):
            out[h] = snake_name(h)
    return out


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Text of one CSV cell as the declared type; numbers that do not parse become 0."""
    if isinstance(dtype, (T.DoubleType, T.LongType, T.IntegerType)):
        return F.coalesce(F.trim(text).try_cast(dtype), F.lit(0).cast(dtype))
    if isinstance(dtype, T.TimestampType):
        t = F.regexp_replace(F.trim(text), r" \+0000 UTC$", "")
        return F.coalesce(F.try_to_timestamp(t), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
                          F.try_to_timestamp(t, F.lit("MM/dd/yyyy")))
    if isinstance(dtype, T.DateType):
        t = F.trim(text)
        return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "MM/dd/yyyy"))
    if isinstance(dtype, T.BooleanType):
        return F.lower(F.trim(text)).isin("true", "1", "yes")
    return text


def read_delivery(spark: SparkSession, paths: list[str], table: str, source: str | None = None,
                  manifest_id: int | None = None) -> DataFrame:
    """Rows of one delivery's CSV files (sharing one header) in ``table``'s declared schema.

    Files are RFC 4180 CSV (a doubled quote inside a quoted cell is one quote). ``source``
    and ``manifest_id`` fill those columns when the files do not carry them. Declared
    columns the header lacks are NULL; measure cells that do not parse are 0. CSV cannot
    tell an empty text cell from a missing one, so both read as NULL; the jobs treat NULL
    and empty text alike."""
    if table not in CSV_TABLES:
        raise ValueError(f"{table} is not delivered as CSV")
    raw = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("enforceSchema", False).csv(paths))
    mapping = header_mapping(table, raw.columns)
    stored = {v: k for k, v in mapping.items()}
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in stored:
            col = _typed(F.col(f"`{stored[f.name]}`"), f.dataType)
        elif f.name == "source" and source is not None:
            col = F.lit(source)
        elif f.name == "manifest_id" and manifest_id is not None:
            col = F.lit(manifest_id)
        else:
            col = F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    declared = {f.name for f in SCHEMAS[table].fields}
    extra = [F.col(f"`{raw_name}`").alias(name) for raw_name, name in mapping.items() if name not in declared]
    return raw.select(*cols, *extra)
