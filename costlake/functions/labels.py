"""Label and tag maps.

Cluster reports carry labels as ``label_app:web|label_env:prod``; cloud bills carry
tags as columns (AWS), JSON objects (Azure) or JSON key/value arrays (GCP). Every
form is turned into ``map<string,string>`` once, with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _last_wins(entries: Column) -> Column:
    """Drop every entry whose key appears again later in the array, then build the map."""
    deduped = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                               lambda x: x["key"] == e["key"]),
    )
    return F.map_from_entries(deduped)


def _map_last_wins(keys: Column, values: Column) -> Column:
    """Map from parallel key and value arrays; a repeated key keeps its last value.

    Keys are almost always unique, so that case builds the map directly (code-generated);
    only rows with a repeated key take the slower element-wise path."""
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(unique, F.map_from_arrays(keys, values)).otherwise(_last_wins(F.arrays_zip(
        keys.alias("key"), values.alias("value"))))


def label_pieces(text: Column) -> Column:
    """Array of the ``|``-separated pieces of a cluster label text."""
    return F.split(F.coalesce(text, F.lit("")), r"\|", -1)


# One well-formed piece: exactly one ':' between '|' delimiters; one leading 'label_' is not part of the key.
_PIECE = r"(?:^|\|)(?:label_)?([^|:]*):([^|:]*)(?=\||\z)"


def parse_cluster_labels(text: Column) -> Column:
    """``label_a:x|label_b:y`` -> ``{a: x, b: y}``.

    Pieces without exactly one ``:`` are skipped, one leading ``label_`` is removed
    from the key, a repeated key keeps its last value and NULL or empty text gives
    an empty map.
    """
    t = F.coalesce(text, F.lit(""))
    keys = F.regexp_extract_all(t, F.lit(_PIECE), 1)
    values = F.regexp_extract_all(t, F.lit(_PIECE), 2)
    return F.coalesce(_map_last_wins(keys, values), empty_map())


def bad_label_pieces(text: Column) -> Column:
    """Number of pieces of a label text that do not have exactly one ``:``."""
    t = F.coalesce(text, F.lit(""))
    return F.size(label_pieces(t)) - F.size(F.regexp_extract_all(t, F.lit(_PIECE), 1))


def overlay(*maps: Column) -> Column:
    """Merge maps left to right; on a shared key the right-most non-NULL map wins."""
    out = F.coalesce(maps[0], empty_map())
    for m in maps[1:]:
        out = F.map_zip_with(out, F.coalesce(m, empty_map()),
                             lambda k, left, right: F.coalesce(right, left))
    return out


def keep_keys(labels: Column, keys: list[str]) -> Column:
    """The entries of a label map whose key is one of ``keys``, compared case-sensitively."""
    return F.map_filter(F.coalesce(labels, empty_map()), lambda k, v: k.isin(keys))


def only_labels(text: Column, keys: list[str]) -> Column:
    """The pieces of a cluster label text that may give one of ``keys``, which are plain words; the rest is left out."""
    piece = rf"(?:^|\|)((?:label_)?(?:{'|'.join(keys)}):[^|:]*)(?=\||\z)"
    return F.array_join(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(piece), 1), "|")


def columns_to_map(df_columns: list[str], prefix: str) -> Column:
    """Map of ``<key> -> value`` for every column named ``<prefix><key>``.

    NULL and empty values are left out, so a row without tags has an empty map.
    """
    cols = sorted(c for c in df_columns if c.startswith(prefix))
    if not cols:
        return empty_map()
    pairs = []
    for c in cols:
        pairs += [F.lit(c[len(prefix):]), F.col(c)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != ""))


def aws_tags(df_columns: list[str]) -> Column:
    """AWS user tags: ``resource_tags_user_<key>`` columns folded into a map."""
    return columns_to_map(df_columns, "resource_tags_user_")


def aws_cost_category(df_columns: list[str]) -> Column:
    """AWS cost categories: ``cost_category_<key>`` columns folded into a map."""
    return columns_to_map(df_columns, "cost_category_")


def azure_tags(text: Column) -> Column:
    """Azure ``Tags``: a JSON object, or brace-less ``"k": "v","k2": "v2"``; else empty."""
    t = F.trim(F.coalesce(text, F.lit("")))
    wrapped = F.when(t == "", F.lit("{}")).when(t.startswith("{"), t).otherwise(F.concat(F.lit("{"), t, F.lit("}")))
    return F.coalesce(F.from_json(wrapped, "map<string,string>"), empty_map())


def kv_array_to_map(text: Column) -> Column:
    """GCP ``[{"key": k, "value": v}, ...]`` JSON text -> map; bad text gives an empty map."""
    arr = F.from_json(text, "array<struct<key:string,value:string>>")
    return F.coalesce(_map_last_wins(arr["key"], arr["value"]), empty_map())


def map_to_sorted_text(m: Column) -> Column:
    """Canonical text of a map (entries sorted by key), for stable grouping and hashing."""
    return F.to_json(F.array_sort(F.map_entries(m)))
