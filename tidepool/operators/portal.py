"""Data-portal packages, their resources, and web metrics.

All transformations here are row-local projections (split, trim, map
building, JSON reads), so they run as one scan-and-project stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Comma-separated list columns of a package.
LIST_COLUMNS = ("associated_parties", "datasets", "funding", "location", "persons",
                "protocol", "scientific_name")
DATE_COLUMNS = ("embargo", "temporal_start", "temporal_end")


def comma_list(col: Column) -> Column:
    """Split on ',' and trim each part; null or empty text gives []."""
    parts = F.transform(F.split(col, ","), lambda p: F.trim(p))
    return F.when(col.isNull() | (col == F.lit("")), F.array().cast("array<string>")).otherwise(parts)


def iso_date(col: Column) -> Column:
    return F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("date")).otherwise(
        F.try_to_date(col, "yyyy-MM-dd"))


def last_wins_map(entries: Column) -> Column:
    """Map from a key/value list where the last pair wins for a repeated key."""
    return F.expr(f"""map_from_entries(element_at(transform(array(filter({entries}, e -> e.key IS NOT NULL)), es ->
        filter(es, (e, i) -> size(es) - array_position(reverse(transform(es, x -> x.key)), e.key) = i)), 1))""")


def normalize_packages(packages: DataFrame, dataset_url_prefix: str) -> DataFrame:
    """Packages with list, date, organisation, extras, tag and resource-id fields normalised."""
    resources = F.try_variant_get(F.try_parse_json(F.col("resources")), "$", "array<variant>")
    ids = F.filter(F.transform(resources, lambda r: F.try_variant_get(r, "$.id", "string")),
                   lambda x: x.isNotNull() & (x != F.lit("")))
    staged = packages.withColumn("_extras", last_wins_map("extras"))
    extras = F.col("_extras")
    return staged.select(
        "id", "name", "title",
        F.col("organization.name").alias("organization_name"),
        F.col("organization.title").alias("organization_title"),
        *[comma_list(F.col(c)).alias(c) for c in LIST_COLUMNS],
        *[iso_date(F.col(c)).alias(c) for c in DATE_COLUMNS],
        extras.alias("extras"),
        F.try_element_at(extras, F.lit("base_name")).alias("extras_base_name"),
        F.transform("tags", lambda t: t["name"]).alias("tags"),
        F.concat(F.lit("["), F.array_join(F.coalesce(ids, F.array().cast("array<string>")), ", "),
                 F.lit("]")).alias("resources_ids"),
        F.concat(F.lit(dataset_url_prefix), F.coalesce(F.col("name"), F.lit(""))).alias("url"),
    )


# Native resource field -> the differently cased extra that may fill it.
RESOURCE_OVERRIDES = {"size": "Size", "created": "Created", "mimetype": "Media type"}
RESOURCE_DROPPED_KEYS = ("Size", "Created", "Media type", "__force")


def _missing(v: Column) -> Column:
    return v.isNull() | (v == F.lit("")) | (v == F.lit("0"))


def _integer_text(v: Column) -> Column:
    """Numbers written as text without decimals ('12.0' -> '12')."""
    as_num = v.try_cast("double")
    return F.when(as_num.isNotNull() & (as_num == F.floor(as_num)) & v.rlike(r"\A[0-9.eE+-]+\z"),
                  F.format_string("%d", as_num.cast("bigint"))).otherwise(v)


def package_resources(packages: DataFrame) -> DataFrame:
    """One row per resource of each package with native fields filled from extras.

    A native size, created or mimetype that is null, empty or 0 takes the
    value of its extra (Size, Created, Media type) when that is present and
    is neither null nor the text 'None'.
    """
    resources = F.try_variant_get(F.try_parse_json(F.col("resources")), "$", "array<variant>")
    rows = packages.select(F.col("id").alias("package_id"), F.col("name").alias("package_name"),
                           F.posexplode(resources).alias("list_pos", "r"))

    def field(key: str) -> Column:
        return F.try_variant_get(F.col("r"), f"$['{key}']", "string")

    out = {}
    for native, extra in RESOURCE_OVERRIDES.items():
        value, alt = field(native), field(extra)
        usable = alt.isNotNull() & (alt != F.lit("None"))
        out[native] = F.when(_missing(value) & usable, alt).otherwise(value)
    return rows.select(
        "package_id", "package_name", F.col("list_pos").cast("int"),
        field("id").alias("resource_id"), field("name").alias("name"), field("url").alias("url"),
        field("format").alias("format"),
        _integer_text(out["size"]).alias("size"), out["created"].alias("created"),
        out["mimetype"].alias("mimetype"))


# --------------------------------------------------------------------------
# Flattening nested records
# --------------------------------------------------------------------------

def snake_case(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def flatten_records(df: DataFrame, max_depth: int = 0, sep: str = "__") -> DataFrame:
    """snake_case names; struct fields become ``parent__field`` columns down to
    ``max_depth`` levels of nesting; lists and deeper values stay as JSON text.
    """
    cols: list[Column] = []

    def walk(path: list[str], dtype, depth: int):
        ref = F.col(".".join(f"`{p}`" for p in path))
        name = sep.join(snake_case(p) for p in path)
        if isinstance(dtype, StructType) and depth <= max_depth:
            for f in dtype.fields:
                walk(path + [f.name], f.dataType, depth + 1)
        elif isinstance(dtype, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(ref, {"ignoreNullFields": "false"}).alias(name))
        else:
            cols.append(ref.alias(name))

    for f in df.schema.fields:
        walk([f.name], f.dataType, 0)
    return df.select(*cols)


# --------------------------------------------------------------------------
# Web metrics
# --------------------------------------------------------------------------

# Metric names in the order the analytics service returns them.
METRICS = ("visitors", "visits", "pageviews", "bounce_rate", "visit_duration")

# The six breakdown dimensions the analytics service reports.
BREAKDOWNS = ("page", "source", "country", "device", "browser", "os")


def _positional(kind: str, dim_len_check: bool) -> list[Column]:
    size_ok = F.size("metrics") == F.lit(len(METRICS))
    if dim_len_check:
        size_ok = size_ok & (F.size("dimensions") == F.lit(1))
    guard = F.when(~F.coalesce(size_ok, F.lit(False)),
                   F.raise_error(F.concat(F.lit(f"{kind} row with unexpected metric or dimension count "
                                                f"(want {len(METRICS)} metrics): site "),
                                          F.coalesce(F.col("site_id"), F.lit("?")))))
    # The guard yields null for valid rows; coalescing keeps it in the plan so
    # a bad row fails the job instead of being skipped.
    return [F.coalesce(guard.cast("double"), F.get("metrics", i)).alias(name)
            for i, name in enumerate(METRICS)]


def metrics_timeseries(metrics: DataFrame) -> DataFrame:
    """Daily metrics per site from positional arrays; a length mismatch fails the job."""
    rows = metrics.where(F.col("query_kind") == "timeseries")
    return rows.select("site_id", F.to_date(F.get("dimensions", 0)).alias("day"),
                       *_positional("timeseries", True))


def metrics_breakdown(metrics: DataFrame) -> DataFrame:
    """(dimension, value, five metrics) rows for the six breakdowns stacked together."""
    rows = metrics.where(F.col("query_kind") == "breakdown")
    return rows.select("site_id", F.col("breakdown").alias("dimension"),
                       F.get("dimensions", 0).alias("value"), *_positional("breakdown", False))


# --------------------------------------------------------------------------
# Child tables and JSON lists
# --------------------------------------------------------------------------

def child_tables(df: DataFrame, key: str, table: str = "parent") -> dict[str, DataFrame]:
    """Each array column becomes a child table ``<table>__<column>`` with the
    parent key, the zero-based ``list_idx`` and a row id (SHA-256 of table,
    key and position), one row per non-null element; struct elements become
    columns."""
    out = {}
    for f in df.schema.fields:
        if not isinstance(f.dataType, ArrayType):
            continue
        name = f"{table}__{snake_case(f.name)}"
        rows = df.select(F.col(key).alias("parent_id"),
                         F.posexplode(F.col(f"`{f.name}`")).alias("list_idx", "value")).where(F.col("value").isNotNull())
        row_id = F.sha2(F.concat_ws("|", F.lit(name), F.col("parent_id").cast("string"),
                                    F.col("list_idx").cast("string")), 256)
        element = (F.col("value.*") if isinstance(f.dataType.elementType, StructType) else F.col("value"))
        out[name] = rows.select(row_id.alias("row_id"), "parent_id", F.col("list_idx").cast("bigint"), element)
    return out


def explode_json_list(df: DataFrame, col: str, path: str, element_ddl: str, keep: list[str]) -> DataFrame:
    """The JSON list at ``path`` of ``col`` as rows (``pos`` is the zero-based
    position) with the element's fields as columns; unparsable documents or
    missing lists give no rows."""
    items = F.try_variant_get(F.try_parse_json(F.col(col)), path, f"array<{element_ddl}>")
    return df.select(*keep, F.posexplode(items).alias("pos", "e")).select(*keep, "pos", "e.*")
