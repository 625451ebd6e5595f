"""GIS layer paths: hierarchy, catalogue ids and registration counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def layer_hierarchy(layers: DataFrame, base: str, file_col: str = "file") -> DataFrame:
    """Split ``<base>/location/mapset/type/resource`` paths into their parts.

    Quotes and slashes are stripped from both ends and every occurrence of
    ``base`` removed; missing parts are empty.  The dataset id ignores the
    location, so equal mapset names in two locations share a dataset.
    """
    rel = F.expr(f"btrim(replace(btrim(`{file_col}`, '\"'), {_sql_literal(base)}, ''), '/')")
    parts = [F.split_part(rel, F.lit("/"), F.lit(i)) for i in (1, 2, 3, 4)]
    location, mapset, layer_type, resource = parts
    dataset_id = F.concat(F.lit("grass-"), mapset)
    return layers.select(
        F.col(file_col).alias("file"), location.alias("location"), mapset.alias("mapset"),
        layer_type.alias("layer_type"), resource.alias("resource"),
        dataset_id.alias("dataset_id"),
        F.concat(dataset_id, F.lit("-"), resource, F.lit("-"), layer_type).alias("resource_id"),
        F.concat(F.lit("grass://"), resource, F.lit("@" + base + "/"), location, F.lit("/"), mapset,
                 F.lit("?type="), layer_type).alias("uri"),
        F.when(layer_type == "vector", F.lit("tabular")).otherwise(F.lit("raster")).alias("kind"))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def layers_per_dataset(hierarchy: DataFrame) -> DataFrame:
    """Layers per (mapset, dataset), ascending by count."""
    return (hierarchy.groupBy("mapset", "dataset_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("n"))


def dataset_registrations(hierarchy: DataFrame, version: str) -> DataFrame:
    """One catalogue dataset per (mapset, dataset id), titled by its mapset and
    versioned by the registration date."""
    return (hierarchy.groupBy("mapset", "dataset_id").agg(F.count(F.lit(1)).alias("n_layers"))
            .select(F.col("dataset_id").alias("id"), F.col("mapset").alias("title"),
                    F.lit(version).alias("version"), "n_layers"))


def resource_registrations(hierarchy: DataFrame) -> DataFrame:
    """One catalogue resource per resource id.

    Layers of equal mapset, name and type in different locations share an
    id; the one from the first location (by name) is registered.
    """
    cols = ["dataset_id", "resource", "uri", "kind", "location"]
    return (hierarchy.groupBy(F.col("resource_id").alias("id"))
            .agg(F.min_by(F.struct(*cols), F.struct("location", "uri")).alias("r"))
            .select("id", "r.dataset_id", F.col("r.resource").alias("title"), "r.uri", "r.kind"))


def registration_rows(hierarchy: DataFrame, version: str) -> DataFrame:
    """Desired catalogue rows: one dataset per (mapset, dataset id) and one
    resource per layer, each with the fields sent on create and the narrower
    fields sent on update (JSON text).  Datasets sort before resources so
    they are registered first."""
    datasets = dataset_registrations(hierarchy, version)
    ds_rows = datasets.select(
        F.lit(0).alias("order"), F.lit("dataset").alias("kind"), "id",
        F.to_json(F.struct("id", "title", "version")).alias("create_fields"),
        F.to_json(F.struct("title", "version")).alias("update_fields"))
    resources = resource_registrations(hierarchy)
    rs_rows = resources.select(
        F.lit(1).alias("order"), F.lit("resource").alias("kind"), "id",
        F.to_json(F.struct("id", "dataset_id", "title", "uri", "kind")).alias("create_fields"),
        F.to_json(F.struct("title", "uri")).alias("update_fields"))
    return ds_rows.unionByName(rs_rows)
