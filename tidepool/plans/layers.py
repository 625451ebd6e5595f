"""GIS layer registration: desired catalogue rows, change plan, application."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.sinks.remote import FolderTransport, apply_plan_in_order

# Root folder of the GIS database whose layer paths are registered.
GIS_BASE = "/opt/gis"


def plan_registration(desired: DataFrame, current: DataFrame) -> DataFrame:
    """create when the (kind, id) is not registered, patch when the update
    fields differ (as JSON text), else skip.  Never deletes."""
    cur = current.select("kind", "id", F.col("update_fields").alias("_current"))
    j = desired.join(cur, ["kind", "id"], "left")
    action = (F.when(F.col("_current").isNull(), F.lit("create"))
              .when(F.col("_current") != F.col("update_fields"), F.lit("patch"))
              .otherwise(F.lit("skip")))
    body = F.when(action == "create", F.col("create_fields")).otherwise(F.col("update_fields"))
    return j.select("order", "kind", "id", action.alias("action"), body.alias("body"))


def register(plan: DataFrame, catalogue_root: str, parallelism: int = 4) -> DataFrame:
    """Apply the plan to a folder-backed catalogue, datasets before resources."""
    return apply_plan_in_order(plan, FolderTransport(catalogue_root), parallelism=parallelism)
