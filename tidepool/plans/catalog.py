"""Catalogue jobs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.operators import catalog as cat
from tidepool.operators import records as rec
from tidepool.operators.sync_plans import plan_json_sync, plan_upsert, plan_xml_sync
from tidepool.session import materialize, new_run_dir, small_arrow_batches
from tidepool.sinks.remote import FolderTransport, apply_plan, stored_records
from tidepool.sources.tables import read_table


def _datasets(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_datasets")


def _resources(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_resources")


def datasets_with_metadata_job(spark, tables):
    return cat.datasets_with_metadata(_datasets(spark, tables))


def dataset_descriptions_job(spark, tables):
    return cat.dataset_descriptions(_datasets(spark, tables))


def dataset_abstracts_job(spark, tables):
    return cat.dataset_abstracts(_datasets(spark, tables))


def dataset_first_license_job(spark, tables):
    return cat.dataset_first_license(_datasets(spark, tables))


def dataset_keywords_by_scheme_job(spark, tables):
    return cat.dataset_keywords_by_scheme(_datasets(spark, tables))


def dataset_flat_keywords_job(spark, tables):
    return cat.dataset_flat_keywords(_datasets(spark, tables))


def dataset_search_text_job(spark, tables):
    return cat.dataset_search_text(_datasets(spark, tables))


def union_resources_job(spark, tables):
    return cat.union_resources(_resources(spark, tables))


def resource_bbox_job(spark, tables):
    return cat.resource_bbox(_resources(spark, tables))


def resources_per_dataset_job(spark, tables):
    return cat.resources_per_dataset(_resources(spark, tables))


SEARCH_TEXT = "salmon"


def catalog_search_job(spark, tables, text: str = SEARCH_TEXT):
    return cat.search_resources(_resources(spark, tables), _datasets(spark, tables), text)


def enrich_resources_job(spark, tables):
    return cat.enrich_resources(_resources(spark, tables), _datasets(spark, tables))


def raster_collections_job(spark, tables):
    return cat.raster_collections(_resources(spark, tables), _datasets(spark, tables))


def vector_collections_job(spark, tables):
    return cat.vector_collections(_resources(spark, tables), _datasets(spark, tables))


def trim_raster_payload_job(spark, tables):
    return cat.trim_raster_payload(_resources(spark, tables))


# Fields sent when a dataset is created, and the narrower set patched on update.
DATASET_CREATE_FIELDS = ("id", "title", "version", "project_id")
DATASET_UPDATE_FIELDS = ("title", "version")


def catalog_upsert_plan(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Plan creates and patches of catalogue datasets against a remote snapshot."""
    return plan_upsert(desired.select(*DATASET_CREATE_FIELDS), current, "id",
                       DATASET_UPDATE_FIELDS, DATASET_CREATE_FIELDS).select("id", "action", "changed")


def collection_bodies(collections: DataFrame) -> DataFrame:
    """The JSON body published for each raster collection."""
    body = F.to_json(F.struct(F.col("resource_id").alias("id"), "title", "keywords"),
                     {"ignoreNullFields": "false"})
    return collections.select(F.col("resource_id").alias("id"), body.alias("body"))


def collection_sync_plan(collections: DataFrame, current: DataFrame) -> DataFrame:
    """create / replace / skip per collection against the feature service's state."""
    return plan_json_sync(collection_bodies(collections), current, "id", "body")


# --------------------------------------------------------------------------
# Metadata records
# --------------------------------------------------------------------------



def catalog_records_job(spark, tables):
    records = rec.catalog_records(_resources(spark, tables), _datasets(spark, tables))
    return rec.override_contact(records)


def render_iso_records_job(spark, tables):
    return rec.render_iso_records(catalog_records_job(spark, tables))


def validate_iso_records_job(spark, tables):
    return rec.validate_iso_records(render_iso_records_job(spark, tables))


def write_catalog_objects_job(spark, tables):
    root = new_run_dir(spark, "catalog_objects")
    return rec.write_objects(render_iso_records_job(spark, tables), root)


def dataset_metadata_structure_job(spark, tables):
    """One row: the merged type of every dataset's metadata document."""
    meta = F.try_parse_json(F.col("metadata"))
    return (_datasets(spark, tables).where(meta.isNotNull())
            .agg(F.schema_of_variant_agg(meta).alias("structure"),
                 F.count(F.lit(1)).alias("n_documents")))


def publish_collections(collections: DataFrame, root: str) -> DataFrame:
    """Store collections in the feature service below ``root``, leaving equal ones alone.

    Returns the collections with ``action`` (create, replace or skip) and the
    ``status`` of sending it; a collection that can't be written doesn't stop
    the others, and each written one is waited for until it can be read.
    Collections of the service that are not given stay as they are.
    """
    spark = collections.sparkSession
    edges = F.struct(*[F.col("bbox")[i].alias(name) for i, name in enumerate(("west", "south", "east", "north"))])
    body = F.to_json(F.struct(F.col("collection_id").alias("id"), "resource_id", "layer", "title", "keywords", "description",
                              edges.alias("bbox")), {"ignoreNullFields": "false"})
    desired = materialize(collections.withColumn("body", body), "collections")
    bodies = desired.select(F.col("collection_id").alias("id"), "body")
    plan = plan_json_sync(bodies, stored_records(spark, root, "collections")).join(bodies, "id")
    sent = apply_plan(plan.select(F.lit("collections").alias("kind"), "id", "action", "body"), FolderTransport(root), wait=True)
    return desired.drop("body").join(sent.select(F.col("id").alias("collection_id"), "action", "status"), "collection_id")


def resource_records(resources: DataFrame, datasets: DataFrame, contacts: DataFrame, defaults: Mapping[str, str],
                     folder: str = "/data/project") -> DataFrame:
    """The metadata records of resources whose dataset is described and has contacts.

    ``contacts`` holds the map of contacts of each dataset_id (see
    :func:`tidepool.operators.records.contact_maps`); organisation, URL and
    email of the point of contact become those of ``defaults``.  A record whose
    dataset has no project gets no ``output_path``.
    """
    described = cat.datasets_with_metadata(datasets)
    records = rec.catalog_records(resources, described, abstract=F.concat("d_abstract", F.lit("\n"), "description")).drop("contact")
    projects = described.select(F.col("id").alias("dataset_id"), "project_id").distinct()
    path = F.concat(F.lit(f"{folder}/"), "project_id", F.lit("/datasets/"), "dataset_id", F.lit("/"), "resource_id", F.lit(".xml"))
    found = records.join(projects, "dataset_id").join(contacts.where(F.size("contact") > 0), "dataset_id")
    return rec.override_contact(found.withColumn("output_path", path).drop("project_id"), defaults=defaults)


def publish_metadata(records: DataFrame, catalogue: str, files: str) -> DataFrame:
    """Publish metadata records to the catalogue below ``catalogue`` and write their XML below ``files``.

    Records are compared with those that the catalogue holds, and only new and
    changed ones are sent and waited for.  Returns the records with ``xml``,
    ``action`` (create, update or skip), ``status`` of sending it and
    ``file_status`` (null for a record without path).  A record that can't be
    sent or written has the reason there, and doesn't stop the others.  Of
    records with one id, the one with the lowest text is published.
    """
    spark = records.sparkSession
    rendered = materialize(records.withColumn("xml", rec.iso_xml(records)), "metadata-records")
    desired = rendered.groupBy(F.col("resource_id").alias("id")).agg(F.min("xml").alias("xml"))
    held = stored_records(spark, catalogue, "metadata").select("id", F.get_json_object("body", "$.xml").alias("xml"))
    plan = plan_xml_sync(desired, held).join(desired, "id").select(
        F.lit("metadata").alias("kind"), "id", "action", F.to_json(F.struct("id", "xml")).alias("body"))
    to_write = rendered.where("output_path IS NOT NULL").groupBy("output_path").agg(F.min("xml").alias("xml"))
    with small_arrow_batches(spark, 20):  # a record with all its contacts can have megabytes
        sent = apply_plan(plan, FolderTransport(catalogue), wait=True).select(F.col("id").alias("resource_id"), "action", "status")
        written = materialize(rec.write_objects(to_write, files), "metadata-files").select(
            F.col("path").alias("output_path"), F.col("status").alias("file_status"))
    return rendered.join(sent, "resource_id").join(written, "output_path", "left")
