"""Taxonomy jobs: composite keys, the name index, batch search, atomic publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import taxonomy as tax
from tidepool.session import new_run_dir
from tidepool.sinks.versioned import publish_tables, read_current
from tidepool.sources.tables import read_table


def taxon_composite_keys_job(spark, tables):
    v = read_table(spark, tables, "vernacular_names", ["taxon_id", "language", "vernacular_name"])
    return tax.composite_keys(v)


def build_name_index_job(spark, tables):
    return tax.build_name_index(read_table(spark, tables, "taxa"),
                                read_table(spark, tables, "vernacular_names"))


def publish_taxonomy(spark: SparkSession, root: str, taxa: DataFrame, vernacular: DataFrame) -> dict:
    """Publish taxon, vernacular (with composite keys) and index tables in one
    commit: readers see all three new tables or none of them."""
    return publish_tables(spark, root, {
        "taxon": taxa,
        "vernacular": tax.composite_keys(vernacular),
        "name_index": tax.build_name_index(taxa, vernacular),
    })


def load_taxonomy_job(spark, tables):
    root = new_run_dir(spark, "taxonomy")
    publish_taxonomy(spark, root, read_table(spark, tables, "taxa"),
                     read_table(spark, tables, "vernacular_names"))
    return read_current(spark, root, "vernacular")


# Column layout of the backbone archive's tab-separated members.
TAXON_MEMBER = ("Taxon.tsv", "taxon_id bigint, parent_id bigint, canonical_name string, scientific_name string, "
                             "taxon_rank string, status string, kingdom string")
VERNACULAR_MEMBER = ("VernacularName.tsv", "taxon_id bigint, language string, vernacular_name string, "
                                           "source string")


def read_backbone_archive(spark: SparkSession, archive_glob: str) -> tuple[DataFrame, DataFrame]:
    """Taxon and vernacular-name tables from the tab-separated members of the
    backbone archive (header line first, fields optionally quoted)."""
    from tidepool.sources.archives import scan_zipped_delimited

    taxa = scan_zipped_delimited(spark, archive_glob, TAXON_MEMBER[0], "\t", schema=TAXON_MEMBER[1])
    vernacular = scan_zipped_delimited(spark, archive_glob, VERNACULAR_MEMBER[0], "\t",
                                       schema=VERNACULAR_MEMBER[1])
    return taxa, vernacular


def load_taxonomy_archive(spark: SparkSession, archive_glob: str, root: str) -> DataFrame:
    """Read the backbone archive and publish taxon, vernacular and index
    tables in one commit; returns the published vernacular table."""
    taxa, vernacular = read_backbone_archive(spark, archive_glob)
    publish_taxonomy(spark, root, taxa, vernacular)
    return read_current(spark, root, "vernacular")
