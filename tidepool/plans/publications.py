"""Publication jobs: harvest snapshot and the enriched publication report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tidepool.operators import publications as pubs
from tidepool.session import materialize, new_run_dir
from tidepool.sinks.versioned import mark_successful_run, publish_tables
from tidepool.sources.tables import read_table

REPORT_COLUMNS = [
    "identifier", "main_title", "status", "modified_at",
    *pubs.REFERENCE_PATHS.keys(),
    "pub_year", "pub_month", "pub_day", "pub_date",
    "citation_authors", "authors",
    *pubs.SOURCE_LABELS.values(),
]


def harvest_snapshot(spark: SparkSession, harvested: DataFrame, root: str) -> dict:
    """Replace the parent snapshot and its identifier child table, then mark the run.

    Both tables are written under a new version and committed together;
    the ``last_successful_run`` marker is written only after that commit.
    The current records are checkpointed first so both tables come from
    one evaluation of the harvest.
    """
    current = materialize(pubs.current_records(harvested), "current_publications")
    record = publish_tables(spark, root, {
        "publications": pubs.parent_table(current),
        "publications__additional_identifiers": pubs.identifier_rows(current),
    })
    mark_successful_run(spark, root, {"version": record["version"]})
    return record


def report(current: DataFrame, filters: Iterable[str], as_of: _dt.date | str,
           ordered: bool = True) -> DataFrame:
    """The enriched report, filtered by date and by any of ``filters``,
    deduplicated and (with ``ordered``) ordered by date, newest first, then title."""
    rows = pubs.enriched(current).select(*REPORT_COLUMNS)
    rows = pubs.published_before(rows, as_of)
    rows = pubs.filter_any_of(rows, filters)
    rows = rows.distinct()
    if not ordered:
        return rows
    return rows.orderBy(F.col("pub_date").desc_nulls_last(), F.col("main_title").asc_nulls_last())


def write_report(spark: SparkSession, current: DataFrame, filters: Iterable[str],
                 as_of: _dt.date | str, root: str) -> tuple[dict, dict]:
    """Write the report as a new table version, then switch to it.

    Row counts (records read, rows kept, rows filtered out) are gathered
    with observations during the write itself, so no extra pass is made.
    """
    seen, kept = Observation("report_input"), Observation("report_output")
    source = current.observe(seen, F.count(F.lit(1)).alias("n"))
    # Files carry no order; readers sort, so the write skips the global sort.
    out = report(source, filters, as_of, ordered=False).observe(kept, F.count(F.lit(1)).alias("n"))
    record = publish_tables(spark, root, {"publication_report": out})
    counts = {"total": seen.get["n"], "kept": kept.get["n"]}
    counts["filtered_out"] = counts["total"] - counts["kept"]
    return record, counts


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables (one ``<name>.parquet`` per table)
# --------------------------------------------------------------------------


REPORT_FILTERS = ("pub_instance_type=academicarticle", "pub_instance_type=academicmonograph")
REPORT_AS_OF = "2026-01-01"


def current_publications(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """Current records, carrying only ``columns`` (all when None)."""
    return pubs.current_records(read_table(spark, tables, "publications"), columns)


def harvest_publications_job(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot the current records plus their identifier child table; returns the parent."""
    root = new_run_dir(spark, "publications")
    record = harvest_snapshot(spark, read_table(spark, tables, "publications"), root)
    return spark.read.parquet(record["tables"]["publications"])


def publication_identifier_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.identifier_rows(current_publications(spark, tables, ["additional_identifiers"]))


def publication_reference_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.reference_fields(current_publications(spark, tables, ["reference"]))


def publication_dates_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.publication_dates(current_publications(spark, tables, ["publication_date"]))


def contributor_citation_names_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.contributor_citation_names(current_publications(spark, tables, ["contributors"]))


def publication_author_lists_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.author_lists(current_publications(spark, tables, ["contributors"]))


def publication_source_ids_job(spark: SparkSession, tables: str) -> DataFrame:
    return pubs.source_ids(current_publications(spark, tables, ["additional_identifiers"]))


def publication_published_before_job(spark: SparkSession, tables: str,
                                     as_of: str = "2024-06-30") -> DataFrame:
    dated = pubs.publication_dates(current_publications(spark, tables, ["publication_date"]))
    return pubs.published_before(dated, as_of).select("identifier", "pub_date")


ANY_OF_PAIRS = ("pub_instance_type=AcademicArticle", "print_issn=1504-3312",
                "nosuchcolumn=x", "malformed")


def publication_filter_any_of_job(spark: SparkSession, tables: str,
                                  pairs: Iterable[str] = ANY_OF_PAIRS) -> DataFrame:
    current = current_publications(spark, tables, ["reference"])
    rows = current.select("*", *pubs.reference_field_columns())
    return pubs.filter_any_of(rows, pairs).select("identifier", "pub_instance_type", "print_issn")


FACET_PARAMS = {
    "type": ["AcademicArticle"],
    "context_type_should": ["Journal", "Report"],
    "status_not": ["DRAFT"],
    "published_since": "2020-01-01",
    "published_before": "2025-01-01",
}


def publication_facet_search_job(spark: SparkSession, tables: str,
                                 params: dict | None = None) -> DataFrame:
    params = FACET_PARAMS if params is None else params
    pubs.validate_facets(params)
    current = current_publications(spark, tables, ["reference", "publication_date", "status"])
    rows = current.select("*", *pubs.reference_field_columns(), *pubs.publication_date_columns())
    return (pubs.facet_search(rows, params)
            .select("identifier", "pub_instance_type", "context_type", "status", "pub_date"))


def latest_distinct_publications_job(spark: SparkSession, tables: str,
                                     limit: int | None = 100) -> DataFrame:
    current = current_publications(spark, tables, ["main_title", "status", "publication_date"])
    rows = current.select("main_title", "status", *pubs.publication_date_columns())
    return pubs.latest_distinct(rows, ["main_title", "pub_date", "status"],
                                "pub_date", "main_title", limit)


def publication_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report as a new version and return it, in report order."""
    root = new_run_dir(spark, "publication_report")
    needed = ["main_title", "status", "reference", "publication_date", "contributors",
              "additional_identifiers"]
    record, counts = write_report(spark, current_publications(spark, tables, needed),
                                  REPORT_FILTERS, REPORT_AS_OF, root)
    # The run record keeps the row counts next to the version it describes.
    mark_successful_run(spark, root, {"version": record["version"], **counts})
    return (spark.read.parquet(record["tables"]["publication_report"])
            .orderBy(F.col("pub_date").desc_nulls_last(), F.col("main_title").asc_nulls_last()))
