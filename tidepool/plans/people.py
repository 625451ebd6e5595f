"""Staff jobs: portraits, registry-id coverage and publications per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import people
from tidepool.operators.publications import current_records
from tidepool.operators.sync_plans import plan_newer_copy
from tidepool.session import materialize, new_run_dir
from tidepool.sinks.objects import write_folders
from tidepool.sinks.versioned import mark_successful_run
from tidepool.sources.tables import read_table


def _employees(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "employees")


def match_latest_portrait_job(spark, tables):
    return people.match_latest_asset(_employees(spark, tables), read_table(spark, tables, "media_assets"))


def employees_without_portrait_job(spark, tables):
    staff = _employees(spark, tables)
    matched = people.match_latest_asset(staff, read_table(spark, tables, "media_assets"))
    return people.unmatched_people(spark, staff, matched)


def employee_portraits_job(spark, tables):
    """Every employee with the matched portrait and its target path; the
    counts of total, matched and missing employees are written with the run."""
    staff = _employees(spark, tables)
    matched = materialize(people.match_latest_asset(staff, read_table(spark, tables, "media_assets")),
                          "matched_portraits")
    n_total, n_matched = staff.count(), matched.count()
    mark_successful_run(spark, new_run_dir(spark, "employee_portraits"),
                        {"n_total": n_total, "n_matched": n_matched, "n_missing": n_total - n_matched})
    return people.portrait_targets(staff, matched)


def portrait_copy_plan(matched: DataFrame, stored: DataFrame, folder: str = "portraits") -> DataFrame:
    """copy or skip per matched portrait against the stored object listing
    (``path``, ``modified``)."""
    targets = people.portrait_targets(matched.select("employee_id"), matched, folder)
    sources = targets.join(matched.select("employee_id", "archived_at"), "employee_id")
    plan = plan_newer_copy(sources, stored, "target_path", "archived_at", "modified")
    return plan.select("employee_id", "asset_id", "target_path", "action")


def person_id_coverage_job(spark, tables):
    return people.id_coverage(_employees(spark, tables))


def publications_per_person_job(spark, tables):
    """Publication sets per person, written as one folder per person id; those of persons whose folder was written."""
    current = current_records(read_table(spark, tables, "publications"), ["contributors"])
    pairs = materialize(people.publications_per_person(_employees(spark, tables), current), "person_publications")
    written = write_folders(pairs, "person_id", new_run_dir(spark, "publications_per_person"))
    return pairs.join(written.where("error IS NOT NULL"), "person_id", "left_anti").select("person_id", "identifier")
