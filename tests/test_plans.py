"""Plan checks: no pair-producing joins, no Python stages where built-in
expressions suffice, and no job funnels all rows into one partition."""

from __future__ import annotations

import pytest

from tidepool.plans import catalog, people, portal, publications, taxonomy, telemetry
from tidepool.sinks.objects import write_folders

EXPRESSION_ONLY = {
    "publication_reference_fields": publications.publication_reference_fields_job,
    "publication_dates": publications.publication_dates_job,
    "contributor_citation_names": publications.contributor_citation_names_job,
    "publication_author_lists": publications.publication_author_lists_job,
    "publication_source_ids": publications.publication_source_ids_job,
    "publication_facet_search": publications.publication_facet_search_job,
    "dataset_abstracts": catalog.dataset_abstracts_job,
    "dataset_keywords_by_scheme": catalog.dataset_keywords_by_scheme_job,
    "enrich_resources": catalog.enrich_resources_job,
    "catalog_search": catalog.catalog_search_job,
    "package_resources": portal.package_resources_job,
    "web_metrics_daily": portal.web_metrics_daily_job,
    "match_latest_portrait": people.match_latest_portrait_job,
    "publications_per_person": people.publications_per_person_job,
    "taxon_composite_keys": taxonomy.taxon_composite_keys_job,
    "detection_tag_decimal": telemetry.detection_tag_decimal_job,
}

WITH_UDFS = {
    "resource_bbox": catalog.resource_bbox_job,
    "raster_collections": catalog.raster_collections_job,
    "build_name_index": taxonomy.build_name_index_job,
}


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(EXPRESSION_ONLY))
def test_expression_jobs_stay_in_the_jvm(spark, sf0001, capsys, name):
    plan = _plan(EXPRESSION_ONLY[name](spark, sf0001), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", sorted(WITH_UDFS))
def test_udf_jobs_use_arrow_batches(spark, sf0001, capsys, name):
    plan = _plan(WITH_UDFS[name](spark, sf0001), capsys)
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_folder_that_cannot_be_written_does_not_stop_the_others(spark, tmp_path):
    (tmp_path / "person=2").write_text("a file in the place of the folder")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (1, "d")], "person long, identifier string")
    outcomes = {r["person"]: r["error"] for r in write_folders(rows, "person", str(tmp_path)).collect()}
    assert outcomes.keys() == {1, 2, 3} and [p for p, error in outcomes.items() if error] == [2]
    stored = [spark.read.parquet(f"{tmp_path}/person={p}").collect() for p in (1, 3)]
    assert [sorted(r["identifier"] for r in folder) for folder in stored] == [["a", "d"], ["c"]]
