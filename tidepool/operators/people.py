"""Staff: portrait matching, copy plans, registry-id coverage and publications per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def full_name(first: str = "firstname", last: str = "lastname"):
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def match_latest_asset(people: DataFrame, assets: DataFrame) -> DataFrame:
    """Each person's newest asset whose headline is exactly 'first last'.

    Newest means the latest parsed ``date_archived`` (unparsable or missing
    lowest), ties by the greatest asset id as text.  Namesakes: only the
    person with the highest id gets the asset.  Both sides are reduced to
    one row per name with map-side partial aggregation before the join, so
    a caption shared by many assets never fans out.
    """
    best_asset = (assets.where(F.col("headline").isNotNull())
                  .select("id", "headline",
                          F.col("date_archived").try_cast("timestamp").alias("archived_at"))
                  .groupBy("headline")
                  .agg(F.max_by(F.struct(F.col("id").alias("asset_id"), "archived_at"),
                                F.struct("archived_at", "id")).alias("a")))
    owner = (people.select("employee_id", full_name().alias("headline"))
             .where(F.col("headline").isNotNull())
             .groupBy("headline").agg(F.max("employee_id").alias("employee_id")))
    return (owner.join(best_asset, "headline")
            .select("employee_id", "a.asset_id", "a.archived_at"))


def unmatched_people(spark: SparkSession, people: DataFrame, matched: DataFrame) -> DataFrame:
    """People without a match, with total, matched and missing counts on each row.

    The two counts come from one small aggregate each and are attached as
    literals, so no row is paired with anything.
    """
    n_total = people.count()
    n_matched = matched.count()
    missing = people.join(matched.select("employee_id"), "employee_id", "left_anti")
    return missing.select("employee_id", "firstname", "lastname",
                          F.lit(n_total).cast("bigint").alias("n_total"),
                          F.lit(n_matched).cast("bigint").alias("n_matched"),
                          F.lit(n_total - n_matched).cast("bigint").alias("n_missing"))


def portrait_targets(people: DataFrame, matched: DataFrame, folder: str = "portraits") -> DataFrame:
    """Every person with their matched asset (or null) and target object path."""
    j = people.select("employee_id").join(matched.select("employee_id", "asset_id"), "employee_id", "left")
    return j.select("employee_id", "asset_id",
                    F.when(F.col("asset_id").isNotNull(),
                           F.concat(F.lit(folder + "/"), F.col("employee_id").cast("string"),
                                    F.lit(".jpg"))).alias("target_path"))


def id_coverage(people: DataFrame, id_col: str = "person_id") -> DataFrame:
    """One row: people lacking an id, total, their names (sorted), distinct ids (sorted).

    The lists are the report itself; ``collect_list`` and ``collect_set``
    merge partial buffers across tasks.
    """
    name = full_name()
    missing = F.col(id_col).isNull()
    return people.agg(
        F.count_if(missing).alias("n_missing"),
        F.count(F.lit(1)).alias("n_total"),
        F.sort_array(F.collect_list(F.when(missing, name))).alias("missing_names"),
        F.sort_array(F.collect_set(F.col(id_col))).alias("distinct_ids"))


def contributor_ids(current: DataFrame) -> DataFrame:
    """(identifier, person_id) for every contributor with a numeric id."""
    contributors = F.try_variant_get(F.try_parse_json(F.col("contributors")), "$", "array<variant>")
    return (current.select("identifier", F.explode(contributors).alias("c"))
            .select("identifier", F.try_variant_get("c", "$.identity.id", "bigint").alias("person_id"))
            .where(F.col("person_id").isNotNull()))


def publications_per_person(people: DataFrame, current: DataFrame) -> DataFrame:
    """(person_id, identifier) pairs, once each, for persons among ``people``."""
    persons = people.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    return (contributor_ids(current).join(persons, "person_id", "left_semi")
            .select("person_id", "identifier").distinct())
