"""What published occurrences cover: families per archive, and species by year and map cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.session import materialize

CELL_DEGREES = 0.25


def nearest_of_rank(taxa: DataFrame, rank: str) -> DataFrame:
    """For each taxon (taxon_id, found) the first one of the rank on the way up, itself included, or null.

    Ways are followed by pointer doubling: in each round every open taxon jumps
    as far again as it has come, so a way of a million steps takes 20 rounds.
    A way that is still open after more steps than there are taxa is a loop.
    """
    own = F.when(F.col("taxon_rank") == rank, F.col("taxon_id"))
    steps = materialize(taxa.select("taxon_id", own.alias("found"), F.when(own.isNull(), F.col("parent_id")).alias("up")), "taxon-steps")
    n_taxa, reach = steps.count(), 1
    while reach <= n_taxa and not steps.where("up IS NOT NULL").isEmpty():
        ahead = steps.select(F.col("taxon_id").alias("up"), F.col("found").alias("next_found"), F.col("up").alias("next_up"))
        moved = steps.where("up IS NOT NULL").join(ahead, "up", "left").select(
            "taxon_id", F.col("next_found").alias("found"), F.col("next_up").alias("up"))
        steps = materialize(steps.where("up IS NULL").unionByName(moved), "taxon-steps")
        reach *= 2
    return steps.select("taxon_id", "found")


def _placed(counted: DataFrame, taxa: DataFrame, rank: str, name: str) -> DataFrame:
    """Add ``<name>_id`` and ``<name>`` (its canonical name) to rows with a taxon id in text."""
    names = taxa.select(F.col("taxon_id").alias(f"{name}_id"), F.col("canonical_name").alias(name))
    found = nearest_of_rank(taxa, rank).where("found IS NOT NULL").select(
        F.col("taxon_id").cast("string").alias("taxon"), F.col("found").alias(f"{name}_id"))
    return counted.join(found.join(names, f"{name}_id"), "taxon", "left")


def occurrence_families(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Occurrences and taxa of each archive by family, from rows (archive, fields).

    Occurrences whose taxon is empty, unknown or in no family count under a null family.
    """
    counted = occurrences.groupBy("archive", F.coalesce(F.col("fields")["taxonID"], F.lit("")).alias("taxon")).agg(F.count(F.lit(1)).alias("n"))
    return _placed(counted, taxa, "FAMILY", "family").groupBy(F.col("archive").alias("name"), "family_id", "family").agg(
        F.sum("n").alias("n_occurrences"), F.count_if(F.col("taxon") != "").alias("n_taxa"))


def _cell(name: str) -> Column:
    return F.floor(F.nullif(F.col("fields")[name], F.lit("")).cast("double") / CELL_DEGREES) * CELL_DEGREES


def species_occurrence_cube(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Occurrences of each species by year and map cell over all archives, from rows (archive, fields).

    Subspecies count for their species.  A cell is named by its western and
    southern edge, both null unless both coordinates are given.
    """
    date, west, south = F.col("fields")["eventDate"], _cell("decimalLongitude"), _cell("decimalLatitude")
    counted = occurrences.select(
        "archive", F.coalesce(F.col("fields")["taxonID"], F.lit("")).alias("taxon"),
        F.when(date.rlike(r"\A[0-9]{4}"), F.left(date, F.lit(4)).cast("int")).alias("year"),
        F.when(south.isNotNull(), west).alias("west"), F.when(west.isNotNull(), south).alias("south")).groupBy(
        "archive", "taxon", "year", "west", "south").agg(F.count(F.lit(1)).alias("n"))
    return _placed(counted, taxa, "SPECIES", "species").groupBy("species_id", "species", "year", "west", "south").agg(
        F.sum("n").alias("n_occurrences"), F.count_distinct("archive").alias("n_archives"))
