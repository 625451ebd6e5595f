"""Catalogue datasets and resources: metadata sections, search and collections.

Dataset metadata is an open JSON document.  It is parsed once per row into
a VARIANT and the lists it carries (descriptions, rights, subjects) are read
as typed arrays.  Every per-dataset section (abstracts, first licence,
keywords) is computed with higher-order functions over the dataset's own
lists, so building the sections needs no shuffle; only the join of
resources to their dataset moves data, and adaptive execution splits a
dataset with very many resources across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidepool.functions.geometry import bbox
from tidepool.operators.ranking import group_row_number

DESCRIPTION_TYPE = "array<struct<descriptionType:string,lang:string,description:string>>"
RIGHTS_TYPE = "array<struct<lang:string,rights:string,rightsURI:string>>"
SUBJECTS_TYPE = "array<struct<subject:string,subjectScheme:string,schemeURI:string>>"


def _meta(col: str = "metadata") -> Column:
    return F.try_parse_json(F.col(col))


def descriptions_col(col: str = "metadata") -> Column:
    return F.try_variant_get(_meta(col), "$.descriptions", DESCRIPTION_TYPE)


def rights_col(col: str = "metadata") -> Column:
    return F.try_variant_get(_meta(col), "$.rightsList", RIGHTS_TYPE)


def subjects_col(col: str = "metadata") -> Column:
    return F.try_variant_get(_meta(col), "$.subjects", SUBJECTS_TYPE)


# --------------------------------------------------------------------------
# Filters and flat lists
# --------------------------------------------------------------------------

def datasets_with_metadata(datasets: DataFrame) -> DataFrame:
    """Datasets whose metadata is a JSON object with at least one key."""
    return (datasets.where(F.coalesce(F.size(F.json_object_keys("metadata")) > 0, F.lit(False)))
            .select("id", "title", "version", "project_id", "metadata"))


def dataset_descriptions(datasets: DataFrame) -> DataFrame:
    """One row per element of ``metadata.descriptions`` with its position."""
    return (datasets
            .select(F.col("id").alias("dataset_id"),
                    F.posexplode(descriptions_col()).alias("pos", "d"))
            .select("dataset_id", "pos", F.col("d.descriptionType").alias("description_type"),
                    F.col("d.lang").alias("lang"), F.col("d.description").alias("description")))


def _join_or_null(arr: str, sep: str = "\\n") -> str:
    return f"CASE WHEN size({arr}) = 0 THEN NULL ELSE array_join({arr}, '{sep}') END"


def abstracts_col(descs: str) -> Column:
    """Array of (lang, abstract, all_descriptions), one per distinct language.

    abstract: 'Abstract' descriptions joined by newlines (null when none);
    all_descriptions: '# type' + newline + text blocks joined by newlines,
    blocks with a null part skipped.
    """
    abstract = _join_or_null(
        "transform(filter(g, d -> d.descriptionType = 'Abstract' AND d.description IS NOT NULL), "
        "d -> d.description)")
    blocks = _join_or_null(
        "transform(filter(g, d -> d.descriptionType IS NOT NULL AND d.description IS NOT NULL), "
        "d -> concat('# ', d.descriptionType, '\\n', d.description))")
    return F.expr(f"""transform(
        array_distinct(transform(filter({descs}, d -> d IS NOT NULL), d -> d.lang)),
        l -> element_at(transform(array(filter({descs}, d -> d IS NOT NULL AND d.lang <=> l)), g ->
            named_struct('lang', l, 'abstract', {abstract}, 'all_descriptions', {blocks})), 1))""")


def dataset_abstracts(datasets: DataFrame) -> DataFrame:
    return (datasets.select(F.col("id").alias("dataset_id"), descriptions_col().alias("descs"))
            .select("dataset_id", F.explode(abstracts_col("descs")).alias("a"))
            .select("dataset_id", "a.lang", "a.abstract", "a.all_descriptions"))


def first_license_col(rights: str) -> Column:
    """Array of (lang, rights, rights_uri): the first element per distinct language."""
    return F.expr(f"""transform(
        array_distinct(transform(filter({rights}, r -> r IS NOT NULL), r -> r.lang)),
        l -> element_at(transform(array(get(filter({rights}, r -> r IS NOT NULL AND r.lang <=> l), 0)),
            f -> named_struct('lang', l, 'rights', f.rights, 'rights_uri', f.rightsURI)), 1))""")


def dataset_first_license(datasets: DataFrame) -> DataFrame:
    return (datasets.select(F.col("id").alias("dataset_id"), rights_col().alias("rights"))
            .select("dataset_id", F.explode(first_license_col("rights")).alias("r"))
            .select("dataset_id", "r.lang", "r.rights", "r.rights_uri"))


def keywords_by_scheme_col(subjects: str) -> Column:
    """Map of scheme (null -> 'default') to {keywords_type, keywords, vocabulary}."""
    return F.expr(f"""map_from_entries(transform(
        array_distinct(transform(filter({subjects}, s -> s IS NOT NULL),
                                 s -> coalesce(s.subjectScheme, 'default'))),
        k -> element_at(transform(array(filter({subjects},
                 s -> s IS NOT NULL AND coalesce(s.subjectScheme, 'default') = k)), g ->
            struct(k AS key, named_struct(
                'keywords_type', 'theme',
                'keywords', transform(filter(g, s -> s.subject IS NOT NULL), s -> s.subject),
                'vocabulary', CASE WHEN exists(g, s -> s.schemeURI IS NOT NULL) THEN named_struct(
                    'name', get(filter(g, s -> s.schemeURI IS NOT NULL), 0).subjectScheme,
                    'uri', get(filter(g, s -> s.schemeURI IS NOT NULL), 0).schemeURI) END) AS value)),
            1)))""")


def dataset_keywords_by_scheme(datasets: DataFrame) -> DataFrame:
    return (datasets.select(F.col("id").alias("dataset_id"), subjects_col().alias("subjects"))
            .where(F.size(F.filter("subjects", lambda s: s.isNotNull())) > 0)
            .select("dataset_id", keywords_by_scheme_col("subjects").alias("keywords")))


def flat_keywords_col(subjects: str) -> Column:
    """Distinct non-null subject values in order of first appearance."""
    return F.expr(f"array_distinct(filter(transform({subjects}, s -> s.subject), x -> x IS NOT NULL))")


def dataset_flat_keywords(datasets: DataFrame) -> DataFrame:
    return (datasets.select(F.col("id").alias("dataset_id"), subjects_col().alias("subjects"))
            .where(F.size("subjects") > 0)
            .select("dataset_id", flat_keywords_col("subjects").alias("keywords")))


def dataset_search_text(datasets: DataFrame) -> DataFrame:
    """Non-empty subject strings joined by one space; null for unparsable metadata."""
    meta = _meta()
    subjects = F.try_variant_get(meta, "$.subjects", "array<variant>")
    words = F.filter(
        F.transform(F.coalesce(subjects, F.array().cast("array<variant>")),
                    lambda s: F.when(F.schema_of_variant(F.try_variant_get(s, "$.subject", "variant"))
                                     == F.lit("STRING"),
                                     F.try_variant_get(s, "$.subject", "string"))),
        lambda w: w.isNotNull() & (w != F.lit("")))
    return datasets.select(F.col("id").alias("dataset_id"),
                           F.when(meta.isNull(), F.lit(None).cast("string"))
                           .otherwise(F.array_join(words, " ")).alias("search_text"))


# --------------------------------------------------------------------------
# Resources
# --------------------------------------------------------------------------

RESOURCE_COLUMNS = ["id", "dataset_id", "resource_type", "title", "description", "uri", "extent"]


def resource_type_col() -> Column:
    """Type of a resource: raster, vector (tabular with extent) or table."""
    kind = F.col("kind")
    return (F.when(kind == "raster", F.lit("raster"))
            .when((kind == "tabular") & F.col("extent").isNotNull(), F.lit("vector"))
            .when(kind == "tabular", F.lit("table")))


def union_resources(resources: DataFrame) -> DataFrame:
    """Each resource with its type."""
    return resources.select("id", "dataset_id", resource_type_col().alias("resource_type"),
                            "title", "description", "uri", "extent")


def union_resource_tables(rasters: DataFrame, tables: DataFrame) -> DataFrame:
    """Union-all of raster and tabular resource tables by column name."""
    both = (rasters.withColumn("kind", F.lit("raster"))
            .unionByName(tables.withColumn("kind", F.lit("tabular")), allowMissingColumns=True))
    return union_resources(both)


def resource_bbox(resources: DataFrame) -> DataFrame:
    return resources.select("id", bbox(F.col("extent")).alias("bbox"))


def resources_per_dataset(resources: DataFrame) -> DataFrame:
    """Resources per dataset, ascending by count (partial counts combine map-side)."""
    return resources.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")).orderBy("n")


def search_resources(resources: DataFrame, datasets: DataFrame, text: str) -> DataFrame:
    """Resources whose own title, or their dataset's title, contains ``text``.

    The text is bound as a literal and matched case-sensitively;
    ``%`` and ``_`` have no special meaning.
    """
    needle = F.lit(text)
    d = datasets.select(F.col("id").alias("d_id"), F.col("title").alias("d_title"))
    joined = resources.join(d, resources["dataset_id"] == d["d_id"], "left")
    hit = (F.coalesce(F.col("title").contains(needle), F.lit(False))
           | F.coalesce(F.col("d_title").contains(needle), F.lit(False)))
    return joined.where(hit).select(F.col("id").alias("resource_id"), "dataset_id", "title")


# --------------------------------------------------------------------------
# Per-dataset sections joined to resources
# --------------------------------------------------------------------------

def dataset_sections(datasets: DataFrame, lang: str = "en", carried: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per dataset: title, preferred-language abstract, first licence
    (preferred language, else the lowest language), and flat keywords.

    ``carried`` names further columns to take along, so that callers need no
    second join to the datasets."""
    carried = carried or {}
    base = datasets.select(F.col("id").alias("d_id"), F.col("title").alias("d_title"),
                           descriptions_col().alias("descs"), rights_col().alias("rights"),
                           subjects_col().alias("subjects"), *[c.alias(name) for name, c in carried.items()])
    abstracts = abstracts_col("descs")
    licences = F.array_sort(first_license_col("rights"),
                            lambda a, b: F.when(a["lang"].isNull() & b["lang"].isNull(), 0)
                            .when(a["lang"].isNull(), 1).when(b["lang"].isNull(), -1)
                            .when(a["lang"] < b["lang"], -1).when(a["lang"] > b["lang"], 1)
                            .otherwise(0))
    staged = base.withColumn("_licences", licences)
    ordered = F.col("_licences")
    preferred = F.get(F.filter(ordered, lambda r: r["lang"] == F.lit(lang)), 0)
    licence = F.coalesce(preferred, F.get(ordered, 0))
    return staged.select(
        "d_id", "d_title",
        F.get(F.filter(abstracts, lambda a: a["lang"] == F.lit(lang)), 0)["abstract"].alias("d_abstract"),
        licence["rights"].alias("rights"), licence["rights_uri"].alias("rights_uri"),
        F.coalesce(flat_keywords_col("subjects"), F.array().cast("array<string>")).alias("keywords"), *carried)


def _combined_title(dataset_title: Column, resource_title: Column) -> Column:
    # concat is null when either part is null, as wanted.
    return F.concat(dataset_title, F.lit(" - "), resource_title)


def enrich_resources(resources: DataFrame, datasets: DataFrame, lang: str = "en") -> DataFrame:
    """Resources with their dataset's title, abstract, licence and keywords."""
    sections = dataset_sections(datasets, lang)
    joined = resources.join(sections, resources["dataset_id"] == sections["d_id"], "inner")
    return joined.select(F.col("id").alias("resource_id"), "dataset_id",
                         _combined_title(F.col("d_title"), F.col("title")).alias("title"),
                         F.col("d_abstract").alias("abstract"), "rights", "rights_uri", "keywords")


# Raster collection defaults: GDAL driver name and media type.
RASTER_DRIVER = "GTiff"
RASTER_MEDIA_TYPE = "image/tiff"


def _collections_base(resources: DataFrame, datasets: DataFrame, kind: str, lang: str) -> DataFrame:
    sections = dataset_sections(datasets, lang).select("d_id", "d_title", "d_abstract", "keywords")
    picked = resources.where((F.col("kind") == kind) & F.col("extent").isNotNull())
    return picked.join(sections, picked["dataset_id"] == sections["d_id"], "inner")


def raster_collections(resources: DataFrame, datasets: DataFrame, lang: str = "en") -> DataFrame:
    """Coverage configuration per raster resource with an extent."""
    j = _collections_base(resources, datasets, "raster", lang)
    return j.select(F.col("id").alias("resource_id"),
                    _combined_title(F.col("d_title"), F.col("title")).alias("title"),
                    "keywords",
                    F.coalesce(F.col("d_abstract"), F.col("description")).alias("description"),
                    bbox(F.col("extent")).alias("bbox"),
                    F.lit(RASTER_DRIVER).alias("driver"), F.lit(RASTER_MEDIA_TYPE).alias("media_type"),
                    "uri")


def vector_collections(resources: DataFrame, datasets: DataFrame, lang: str = "en") -> DataFrame:
    """Feature configuration per tabular resource with an extent."""
    j = _collections_base(resources, datasets, "tabular", lang)
    first_field = F.try_variant_get(F.try_parse_json(F.col("metadata")), "$.fields[0].name", "string")
    return j.select(F.concat(F.col("dataset_id"), F.lit("__"), F.col("id")).alias("collection_id"),
                    F.col("id").alias("resource_id"),
                    _combined_title(F.col("d_title"), F.col("title")).alias("title"),
                    "keywords",
                    F.coalesce(F.col("d_abstract"), F.col("description")).alias("description"),
                    bbox(F.col("extent")).alias("bbox"),
                    F.coalesce(first_field, F.lit("fid")).alias("id_field"),
                    "uri")


def searched_collections(resources: DataFrame, datasets: DataFrame, text: str, lang: str = "en") -> DataFrame:
    """Collections of the resources that a search finds, of those with extent and metadata in described datasets.

    A raster is one collection; a tabular resource has one for each distinct
    name in its metadata's fields, its child tables.
    """
    described = datasets_with_metadata(datasets)
    sections = dataset_sections(described, lang).select("d_id", "d_title", "d_abstract", "keywords")
    found = search_resources(resources, datasets, text).select(F.col("resource_id").alias("id"))
    picked = resources.where("extent IS NOT NULL AND metadata IS NOT NULL").join(found, "id", "left_semi")
    names = F.from_json("metadata", "fields array<struct<name: string>>")["fields"]["name"]
    layers = F.when(F.col("kind") == "raster", F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.filter(names, lambda name: name.isNotNull())))
    return (picked.join(sections, F.col("dataset_id") == F.col("d_id")).withColumn("layer", F.explode(layers))
            .select(F.concat_ws("__", "id", "layer").alias("collection_id"), F.col("id").alias("resource_id"), "layer",
                    _combined_title(F.col("d_title"), F.col("title")).alias("title"), "keywords",
                    F.coalesce("d_abstract", "description").alias("description"), bbox(F.col("extent")).alias("bbox")))


# --------------------------------------------------------------------------
# Raster payload trimming
# --------------------------------------------------------------------------

def trim_color_tables_value(text: str | None) -> str | None:
    """Empty ``bands[*].colorTable.entries`` of one metadata document."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return text
    if not isinstance(doc, dict) or not isinstance(doc.get("bands"), list):
        return text
    for band in doc["bands"]:
        if isinstance(band, dict) and isinstance(band.get("colorTable"), dict):
            band["colorTable"]["entries"] = []
    return json.dumps(doc, ensure_ascii=False)


@pandas_udf(StringType())
def _trim_color_tables(texts: pd.Series) -> pd.Series:
    return texts.map(trim_color_tables_value, na_action="ignore")


def trim_raster_payload(resources: DataFrame) -> DataFrame:
    """Raster metadata with colour-table entries emptied; the rest kept."""
    rasters = resources.where((F.col("kind") == "raster") & F.col("metadata").isNotNull())
    return rasters.select("id", _trim_color_tables(F.col("metadata")).alias("metadata"))


# --------------------------------------------------------------------------
# Contacts
# --------------------------------------------------------------------------

def contacts_by_role(contributions: DataFrame) -> DataFrame:
    """Contact entries keyed by role within each dataset.

    ``contributions`` has dataset_id, individualname, email, employee_id and
    a roles array.  Within (dataset, role) people are numbered by name
    (binary order), then email (nulls first), then employee id; the key is
    the role with a lower-case first letter plus ``_n`` from the second on.
    """
    exploded = contributions.select("dataset_id", "individualname", "email", "employee_id",
                                    F.explode("roles").alias("role")).where(F.col("role").isNotNull())
    order = [F.col("individualname").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("employee_id").asc_nulls_first()]
    numbered = group_row_number(exploded, ["dataset_id", "role"], order, "n")
    base = F.concat(F.lower(F.substring("role", 1, 1)), F.expr("substring(role, 2)"))
    key = F.when(F.col("n") >= 2, F.concat(base, F.lit("_"), F.col("n").cast("string"))).otherwise(base)
    return numbered.select("dataset_id", key.alias("contact_key"), "individualname", "email")


# --------------------------------------------------------------------------
# Map listings
# --------------------------------------------------------------------------

def map_listing(maps: DataFrame, map_type: str, predicate: str | Column | None = None) -> DataFrame:
    """Maps of one type passing the caller's predicate (SQL text or a Column):
    id, title, description (null as empty text) and url, ordered by title."""
    rows = maps.where(F.col("map_type") == F.lit(map_type))
    if predicate is not None:
        rows = rows.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    return (rows.select("id", "title", F.coalesce(F.col("description"), F.lit("")).alias("description"),
                        F.col("uri").alias("url"))
            .orderBy(F.col("title").asc_nulls_last(), F.col("id")))


def cascade_search(datasets: DataFrame, resources: DataFrame, tables: DataFrame,
                   text: str) -> tuple[DataFrame, DataFrame]:
    """Resources whose own or dataset title contains ``text``, and then only
    the child tables (``tables.resource_id``) of those resources."""
    kept = search_resources(resources, datasets, text)
    children = tables.join(kept.select(F.col("resource_id").alias("_rid")),
                           tables["resource_id"] == F.col("_rid"), "left_semi")
    return kept, children


def xml_search_text(xml: Column) -> Column:
    """All text nodes of an XML document joined by spaces, white space collapsed."""
    text = F.array_join(F.xpath(xml, F.lit("//text()")), " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))
