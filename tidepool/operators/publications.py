"""Publication records: current versions, derived fields, filters and listings.

Harvested publication records may arrive several times (a later version
has a later ``modified_at``).  ``current_records`` keeps one row per
identifier; every derived field below is a per-row expression over that
row's own JSON columns and identifier list, so none of them needs a join
or a shuffle beyond the one that picks the current version.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.functions.json import int_from_text, list_at, parse, text_at
from tidepool.functions.names import citation_name_sql

# --------------------------------------------------------------------------
# Current records and the identifier child table
# --------------------------------------------------------------------------

PARENT_COLUMNS = ["identifier", "main_title", "abstract", "publication_date", "reference",
                  "contributors", "status", "created_at", "modified_at"]


# Columns that decide which version of a record is current.
VERSION_ORDER = ["modified_at", "reference", "main_title"]


def current_records(harvested: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per identifier: the latest version of each record.

    The winner has the greatest ``modified_at``; ties go to the greatest
    reference text, then the greatest title (nulls lowest).  ``max_by``
    over a struct is a plain aggregate, so Spark combines map-side before
    the shuffle and a record that arrives many times never crowds one task.
    Rows without identifier are dropped.

    ``columns`` limits the carried columns to what the caller needs (the
    version-order columns are always read); Catalyst cannot prune fields out
    of the aggregated struct, so this keeps large unused columns such as
    abstracts out of the scan.
    """
    cols = harvested.columns if columns is None else list(dict.fromkeys(
        ["identifier", *columns, *VERSION_ORDER]))
    return (harvested
            .where(F.col("identifier").isNotNull())
            .groupBy("identifier")
            .agg(F.max_by(F.struct(*cols), F.struct(*VERSION_ORDER)).alias("r"))
            .select("r.*"))


def parent_table(current: DataFrame) -> DataFrame:
    """The parent snapshot: current records without their identifier list."""
    return current.select(*[c for c in current.columns if c != "additional_identifiers"])


def identifier_rows(current: DataFrame) -> DataFrame:
    """Child table: one row per element of each record's identifier list.

    ``list_idx`` is the zero-based position; a null element occupies its
    position but gives no row.
    """
    return (current
            .select(F.col("identifier").alias("parent_id"),
                    F.posexplode("additional_identifiers").alias("list_idx", "e"))
            .where(F.col("e").isNotNull())
            .select("parent_id", F.col("list_idx").cast("bigint"),
                    "e.type", "e.source_name", "e.value"))


# --------------------------------------------------------------------------
# Fields read from the reference JSON
# --------------------------------------------------------------------------

# Output column -> JSON path in the reference document.
REFERENCE_PATHS = {
    "pub_instance_type": "$.publicationInstance.type",
    "pub_instance_volume": "$.publicationInstance.volume",
    "context_identifier": "$.publicationContext.identifier",
    "context_year": "$.publicationContext.year",
    "context_name": "$.publicationContext.name",
    "context_type": "$.publicationContext.type",
    "print_issn": "$.publicationContext.series.printIssn",
    "online_issn": "$.publicationContext.series.onlineIssn",
    "doi": "$.doi",
    "series_number": "$.publicationContext.seriesNumber",
    "series_name": "$.publicationContext.series.name",
}


def reference_field_columns(reference: str = "reference") -> list[Column]:
    """The eleven text fields of the reference JSON, parsed once per row."""
    doc = parse(reference)
    return [text_at(doc, path).alias(name) for name, path in REFERENCE_PATHS.items()]


def reference_fields(current: DataFrame) -> DataFrame:
    return current.select("identifier", *reference_field_columns())


# --------------------------------------------------------------------------
# Publication dates
# --------------------------------------------------------------------------

def publication_date_columns(col: str = "publication_date") -> list[Column]:
    """Year text, integer month and day, and a date defaulting to 1 January.

    The date is exact when year, month and day are all integers, 1 January
    of the year when month or day is missing, null without an integer
    year; an impossible date such as 30 February is null.
    """
    doc = parse(col)
    year = text_at(doc, "$.year")
    month = int_from_text(text_at(doc, "$.month"))
    day = int_from_text(text_at(doc, "$.day"))
    year_int = int_from_text(year)
    exact = F.try_to_date(F.format_string("%04d-%02d-%02d", year_int, month, day), "yyyy-MM-dd")
    first_jan = F.try_to_date(F.format_string("%04d-01-01", year_int), "yyyy-MM-dd")
    pub_date = (F.when(year_int.isNull(), F.lit(None).cast("date"))
                .when(month.isNotNull() & day.isNotNull(), exact)
                .otherwise(first_jan))
    return [year.alias("pub_year"), month.alias("pub_month"), day.alias("pub_day"),
            pub_date.alias("pub_date")]


def publication_dates(current: DataFrame) -> DataFrame:
    return current.select("identifier", *publication_date_columns())


# --------------------------------------------------------------------------
# Contributors: citation names and author lists
# --------------------------------------------------------------------------

def contributor_citation_names(current: DataFrame) -> DataFrame:
    """One row per contributor of each record, with its citation name."""
    contributors = list_at(parse("contributors"), "$")
    return (current
            .select("identifier", F.posexplode(contributors).alias("list_pos", "c"))
            .select("identifier", "list_pos",
                    F.try_variant_get("c", "$.sequence", "int").alias("sequence"),
                    F.try_variant_get("c", "$.identity.name", "string").alias("name"))
            .withColumn("citation_name", F.expr(citation_name_sql("name"))))


def _author_items_sql(col: str) -> str:
    return f"""array_sort(filter(transform(
            try_variant_get(try_parse_json({col}), '$', 'array<variant>'),
            (c, i) -> named_struct(
                'seq', try_variant_get(c, '$.sequence', 'int'),
                'pos', i,
                'name', try_variant_get(c, '$.identity.name', 'string'),
                'cit', {citation_name_sql("try_variant_get(c, '$.identity.name', 'string')")})),
            x -> x.cit IS NOT NULL),
        (a, b) -> CASE WHEN a.seq IS NULL AND b.seq IS NULL THEN 0
                       WHEN a.seq IS NULL THEN 1 WHEN b.seq IS NULL THEN -1
                       WHEN a.seq < b.seq THEN -1 WHEN a.seq > b.seq THEN 1
                       WHEN a.pos < b.pos THEN -1 WHEN a.pos > b.pos THEN 1 ELSE 0 END)"""


def _author_line_columns(items: str) -> list[Column]:
    cits = f"transform({items}, x -> x.cit)"
    names = f"transform({items}, x -> x.name)"
    n = f"coalesce(size({items}), 0)"
    citation_authors = F.expr(f"""CASE WHEN {n} = 0 THEN NULL
        WHEN {n} = 1 THEN element_at({cits}, 1)
        ELSE concat(array_join(slice({cits}, 1, {n} - 1), ', '), ' & ', element_at({cits}, -1)) END""")
    authors = F.expr(f"CASE WHEN {n} = 0 THEN NULL ELSE array_join({names}, ', ') END")
    return [citation_authors.alias("citation_authors"), authors.alias("authors"),
            F.expr(n).cast("int").alias("n_authors")]


def author_list_columns(col: str = "contributors") -> list[Column]:
    """Author line 'A, B & C' and raw names joined by ', ', per record.

    Computed over the record's own contributor list with higher-order
    functions: no explode, no regrouping, no shuffle.  Contributors without
    a citation name are left out; order is by sequence, then list position.
    As plain columns the list is rebuilt for each output; prefer
    :func:`add_author_lists`, which builds it once per row.
    """
    return _author_line_columns(f"({_author_items_sql(col)})")


def add_author_lists(df: DataFrame, col: str = "contributors") -> DataFrame:
    """``df`` with citation_authors, authors and n_authors added.

    The sorted contributor list is built once per row in its own projection
    (Catalyst does not merge projections when that would repeat a costly
    expression), then the three outputs read it.
    """
    staged = df.withColumn("_authors", F.expr(_author_items_sql(col)))
    return staged.select("*", *_author_line_columns("_authors")).drop("_authors")


def author_lists(current: DataFrame) -> DataFrame:
    return add_author_lists(current.select("identifier", "contributors")).select(
        "identifier", "citation_authors", "authors", "n_authors")


# --------------------------------------------------------------------------
# First identifier per source label
# --------------------------------------------------------------------------

# Source labels of additional identifiers and the report column of each.
SOURCE_LABELS = {
    "registry@main": "id_registry_main",
    "archive@main": "id_archive_main",
    "registry@inst": "id_registry_inst",
    "archive@inst": "id_archive_inst",
    "registry@none": "id_registry_none",
    "registry@uni_a": "id_registry_uni_a",
    "registry@uni_b": "id_registry_uni_b",
    "registry@uni_c": "id_registry_uni_c",
}


def source_id_columns(col: str = "additional_identifiers",
                      labels: Mapping[str, str] = SOURCE_LABELS) -> list[Column]:
    """Per label, the value of the first identifier (by position) with that label."""
    def has_label(label: str):
        return lambda e: e["source_name"] == F.lit(label)

    return [F.get(F.filter(F.col(col), has_label(label)), 0)["value"].alias(name)
            for label, name in labels.items()]


def source_ids(current: DataFrame) -> DataFrame:
    return current.select("identifier", *source_id_columns())


# --------------------------------------------------------------------------
# Enriched view, filters and listings
# --------------------------------------------------------------------------

def enriched(current: DataFrame) -> DataFrame:
    """Current records with every derived field, in one projection."""
    fields = current.select("*", *reference_field_columns(), *publication_date_columns(),
                            *source_id_columns())
    return add_author_lists(fields)


def published_before(df: DataFrame, as_of: _dt.date | str, col: str = "pub_date") -> DataFrame:
    """Keep rows dated on or before ``as_of``; undated rows drop out."""
    return df.where(F.col(col) <= F.lit(as_of).cast("date"))


# Columns compared ignoring case by ``filter_any_of``.
CASE_INSENSITIVE_COLUMNS = ("pub_instance_type",)


def parse_pairs(pairs: Iterable[str], columns: Iterable[str]) -> list[tuple[str, str]]:
    """Valid ``column=value`` pairs, split at the first '='; others are ignored."""
    known = set(columns)
    out = []
    for pair in pairs:
        if "=" not in pair:
            continue
        column, value = pair.split("=", 1)
        if column in known:
            out.append((column, value))
    return out


def filter_any_of(df: DataFrame, pairs: Iterable[str],
                  case_insensitive: Iterable[str] = CASE_INSENSITIVE_COLUMNS) -> DataFrame:
    """Keep rows matching any valid pair, also across columns.

    With no valid pair every row is kept.  Null never matches.
    """
    valid = parse_pairs(pairs, df.columns)
    if not valid:
        return df
    folded = set(case_insensitive)
    by_column: dict[str, list[str]] = {}
    for column, value in valid:
        by_column.setdefault(column, []).append(value)
    cond = None
    for column, values in by_column.items():
        if column in folded:
            term = F.lower(F.col(column)).isin([v.lower() for v in values])
        else:
            term = F.col(column).isin(values)
        term = F.coalesce(term, F.lit(False))
        cond = term if cond is None else (cond | term)
    return df.where(cond)


# Facet names accepted by ``facet_search`` and the column each one reads.
FACET_COLUMNS = {
    "id": "identifier",
    "title": "main_title",
    "type": "pub_instance_type",
    "instance_type": "pub_instance_type",
    "context_type": "context_type",
    "context_name": "context_name",
    "status": "status",
    "doi": "doi",
    "print_issn": "print_issn",
    "online_issn": "online_issn",
    "published": "pub_date",
    "created": "created_at",
    "modified": "modified_at",
}


def _as_list(value) -> list:
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def validate_facets(params: Mapping[str, object],
                    facets: Mapping[str, str] = FACET_COLUMNS) -> None:
    """Reject an empty search or any key that is not a known facet form."""
    if not params:
        raise ValueError("facet search needs at least one search key")
    for key in params:
        base, _, suffix = key.rpartition("_")
        if key in facets:
            continue
        if suffix in ("should", "not", "since", "before") and base in facets:
            continue
        raise ValueError(f"unknown search key: {key!r}")


def facet_search(df: DataFrame, params: Mapping[str, object],
                 facets: Mapping[str, str] = FACET_COLUMNS) -> DataFrame:
    """Faceted search: plain keys all match, ``_should`` any, ``_not`` none,
    ``_since`` inclusive and ``_before`` exclusive bounds.

    Comparisons are exact.  A null value fails every positive test and
    passes ``_not``.
    """
    validate_facets(params, facets)
    cond = F.lit(True)
    for key, value in params.items():
        if key in facets:
            col = F.col(facets[key])
            for v in _as_list(value):
                cond = cond & F.coalesce(col == F.lit(v), F.lit(False))
            continue
        base, _, suffix = key.rpartition("_")
        col = F.col(facets[base])
        if suffix == "should":
            cond = cond & F.coalesce(col.isin(_as_list(value)), F.lit(False))
        elif suffix == "not":
            cond = cond & ~F.coalesce(col.isin(_as_list(value)), F.lit(False))
        elif suffix == "since":
            cond = cond & F.coalesce(col >= F.lit(value), F.lit(False))
        elif suffix == "before":
            cond = cond & F.coalesce(col < F.lit(value), F.lit(False))
    return df.where(cond)


def latest_distinct(df: DataFrame, columns: list[str], date_col: str, title_col: str,
                    limit: int | None = None) -> DataFrame:
    """Whole-row distinct listing, newest first, then by title, nulls last.

    With a limit, Spark plans the sort and limit as a per-partition top-k
    (TakeOrderedAndProject) rather than a full sort.
    """
    out = (df.select(*columns).distinct()
           .orderBy(F.col(date_col).desc_nulls_last(), F.col(title_col).asc_nulls_last()))
    return out.limit(limit) if limit is not None else out
