"""Parquet tables with declared schemas.

Every reader takes an optional schema and infers only when it is missing.
The declared schemas below describe the raw tables as the harvest and load
jobs receive them; reading with them keeps a job's plan independent of what
one file happens to contain and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import ship_code

# Declared schemas of the raw tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "detections": "tag string, detected_at timestamp, site string, reader string, "
                  "antenna int, fetched_at timestamp",
    "reader_voltage": "site string, reader string, read_at timestamp, voltage double, "
                      "temperature double, fetched_at timestamp",
    "environment_readings": "site string, read_at timestamp, water_temperature double, "
                            "water_level double, conductivity double, fetched_at timestamp",
    "employees": "employee_id bigint, firstname string, lastname string, person_id bigint, "
                 "email string, department string",
    "media_assets": "id string, headline string, date_archived string, mime_type string, "
                    "file_size bigint",
    "publications": "identifier string, main_title string, abstract string, "
                    "publication_date string, reference string, contributors string, "
                    "additional_identifiers array<struct<type:string,source_name:string,value:string>>, "
                    "status string, created_at timestamp, modified_at timestamp",
    "packages": "id string, name string, title string, organization struct<name:string,title:string>, "
                "associated_parties string, datasets string, funding string, location string, "
                "persons string, protocol string, scientific_name string, embargo string, "
                "temporal_start string, temporal_end string, "
                "extras array<struct<key:string,value:string>>, tags array<struct<name:string>>, "
                "resources string, metadata_modified timestamp",
    "web_metrics": "site_id string, query_kind string, breakdown string, dimensions array<string>, "
                   "metrics array<double>",
    "catalog_datasets": "id string, title string, version string, project_id string, "
                        "metadata string, created_at timestamp",
    "catalog_resources": "id string, dataset_id string, kind string, title string, "
                         "description string, uri string, extent string, metadata string, "
                         "created_at timestamp, last_modified_at timestamp",
    "taxa": "taxon_id bigint, parent_id bigint, canonical_name string, scientific_name string, "
            "taxon_rank string, status string, kingdom string",
    "vernacular_names": "taxon_id bigint, language string, vernacular_name string, source string",
    "dataset_archives": "name string, content binary",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
            "p_retailprice double",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None,
                 schema: str | None = None) -> DataFrame:
    """Read a Parquet table, optionally with a declared schema and a column subset.

    Selecting columns here lets the scan read only those column chunks.
    """
    ship_code(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one raw table of a table folder with its declared schema."""
    return scan_parquet(spark, table_path(root, name), columns, SCHEMAS.get(name))
