"""JSON helpers: parse once into a VARIANT, then read typed paths from it.

``try_parse_json`` turns unparsable text into null instead of failing the
job, and ``try_variant_get`` returns null for a missing path or a value of
another type, so dirty documents degrade to nulls field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def text_at(variant: Column, path: str) -> Column:
    """Value at a JSON path as text (objects and lists as JSON text)."""
    return F.try_variant_get(variant, path, "string")


def typed_at(variant: Column, path: str, ddl: str) -> Column:
    return F.try_variant_get(variant, path, ddl)


def list_at(variant: Column, path: str) -> Column:
    """JSON list at a path as an array of VARIANT elements (null when not a list)."""
    return F.try_variant_get(variant, path, "array<variant>")


INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def int_from_text(text: Column) -> Column:
    """Integer value of integer text, else null (no rounding of '1.5')."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
