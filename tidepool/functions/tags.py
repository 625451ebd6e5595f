"""Decimal form of hexadecimal fish-tag codes.

``3DD.003E550755`` is a manufacturer code and a serial number, both in
hexadecimal.  The decimal form keeps the dot, writes the manufacturer code
in decimal and the serial in decimal left-padded with zeros to at least 12
digits: ``989.001045759829``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Exactly two runs of hexadecimal digits separated by one dot, nothing else
# (\A and \z anchor the whole string; '$' would also match before a newline).
TAG_PATTERN = r"\A[0-9A-Fa-f]+\.[0-9A-Fa-f]+\z"

# conv() works on unsigned 64-bit values: at most 16 hexadecimal digits.
_CONV_DIGITS = 16
_LIMB_DIGITS = 9  # decimal digits per element of a long number, lowest element first


def hex_to_decimal(digits: Column) -> Column:
    """Decimal form, without leading zeros, of hexadecimal digits of any number."""
    width = F.ceil(F.length(digits) / 6).cast("int")
    padded = F.lpad(digits, width * 6, F.lit("0"))
    parts = F.transform(F.sequence(F.lit(0), width - 1),
                        lambda i: F.conv(F.substring(padded, i * 6 + 1, F.lit(6)), 16, 10).cast("bigint"))
    base, no_limbs = F.lit(10 ** _LIMB_DIGITS), F.array().cast("array<bigint>")

    def shift_in(limbs: Column, part: Column) -> Column:
        def step(state: Column, limb: Column) -> Column:
            value = limb * F.lit(16 ** 6) + state["carry"]
            return F.struct(F.call_function("div", value, base).alias("carry"),
                            F.concat(state["limbs"], F.array(value % base)).alias("limbs"))
        start = F.struct(part.alias("carry"), no_limbs.alias("limbs"))
        return F.aggregate(limbs, start, step, lambda s: F.when(
            s["carry"] > 0, F.concat(s["limbs"], F.array(s["carry"]))).otherwise(s["limbs"]))

    limbs = F.aggregate(parts, no_limbs, shift_in)
    text = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), _LIMB_DIGITS, "0")), "")
    return (F.when(F.length(F.ltrim(digits, F.lit("0"))) <= _CONV_DIGITS, F.conv(digits, 16, 10))
            .otherwise(F.ltrim(text, F.lit("0"))))


def tag_decimal(tag: Column) -> Column:
    """Decimal form of a tag code, or null unless it is exactly two hex parts."""
    valid = tag.rlike(TAG_PATTERN)
    left = hex_to_decimal(F.when(valid, F.substring_index(tag, ".", 1)))
    right = hex_to_decimal(F.when(valid, F.substring_index(tag, ".", -1)))
    return F.concat(left, F.lit("."), _padded(right))


def _padded(serial: Column) -> Column:
    # lpad would cut values longer than the pad width, so pad only short ones.
    return F.when(F.length(serial) >= 12, serial).otherwise(F.lpad(serial, 12, "0"))


def add_tag_decimal(df: DataFrame, tag: str = "tag", out: str = "tag_decimal") -> DataFrame:
    """``df`` with the decimal form of column ``tag`` added as ``out``.

    The same rule as :func:`tag_decimal`, evaluated in stages so the
    pattern test and each conversion run once per row (Catalyst keeps
    projections apart rather than repeat a costly expression).
    """
    staged = (df.withColumn("_tag_valid", F.when(F.col(tag).rlike(TAG_PATTERN), F.col(tag)))
              .withColumn("_tag_left", hex_to_decimal(F.substring_index("_tag_valid", ".", 1)))
              .withColumn("_tag_right", hex_to_decimal(F.substring_index("_tag_valid", ".", -1))))
    return staged.withColumn(out, F.concat("_tag_left", F.lit("."), _padded(F.col("_tag_right")))).drop(
        "_tag_valid", "_tag_left", "_tag_right")
