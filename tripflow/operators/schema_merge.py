"""Merging raw frames whose schemas drift between monthly files.

Columns are matched by name ignoring letter case; the first spelling seen (in
file-name order) names the merged column and columns keep first-seen order.
A column absent from a frame reads NULL there.  Integral and floating types
widen to double; any other type conflict is an error, since casting it would
change values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


class SchemaConflict(ValueError):
    """Two files give one column types that cannot be merged without changing values."""


def widen(a: T.DataType, b: T.DataType, name: str = "?") -> T.DataType:
    """The merged type of one column seen with types a and b."""
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _INTEGRAL + _FLOATING) and isinstance(b, _INTEGRAL + _FLOATING):
        return T.DoubleType()
    raise SchemaConflict(f"column {name}: cannot merge {a.simpleString()} with {b.simpleString()}")


def mergeable(a: T.DataType, b: T.DataType) -> bool:
    """True when two types of one column merge without changing values."""
    try:
        widen(a, b)
        return True
    except SchemaConflict:
        return False


def merge_fields(schemas: list[list[T.StructField]]) -> list[T.StructField]:
    """Merged (name, type) list over schemas given in file-name order."""
    merged: dict[str, T.StructField] = {}
    for fields in schemas:
        for f in fields:
            key = f.name.lower()
            if key in merged:
                prev = merged[key]
                merged[key] = T.StructField(prev.name, widen(prev.dataType, f.dataType, prev.name), True)
            else:
                merged[key] = T.StructField(f.name, f.dataType, True)
    return list(merged.values())


def conform(df: DataFrame, fields: list[T.StructField], keep: tuple[str, ...] = ()) -> DataFrame:
    """Project df onto the merged fields (case-insensitive match, widening casts, NULL when absent).

    Columns named in `keep` are carried along unchanged after the merged ones.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for f in fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    cols.extend(F.col(f"`{k}`") for k in keep)
    return df.select(*cols)


def merge_frames(frames: list[DataFrame], exclude: tuple[str, ...] = ()) -> tuple[DataFrame, list[T.StructField]]:
    """Union frames by case-insensitive name with type widening.

    Columns named in `exclude` are left out of the merge and carried through
    unchanged (each frame must have them).  Returns the union and the merged fields.
    """
    if not frames:
        raise ValueError("nothing to merge")
    fields = merge_fields([[f for f in df.schema.fields if f.name not in exclude] for df in frames])
    parts = [conform(df, fields, keep=exclude) for df in frames]
    return reduce(DataFrame.unionByName, parts), fields
