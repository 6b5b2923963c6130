"""Flattening nested report arrays into flat rows.

A raw row carries several sibling arrays (customer, campaign, metrics, segments, ...). It
flattens to the cross product of their elements, not a zip.

* ``native``: typed arrays of structs, flattened outer: an empty or NULL array acts as one
  all-NULL element, so every raw row gives at least one flat row.
* ``json``: JSON text cells, flattened inner: a cell that is NULL, JSON null, an empty array,
  a scalar or unparseable gives no element, so its row vanishes. An object gives one element
  per key.

Flattening is a chain of generators inside one stage; it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.functions import json as J
from unifeed.specs import JSON, LOAD_COLUMNS, NATIVE, SOURCE, ReportSpec
from unifeed.sources.feeds import unified_load_columns

ELEMENT_PREFIX = "_e_"


def unnest_outer(df: DataFrame, *arrays: str, prefix: str = ELEMENT_PREFIX) -> DataFrame:
    """One row per element of each array in turn (cross product); empty or NULL keeps the row."""
    for a in arrays:
        df = df.select("*", F.explode_outer(a).alias(prefix + a)).drop(a)
    return df


def unnest_json(df: DataFrame, *cells: str, prefix: str = ELEMENT_PREFIX) -> DataFrame:
    """One row per element of each JSON cell in turn; a cell without elements drops the row.

    Each cell is parsed once; the element columns hold variants.
    """
    df = df.withColumns({c: J.parse(c) for c in cells})
    for c in cells:
        df = df.select("*", F.explode(J.elements(c)).alias(prefix + c)).drop(c)
    return df


def unnest_child_outer(df: DataFrame, parent: str, child: str, alias: str) -> DataFrame:
    """Flatten an array held inside an already flattened element, keeping childless parents."""
    return df.select("*", F.explode_outer(F.col(parent)[child]).alias(alias))


def unnest_child_json(df: DataFrame, parent: str, child: str, alias: str) -> DataFrame:
    """Flatten a JSON array held inside a variant element, dropping childless parents."""
    inner = F.try_variant_get(F.col(parent), f"$.{child}", "variant")
    return df.select("*", F.explode(J.elements(inner)).alias(alias))


def _field_columns(spec: ReportSpec, encoding: str, fields=None) -> dict:
    cols = {}
    for f in (fields or spec.fields):
        elem = F.col(ELEMENT_PREFIX + f.array)
        if encoding == NATIVE:
            cols[f.name] = elem[f.path].cast(f.native_type)
        else:
            cols[f.name] = J.field(elem, f.path, f.json_type)
    return cols


def flatten(raw: DataFrame, spec: ReportSpec, encoding: str) -> DataFrame:
    """Flat report rows: source_table, the report columns, then the unified load columns."""
    df = unified_load_columns(raw, encoding)
    df = (unnest_outer(df, *spec.arrays) if encoding == NATIVE
          else unnest_json(df, *spec.arrays))
    return df.select(F.col(SOURCE), *[c.alias(n) for n, c in _field_columns(spec, encoding).items()],
                     *LOAD_COLUMNS)


def flatten_keys(raw: DataFrame, spec: ReportSpec, encoding: str, keys: tuple[str, ...],
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """The key columns of :func:`flatten`'s rows, read from as few arrays as possible.

    Only arrays holding key fields are flattened. Other arrays can repeat a row but cannot add
    a new key or version, so they are skipped; in the json encoding a row survives only when
    every cell has elements, so their element counts are still checked.
    """
    df = unified_load_columns(raw, encoding)
    key_fields = [spec.field(k) for k in keys if k in spec.report_columns]
    key_arrays = [a for a in spec.arrays if any(f.array == a for f in key_fields)]
    other = [a for a in spec.arrays if a not in key_arrays]
    if encoding == JSON:
        df = df.withColumns({c: J.parse(c) for c in spec.arrays})
        for c in other:
            df = df.where(J.element_count(c) > 0)
        for c in key_arrays:
            df = df.select("*", F.explode(J.elements(c)).alias(ELEMENT_PREFIX + c)).drop(c)
    else:
        # Zipping the needed field arrays (rather than exploding whole elements) lets the
        # Parquet reader decode only the key fields of each array.
        df = df.withColumns({
            a: F.arrays_zip(*[F.col(a)[f.path] for f in key_fields if f.array == a])
            for a in key_arrays})
        df = unnest_outer(df, *key_arrays)
    fields = _field_columns(spec, encoding, key_fields)
    passthrough = [k for k in (*keys, *extra) if k not in fields]
    return df.select(*[F.col(k) for k in passthrough], *[c.alias(n) for n, c in fields.items()])
