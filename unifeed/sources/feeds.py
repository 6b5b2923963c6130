"""Reading raw feed tables with only the fields a report needs.

Native tables are read with a narrow schema: top-level columns the report does not use are
never read, and inside each array only the needed element fields are decoded. Because a narrow
schema would turn a missing field into NULL, the table's own schema is checked first and a
missing required field fails the load.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unifeed.specs import LOAD_COLUMNS, LOAD_INPUT, NATIVE, SOURCE, ReportSpec


class MissingFieldError(ValueError):
    """A raw table lacks a field a report needs."""


def native_read_schema(spec: ReportSpec) -> T.StructType:
    cols = [T.StructField(SOURCE, T.StringType())]
    for array in spec.arrays:
        cols.append(T.StructField(array, T.ArrayType(spec.element_schema(array, NATIVE))))
    cols += [T.StructField(c, T.LongType()) for c in LOAD_COLUMNS]
    return T.StructType(cols)


def json_read_columns(spec: ReportSpec) -> list[str]:
    return [SOURCE, *spec.arrays, *(LOAD_INPUT["json"][c] for c in LOAD_COLUMNS)]


def missing_fields(actual: T.StructType, spec: ReportSpec, encoding: str) -> list[str]:
    """Fields the report needs that the table's schema lacks, as dotted paths."""
    have = {f.name: f.dataType for f in actual.fields}
    missing = []
    needed = [SOURCE, *spec.arrays, *(LOAD_INPUT[encoding][c] for c in LOAD_COLUMNS)]
    for name in needed:
        if name not in have:
            missing.append(name)
    if encoding == NATIVE:
        for array in spec.arrays:
            dtype = have.get(array)
            if dtype is None:
                continue
            elem = dtype.elementType if isinstance(dtype, T.ArrayType) else None
            if not isinstance(elem, T.StructType):
                missing.append(f"{array}[]")
                continue
            names = set(elem.fieldNames())
            missing += [f"{array}.{f.name}" for f in spec.element_schema(array, NATIVE).fields
                        if f.name not in names]
    return missing


def check_schema(actual: T.StructType, spec: ReportSpec, encoding: str, table: str) -> None:
    missing = missing_fields(actual, spec, encoding)
    if missing:
        raise MissingFieldError(
            f"{table} lacks fields the {spec.name} report needs: {', '.join(missing)}")


def read_feed(spark: SparkSession, path: str, spec: ReportSpec, encoding: str) -> DataFrame:
    """A raw feed table with the columns and element fields the report reads.

    Load columns keep their input spelling; :func:`unified_load_columns` renames them.
    """
    check_schema(spark.read.parquet(path).schema, spec, encoding, path)
    if encoding == NATIVE:
        return spark.read.schema(native_read_schema(spec)).parquet(path)
    return spark.read.parquet(path).select(*json_read_columns(spec))


class FieldTypeError(ValueError):
    """A raw table holds a needed field in a type that can't be turned into the report's."""


# Stored types that every value of a report type can be read from without loss.
_READABLE = {
    "bigint": r"bigint|int|smallint|tinyint|string|decimal\(\d+,0\)",
    "double": r"double|float|bigint|int|smallint|tinyint|string|decimal\(\d+,\d+\)",
    "string": r"string|(var)?char\(\d+\)",
    "date": r"date|string",
}


def stored_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, T.StructType]:
    """Schema of each named raw table that has files in its own folder below ``folder``.

    Only names and file footers are read. Tables may be partitioned themselves.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    present = {s.getPath().getName() for s in files.listStatus(root)}
    found = {}
    for name in sorted(present.intersection(names)):
        try:
            found[name] = _scan(spark, folder, [name]).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a table without files has no rows
                raise
    return found


def _scan(spark: SparkSession, folder: str, names: list[str], schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    reader = reader.schema(schema) if schema else reader
    return reader.parquet(*[f"{folder.rstrip('/')}/" + re.sub(r"([{}\[\]*?\\])", r"\\\1", name)
                            for name in names])


def _table_name(spark: SparkSession, folder: str) -> Column:
    """Name of the folder right below ``folder`` that a row's file lies in.

    File paths come percent-encoded; a plus sign in them is a plus sign.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    depth = len(files.makeQualified(root).toUri().getPath().rstrip("/").split("/"))
    path = F.regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), depth + 1), F.lit("+"), F.lit("%2B")))


def _needed(stored: T.StructType, spec: ReportSpec, table: str) -> tuple[T.StructType, bool]:
    """The part of a native table's schema that the report reads, and whether its types differ."""
    wanted = native_read_schema(spec)
    columns, differs = [], False

    def stored_as(field: T.StructField, have: T.DataType, path: str) -> T.StructField:
        nonlocal differs
        want, kind = field.dataType.simpleString(), have.simpleString()
        if not re.fullmatch(_READABLE[want], kind):
            raise FieldTypeError(f"{table} stores {path} as {kind}, which can't be read as {want}")
        differs |= want != kind
        return T.StructField(field.name, have)

    for field in wanted.fields:
        if field.name == SOURCE:
            continue
        have = stored[field.name].dataType
        if isinstance(field.dataType, T.ArrayType):
            parts = [stored_as(f, have.elementType[f.name].dataType, f"{field.name}.{f.name}")
                     for f in field.dataType.elementType.fields]
            columns.append(T.StructField(field.name, T.ArrayType(T.StructType(parts))))
        else:
            columns.append(stored_as(field, have, field.name))
    return T.StructType(columns), differs


def _typed(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Native rows with every needed field in the type the report expects."""
    def typed(field: T.StructField) -> Column:
        if not isinstance(field.dataType, T.ArrayType):
            return F.col(field.name).cast(field.dataType).alias(field.name)
        parts = field.dataType.elementType.fields
        return F.transform(field.name, lambda e: F.when(e.isNotNull(), F.struct(
            *[e[f.name].cast(f.dataType).alias(f.name) for f in parts]))).alias(field.name)

    return df.select(*[typed(f) for f in native_read_schema(spec).fields])


def read_tables(spark: SparkSession, folder: str, names: list[str], spec: ReportSpec,
                encoding: str) -> DataFrame:
    """The named raw tables, each a folder of Parquet files in ``folder``, as one feed.

    Rows are tagged with the name of their table; a table without files has no rows. Tables of the
    same layout are read by one scan. Column order and unused columns don't matter, and differing
    types are converted without loss. A table that lacks a needed field, or holds it in a type that
    can't be converted, fails the load by name, whatever the other tables hold.
    """
    layouts: dict[str, tuple[T.StructType, bool, list[str]]] = {}
    for name, stored in stored_tables(spark, folder, names).items():
        check_schema(stored.add(SOURCE, "string"), spec, encoding, name)
        if encoding == NATIVE:
            needed, differs = _needed(stored, spec, name)
        else:
            needed = T.StructType([stored[c] for c in json_read_columns(spec) if c != SOURCE])
            differs = False
        layouts.setdefault(needed.json(), (needed, differs, []))[2].append(name)
    schema = native_read_schema(spec)
    columns = schema.names if encoding == NATIVE else json_read_columns(spec)
    tables = []
    for needed, differs, members in layouts.values():
        rows = _scan(spark, folder, members, needed).withColumn(SOURCE, _table_name(spark, folder))
        tables.append(_typed(rows, spec) if differs else rows.select(*columns))
    if not tables:
        empty = schema if encoding == NATIVE else T.StructType(
            [T.StructField(c, T.LongType() if c in LOAD_INPUT[encoding].values() else T.StringType())
             for c in columns])
        return spark.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, tables)


def unified_load_columns(df: DataFrame, encoding: str) -> DataFrame:
    """Rename the load columns to the ``_feed_*`` spelling and type them as bigint."""
    mapping = LOAD_INPUT[encoding]
    return df.withColumns({u: F.col(src).cast("long") for u, src in mapping.items()}).drop(
        *[src for u, src in mapping.items() if src != u])
