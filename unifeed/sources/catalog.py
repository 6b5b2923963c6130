"""Finding the raw tables of a report by name pattern.

The catalog is a table of (table_catalog, table_schema, table_name, table_type, ...) rows, one
per table or view of the warehouse. A report's family is every table of the raw namespace whose
lower-cased name matches the report's ``LIKE`` pattern (``_`` is one character, ``%`` any run),
views included, except the report's own output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.functions.columns import tag_columns
from unifeed.specs import JSON, NATIVE, ReportSpec

# Raw namespace (catalog, schema) searched for each encoding's feeds.
RAW_NAMESPACES = {
    NATIVE: ("adwarehouse", "raw_feeds"),
    JSON: ("adwarehouse_json", "raw_feeds"),
}


def named_for(spec: ReportSpec, table_name: str) -> Column:
    """Whether the table named in a column belongs to the report as soon as a catalog lists it."""
    lower = F.lower(F.col(table_name))
    return lower.like(spec.pattern) & (lower != spec.output_table.lower())


def family_tables(catalog: DataFrame, spec: ReportSpec, namespace: tuple[str, str]) -> DataFrame:
    """Catalog rows of the report's raw tables, with their lower-cased name and name tags."""
    table_catalog, table_schema = namespace
    return (
        catalog
        .where((F.col("table_catalog") == table_catalog)
               & (F.col("table_schema") == table_schema)
               & named_for(spec, "table_name"))
        .select("table_catalog", "table_schema", "table_name")
        .dropDuplicates(["table_catalog", "table_schema", "table_name"])
        .withColumn("table_name_lower", F.lower("table_name"))
        .withColumns(tag_columns("table_name"))
    )


def family_names(catalog: DataFrame, spec: ReportSpec, namespace: tuple[str, str]) -> list[str]:
    """Names of all the family's tables.

    The list is catalog metadata (one entry per table), not feed data. Raises when no table
    matches, naming the pattern and namespace.
    """
    rows = family_tables(catalog, spec, namespace).select("table_name").collect()
    if not rows:
        raise LookupError(
            f"no table in {'.'.join(namespace)} matches {spec.pattern!r} for report {spec.name}")
    return sorted(r["table_name"] for r in rows)


def restrict_to_family(feed: DataFrame, catalog: DataFrame, spec: ReportSpec,
                       namespace: tuple[str, str], source: str = "source_table") -> DataFrame:
    """Feed rows whose source table belongs to the report's family.

    The family becomes an ``IN`` filter that reaches the Parquet scan.
    """
    return feed.where(F.col(source).isin(family_names(catalog, spec, namespace)))


def consolidate(tables: dict[str, DataFrame], source: str = "source_table") -> DataFrame:
    """One feed from separately stored raw tables: each tagged with its own name, then unioned.

    Tables of one family share a layout; columns are matched by name, and a column missing
    from one table is NULL in its rows. Rows keep their bag semantics (no de-duplication).
    """
    if not tables:
        raise ValueError("no tables to consolidate")
    frames = [df.withColumn(source, F.lit(name)) for name, df in tables.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def session_catalog(spark, database: str, table_catalog: str = "spark_catalog") -> DataFrame:
    """Tables and views of a Spark catalog database, shaped like a feed catalog table.

    The session catalog lower-cases table names, so brand and store tags taken from them lose
    their case; name folders or pass a catalog table when the case matters.
    """
    rows = [(table_catalog, database, t.name, "VIEW" if t.tableType == "VIEW" else "BASE TABLE")
            for t in spark.catalog.listTables(database)]
    return spark.createDataFrame(
        rows, "table_catalog string, table_schema string, table_name string, table_type string")
