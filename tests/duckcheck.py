"""DuckDB over a data folder, and bag comparison of Spark results with SQL results."""

from __future__ import annotations

import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over a data folder, each table a view under its own name, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def bag_difference(con: duckdb.DuckDBPyConnection, got, expected_sql: str, digits: int = 6,
                   significant: int | None = None):
    """(rows only in ``got``, rows only in the SQL result), as bags, compared in DuckDB.

    ``got`` is a Spark DataFrame; it moves through Arrow so types survive exactly. Doubles are
    compared after rounding to ``digits`` decimals, since summation order may differ.
    """
    import pyarrow as pa
    table = got.toArrow()
    con.register("got_rows", table)
    con.execute(f"CREATE OR REPLACE TEMP VIEW expected_rows AS {expected_sql}")
    exprs = []
    for field in table.schema:
        name = f'"{field.name}"'
        if pa.types.is_floating(field.type) and significant:
            exp = f"floor(log10(abs({name}::DOUBLE)))"
            zero = f"({name} IS NULL OR {name} = 0)"
            exprs.append(f"CASE WHEN {zero} THEN {name}::DOUBLE "
                         f"ELSE round({name}::DOUBLE / pow(10, {exp}), {significant - 1}) END")
            exprs.append(f"CASE WHEN {zero} THEN 0 ELSE {exp} END")
        elif pa.types.is_floating(field.type):
            exprs.append(f"round({name}::DOUBLE, {digits}) AS {name}")
        else:
            exprs.append(name)
    sel = ", ".join(exprs)
    only_got = con.sql(f"SELECT {sel} FROM got_rows EXCEPT ALL SELECT {sel} FROM expected_rows").fetchall()
    only_exp = con.sql(f"SELECT {sel} FROM expected_rows EXCEPT ALL SELECT {sel} FROM got_rows").fetchall()
    return only_got, only_exp
