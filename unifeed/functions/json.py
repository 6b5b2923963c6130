"""JSON text cells, read with Spark's variant type.

A cell is parsed once with ``try_parse_json``: text that is not valid JSON gives NULL, which
lets callers tell unparseable cells (text present, parse NULL) from valid ones. The elements of
a cell are its array items, or the values of its keys when it holds an object; JSON null,
scalars and empty arrays have none. Field reads are case-sensitive, a missing field is NULL and
quoted numbers are read as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(c) -> Column:
    """Parsed variant of a JSON text cell; NULL for SQL NULL and for unparseable text."""
    return F.try_parse_json(_col(c))


def is_unparseable(c) -> Column:
    """True when a cell holds text that is not valid JSON."""
    c = _col(c)
    return c.isNotNull() & F.try_parse_json(c).isNull()


def elements(variant) -> Column:
    """Array of variant elements: array items, or object values; NULL when there are none."""
    v = _col(variant)
    as_array = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.map_values(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(as_array, as_object)


def element_count(variant) -> Column:
    """Number of elements of a parsed cell; 0 for NULL, JSON null, scalars and ``[]``."""
    return F.coalesce(F.size(elements(variant)), F.lit(0))


def field(element, path: str, type_: str) -> Column:
    """A case-sensitive field of an element cast to ``type_``; NULL when missing or not castable.

    Whole numbers may be written with decimals, quoted or not (``"12.0"``); halves round up.
    """
    if type_ == "bigint":
        number = F.try_variant_get(_col(element), f"$.{path}", "decimal(38,9)")
        return F.round(number).try_cast("bigint")
    return F.try_variant_get(_col(element), f"$.{path}", type_)
