"""Whole-text access, words and hashes shared by the corpus operators.

Words are runs of bytes other than ASCII white space, which is exactly what ``bytes.split()``
gives. Hashes are 64-bit and the same on every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from unifeed.session import new_work_dir, table_path

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SPACE = b" \t\n\r\x0b\x0c"


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, never a recomputation. The files stay
    until the shared folder is pruned, because the returned frame reads them lazily.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


OWN = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that operators don't use held in one column, ``others``.

    Columns that an operator adds for itself then can't clash with them, whatever they are called.
    """
    rest = [docs[c] for c in docs.columns if c not in OWN]
    own = [docs[c] for c in docs.columns if c in OWN]
    return docs.select(*own, F.struct(*rest).alias("others")) if rest else docs


def unpacked(rows: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The named columns of a :func:`packed` frame in their old places, then those in ``more``."""
    return rows.select(*[F.col(c) if c in OWN else F.col("others")[c].alias(c) for c in columns], *more)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's whole texts in UTF-8; null reads as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_rows(df: DataFrame, make: Callable[[dict[str, list]], Iterator[tuple]], schema: str,
             texts: str = "text", step: int = 512) -> DataFrame:
    """Apply ``make`` to column lists of at most ``step`` rows at a time and yield its rows.

    ``make`` gets {column: values} with ``texts`` as bytes. Small slices bound the memory a
    task needs by its longest texts, not by the size of an Arrow batch.
    """
    target = arrow_schema(df.sparkSession, schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                yield from made(make, batch.slice(start, step), texts, target)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, make: Callable[[dict[str, list]], Iterator[tuple]],
               schema: str, texts: str, rows: int) -> DataFrame:
    """Apply ``make`` to runs of whole groups, at least ``rows`` rows long where there are more.

    ``df`` must hold each group in one partition, sorted by ``key``.
    """
    target = arrow_schema(df.sparkSession, schema)

    def run(batches):
        held = pa.table({})
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held.num_rows else new
            if held.num_rows >= rows:
                keys = held.column(key).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield from made(make, held.slice(0, cut), texts, target)
                    held = held.slice(cut)
        if held.num_rows:
            yield from made(make, held, texts, target)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def made(make, part: pa.RecordBatch | pa.Table, texts: str, target: pa.Schema):
    """The rows that ``make`` gives for one part, as a record batch of the target schema."""
    columns = {n: text_bytes(c) if n == texts else c.to_pylist()
               for n, c in zip(part.schema.names, part.columns)}
    rows = list(make(columns))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, type=field.type) for field, values in zip(target, zip(*rows))],
            schema=target)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not words:
        return np.zeros(0, np.uint64)
    return hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per window of ``width`` consecutive words, in text order.

    Windows of 1, 2, 4, ... words are built from pairs of the size before; those that add up to
    ``width`` are joined.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    joined = lambda left, right: mixed(left[:len(right)] * _ODD + right)
    level, size, out, done = hashes, 1, None, 0
    while size <= width:
        if width & size:
            out = level if out is None else joined(out, level[done:])
            done += size
        level, size = joined(level, level[size:]), 2 * size
    return out[:len(hashes) - width + 1]


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)
