"""Turning decoded listing objects into flat raw-layer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelake.schemas import PARTITION_COLUMN, RAW_COLUMNS


class NameCollisionError(ValueError):
    """Two column names map to the same sanitised name."""


def _quoted(path: list[str]) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in path)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Turn nested objects into top-level columns named ``parent.child``.

    Arrays (including arrays of objects) stay as they are.  This is a single
    ``select`` of the leaf fields, so it costs nothing beyond the projection.
    """

    def leaves(dtype: T.StructType, path: list[str]):
        for field in dtype.fields:
            here = path + [field.name]
            if isinstance(field.dataType, T.StructType):
                yield from leaves(field.dataType, here)
            else:
                yield here

    cols = [F.col(_quoted(p)).alias(separator.join(p)) for p in leaves(df.schema, [])]
    return df.select(*cols)


def sanitize_name(name: str) -> str:
    """Lower-case without splitting camel case; ``.`` becomes ``_``."""
    return name.lower().replace(".", "_")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name`.

    Raises :class:`NameCollisionError` when two input names map to one output
    name, rather than silently keeping one of them.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        new = sanitize_name(name)
        if new in seen:
            raise NameCollisionError(f"columns {seen[new]!r} and {name!r} both become {new!r}")
        seen[new] = name
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def stamp_snapshot(df: DataFrame, snapshot_col: str = "snapshot_date") -> DataFrame:
    """Add ``as_of_date``: the day the page was fetched (not the run day)."""
    return df.withColumn(PARTITION_COLUMN, F.col(snapshot_col).cast("date"))


def to_raw_layout(df: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Select the raw columns in stored order, with their stored types.

    A known column the input lacks becomes a typed NULL; with
    ``keep_unknown`` columns outside the known layout are kept (before
    ``as_of_date``) so the raw table can grow new columns.
    """
    present = set(df.columns)
    cols = []
    for name, typ in RAW_COLUMNS:
        if name == PARTITION_COLUMN:
            continue
        cols.append(
            F.col(name).cast(typ).alias(name) if name in present else F.lit(None).cast(typ).alias(name)
        )
    if keep_unknown:
        known = {n for n, _ in RAW_COLUMNS}
        cols += [F.col(c) for c in df.columns if c not in known]
    cols.append(F.col(PARTITION_COLUMN).cast("date"))
    return df.select(*cols)


def union_pages(*batches: DataFrame) -> DataFrame:
    """Union batches of flattened rows by column name; a column missing from a
    batch is NULL in its rows.  Repeated rows are all kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
