"""The listings lake: one day-partitioned Parquet table per layer.

Each layer table lives under ``{root}/{layer}/listings`` and is registered as
``{namespace}.listings`` in the session catalog, which also records its
partitions.  The catalog's partition list is the lake's progress record: a day
listed there is finished and is never rewritten by the incremental jobs.

Writes go by path with dynamic partition overwrite, so only the days present
in the written data are replaced; the catalog then gains exactly those days.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homelake.functions.dates import partition_date
from homelake.schemas import LAYER_SCHEMAS, LAYERS, PARTITION_COLUMN, TABLE_NAME

_ADD_PARTITION_BATCH = 500
OPEN_DAYS = 32
COMMIT_SCHEMA = "run string, as_of_date date"


class SchemaChangeError(ValueError):
    """A write would change the type of a column the table already has."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rebalance_by_day(df: DataFrame, n_days: int | None = None) -> DataFrame:
    """Distribute rows by day before a partitioned write.

    Without it every task writes a file into every day it touches (tasks x
    days small files).  The rebalance sends each day to one task, and adaptive
    execution splits a day larger than the advisory partition size over
    several tasks, so a heavy day is not written by one task alone.
    """
    if n_days:
        parallel = df.sparkSession.sparkContext.defaultParallelism
        return df.hint("rebalance", max(1, min(n_days, 8 * parallel)), PARTITION_COLUMN)
    return df.hint("rebalance", PARTITION_COLUMN)


def overwrite_partitions(
    df: DataFrame, path: str, n_days: int | None = None, whole_table: bool = False, dealt: bool = False
) -> None:
    """Write ``df`` as Snappy Parquet partitioned by ``as_of_date``, replacing
    only the day partitions present in ``df`` and keeping all others.

    ``whole_table`` replaces the table's folder instead (a rebuild), which
    skips the per-partition staging and renames of a dynamic overwrite.
    ``dealt`` rows already have each day in few tasks and do not travel again.
    """
    rows = df if dealt else rebalance_by_day(df, n_days)
    with _open_days(df.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
            .option("compression", "snappy")
            .partitionBy(PARTITION_COLUMN)
            .parquet(path)
        )


@contextmanager
def _open_days(spark: SparkSession) -> Iterator[None]:
    """Lets a task write to several days at once, so that it need not sort (and
    spill) its rows by day unless it has more days than that."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_DAYS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def missing_days(df: DataFrame, existing_days: DataFrame) -> DataFrame:
    """Rows of ``df`` whose day is not in ``existing_days`` (one ``as_of_date``
    column)."""
    days = existing_days.select(F.col(PARTITION_COLUMN).cast("date").alias(PARTITION_COLUMN)).distinct()
    return df.join(days, PARTITION_COLUMN, "left_anti")


def _days_literal(days: Iterable[dt.date]) -> list[dt.date]:
    return sorted({d for d in days if d is not None})


class Lake:
    """The three layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespaces: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespaces = {layer: layer for layer in LAYERS}
        self.namespaces.update(namespaces or {})

    # -- names and paths -------------------------------------------------
    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}/{TABLE_NAME}"

    def table(self, layer: str) -> str:
        return f"{_quote(self.namespaces[layer])}.{_quote(TABLE_NAME)}"

    def exists(self, layer: str) -> bool:
        return self.spark.catalog.tableExists(f"{_quote(self.namespaces[layer])}.{_quote(TABLE_NAME)}")

    # -- reading -----------------------------------------------------------
    def read(self, layer: str) -> DataFrame:
        """The layer table by name, or an empty frame of its schema if it does
        not exist yet.  Reading by name lets the catalog prune partitions."""
        if not self.exists(layer):
            return self.spark.createDataFrame([], LAYER_SCHEMAS[layer]())
        df = self.spark.table(self.table(layer))
        # The catalog keeps the partition column last; restore the layer's
        # column order, with columns added later placed before the day.
        known = [f.name for f in LAYER_SCHEMAS[layer]().fields if f.name in df.columns]
        extras = [c for c in df.columns if c not in known]
        if known and known[-1] == PARTITION_COLUMN:
            order = known[:-1] + extras + [PARTITION_COLUMN]
        else:
            order = known + extras
        return df.select(*order)

    def partition_values(self, layer: str) -> list[str]:
        """Partition values the catalog lists for a layer (``[]`` if missing)."""
        if not self.exists(layer):
            return []
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table(layer)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def days(self, layer: str) -> list[dt.date]:
        return _days_literal(dt.date.fromisoformat(v[:10]) for v in self.partition_values(layer))

    def partition_listing(self) -> DataFrame:
        """``(layer, table_name, partition_value)`` for every registered day of
        every layer: the same shape as an exported catalog listing."""
        rows = [
            (layer, TABLE_NAME, value)
            for layer in LAYERS
            for value in self.partition_values(layer)
        ]
        schema = "layer string, table_name string, partition_value string"
        return self.spark.createDataFrame(rows, schema)

    # -- registration ------------------------------------------------------
    def _ensure_table(self, layer: str, schema: T.StructType) -> None:
        ns = self.namespaces[layer]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(ns)} LOCATION '{self.root}/_namespaces/{ns}'"
        )
        if self.exists(layer):
            location = self._location(layer)
            if location is not None and self._qualified(location) != self._qualified(self.path(layer)):
                raise ValueError(
                    f"{ns}.{TABLE_NAME} is registered at {location}, not {self.path(layer)}"
                )
            self._evolve(layer, schema)
            return
        data_cols = [f for f in schema.fields if f.name != PARTITION_COLUMN]
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data_cols)
        self.spark.sql(
            f"CREATE TABLE {self.table(layer)} ({cols}, {PARTITION_COLUMN} date) "
            f"USING parquet OPTIONS (compression 'snappy') "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{self.path(layer)}'"
        )

    def _location(self, layer: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def _qualified(self, path: str) -> str:
        """``path`` in full, as its file system spells it."""
        files, full = self._files(path)
        return files.makeQualified(full).toString()

    def _has(self, path: str) -> bool:
        files, full = self._files(path)
        return files.exists(full)

    def _files(self, path: str) -> tuple:
        """The file system that holds ``path``, and the path as it takes it."""
        full = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return full.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), full

    def check_schema(self, layer: str, schema: T.StructType) -> list[T.StructField]:
        """New columns ``schema`` would add to the stored table.

        Raises :class:`SchemaChangeError` when a column already stored would
        change type; nothing is written in that case.
        """
        if not self.exists(layer):
            return []
        stored = {f.name.lower(): f for f in self.spark.table(self.table(layer)).schema.fields}
        added = []
        for f in schema.fields:
            old = stored.get(f.name.lower())
            if old is None:
                added.append(f)
            elif old.dataType != f.dataType:
                raise SchemaChangeError(
                    f"column {f.name} is {old.dataType.simpleString()} in "
                    f"{self.namespaces[layer]}.{TABLE_NAME}, not {f.dataType.simpleString()}"
                )
        return added

    def _evolve(self, layer: str, schema: T.StructType) -> None:
        added = self.check_schema(layer, schema)
        if added:
            cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.table(layer)} ADD COLUMNS ({cols})")

    def register(self, layer: str, schema: T.StructType, days: Iterable[dt.date]) -> None:
        """Create the namespace and table if missing, add new columns, and add
        the given day partitions to the catalog."""
        self._ensure_table(layer, schema)
        days = _days_literal(days)
        for i in range(0, len(days), _ADD_PARTITION_BATCH):
            specs = " ".join(
                f"PARTITION ({PARTITION_COLUMN}='{d.isoformat()}')"
                for d in days[i : i + _ADD_PARTITION_BATCH]
            )
            self.spark.sql(f"ALTER TABLE {self.table(layer)} ADD IF NOT EXISTS {specs}")
        if days:
            self.spark.catalog.refreshTable(self.table(layer))

    # -- writing -------------------------------------------------------------
    def overwrite(
        self, layer: str, df: DataFrame, days: Iterable[dt.date] | None = None, dealt: bool = False
    ) -> list[dt.date]:
        """Replace day partitions by the rows of ``df`` and register them.

        ``days`` are the days to replace; a stored one for which ``df`` has no
        rows is empty afterwards.  Without ``days`` those present in ``df`` are
        replaced.  A changed column type fails before anything is written.
        """
        self.check_schema(layer, df.schema)
        wanted = None if days is None else _days_literal(days)
        stored = set(self.days(layer))
        # The write itself tells which days it had; the calendar bounds them.
        seen = Observation()
        rows = df.observe(seen, F.collect_set(PARTITION_COLUMN).alias("days"))
        overwrite_partitions(rows, self.path(layer), None if wanted is None else len(wanted), dealt=dealt)
        # Nothing is observed in a plan that Spark found to be empty.
        written = _days_literal(seen.get["days"] if seen._jo.getRow().length() else [])
        run = self._commit(layer, written)
        days = written if wanted is None else wanted
        self.register(layer, df.schema, days)
        self._log(layer, [(run, None)])
        emptied = sorted((set(days) & stored) - set(written))
        for day in emptied:
            empty = self.spark.createDataFrame([], df.drop(PARTITION_COLUMN).schema)
            empty.write.mode("overwrite").parquet(f"{self.path(layer)}/{PARTITION_COLUMN}={day.isoformat()}")
        if emptied:
            self.spark.catalog.refreshTable(self.table(layer))
        return days

    # -- commit records ------------------------------------------------------
    #
    # A write publishes its days' files, then records the days, then registers
    # them.  A row with a day says that its files are whole; a row without one
    # says that the run's days are all registered.

    def _log(self, layer: str, rows: list[tuple[str, dt.date | None]]) -> None:
        log = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        log.write.mode("append").parquet(f"{self.root}/_commits/{layer}")

    def _commit(self, layer: str, days: list[dt.date]) -> str:
        run = uuid.uuid4().hex
        self._log(layer, [(run, day) for day in days])
        return run

    def adopt_written_days(self, layer: str) -> list[dt.date]:
        """Register the days that a run wrote and recorded but, having stopped,
        did not register.  Returns them; they need not be computed again."""
        path = f"{self.root}/_commits/{layer}"
        if not self._has(path):
            return []
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        ended = log.filter("as_of_date IS NULL").select("run")
        open_days = log.filter("as_of_date IS NOT NULL").join(ended, "run", "left_anti").collect()
        missing = set(_days_literal(r[PARTITION_COLUMN] for r in open_days)) - set(self.days(layer))
        if missing:
            files = self.spark.read.option("basePath", self.path(layer)).parquet(
                *[f"{self.path(layer)}/{PARTITION_COLUMN}={day.isoformat()}" for day in sorted(missing)]
            )
            self.register(layer, files.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date")).schema, missing)
        if open_days:
            self._log(layer, [(run, None) for run in sorted({r.run for r in open_days})])
        return sorted(missing)

    def replace(self, layer: str, df: DataFrame, days: Iterable[dt.date], dealt: bool = False) -> list[dt.date]:
        """Rebuild a layer: its folder holds exactly ``df`` afterwards and the
        catalog lists exactly ``days`` (the days ``df`` holds)."""
        self.check_schema(layer, df.schema)
        days = _days_literal(days)
        self.adopt_written_days(layer)  # so that none of them comes up later, when its files are gone
        old = set(self.days(layer))
        overwrite_partitions(df, self.path(layer), len(days), whole_table=True, dealt=dealt)
        gone = sorted(old - set(days))
        for i in range(0, len(gone), _ADD_PARTITION_BATCH):
            specs = ", ".join(
                f"PARTITION ({PARTITION_COLUMN}='{d.isoformat()}')"
                for d in gone[i : i + _ADD_PARTITION_BATCH]
            )
            self.spark.sql(f"ALTER TABLE {self.table(layer)} DROP IF EXISTS {specs}")
        self.register(layer, df.schema, days)
        return days

    def write_new_days(
        self, layer: str, df: DataFrame, days: Iterable[dt.date] | None = None, dealt: bool = False
    ) -> list[dt.date]:
        """Write only the days the table lacks; existing days stay untouched
        even when ``df`` offers newer rows for them.  Returns the days written."""
        existing = self.days(layer)
        if days is not None:
            days = [d for d in _days_literal(days) if d not in set(existing)]
            if not days:
                return []
        if existing:
            existing_df = self.spark.createDataFrame(
                [(d,) for d in existing], f"{PARTITION_COLUMN} date"
            )
            df = missing_days(df, existing_df)
        return self.overwrite(layer, df, days, dealt)

    def read_days(self, layer: str, days: Iterable[dt.date]) -> DataFrame:
        """Rows of the given days; the literal day list prunes partitions."""
        days = _days_literal(days)
        return self.read(layer).where(F.col(PARTITION_COLUMN).isin(days))


def list_partitions(listing: DataFrame, layer: str, table_name: str = TABLE_NAME) -> DataFrame:
    """Rows of a partition listing for one layer table, values as stored.
    An unknown layer or table simply has no rows."""
    return listing.where(
        (F.col("layer") == F.lit(layer)) & (F.col("table_name") == F.lit(table_name))
    ).select("layer", "table_name", "partition_value")


def listing_days(listing: DataFrame, layer: str, table_name: str = TABLE_NAME) -> DataFrame:
    """Distinct days (``as_of_date``) a partition listing holds for one layer."""
    return (
        list_partitions(listing, layer, table_name)
        .select(partition_date("partition_value").alias(PARTITION_COLUMN))
        .where(F.col(PARTITION_COLUMN).isNotNull())
        .distinct()
    )


def sql_scan(spark: SparkSession, sql: str, namespace: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with ``namespace`` as the current database, so unqualified
    table names resolve to that layer's tables.  The statement is analysed
    before the previous current database is restored."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        df = spark.sql(sql, args=args)
        df.schema  # force analysis while the namespace is current
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return df
