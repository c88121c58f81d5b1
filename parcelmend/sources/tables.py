"""Read the register and the address-service snapshot with their declared schemas.

Tables are parquet datasets named `<folder>/<table>.parquet`. Reading checks the file's column
names and types against the declared schema first, so a changed upstream export fails loudly
instead of reading nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmend import schemas
from parcelmend.session import ensure_utc


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(table: str, found: StructType, declared: StructType) -> None:
    if _describe(found) != _describe(declared):
        raise SchemaMismatch(
            f"{table}: stored columns {_describe(found)} differ from declared {_describe(declared)}"
        )


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema; fail if the stored schema differs."""
    declared = schemas.TABLES[table]
    path = table_path(folder, table)
    if verify:  # the columns of all files together, so that one differing file shows
        check_schema(table, spark.read.option("mergeSchema", True).parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """Lazily loaded tables of one folder; each table is read at most once per instance."""

    spark: SparkSession
    folder: str
    verify: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        # Timestamps are compared and rendered in UTC throughout.
        ensure_utc(self.spark)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.folder, table, self.verify)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in schemas.TABLES:
            raise AttributeError(table)
        return self[table]


Source = str | Mapping[str, DataFrame]


def tables_of(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """The tables of a folder, or given ones after a check of their columns."""
    if isinstance(source, str):
        return Tables(spark, source)
    ensure_utc(spark)
    for table, df in source.items():
        if table in schemas.TABLES:
            check_schema(table, df.schema, schemas.TABLES[table])
    return source


def check_files(spark: SparkSession, folder: str, table: str) -> None:
    """Fail if any single file of a table lacks a column, or has another or another type.

    The columns of all files together don't show that one file lacks some. Each file's footer is
    read by itself, several at a time.
    """
    files = read_table(spark, folder, table).inputFiles()
    with ThreadPool(16) as readers:
        for found in readers.imap(lambda file: spark.read.parquet(file).schema, files if len(files) > 1 else []):
            check_schema(table, found, schemas.TABLES[table])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              rows_per_read: int = 1_000_000) -> DataFrame:
    """A live register table over JDBC, with its declared columns.

    If its first column is a number, reads are split into ranges of it, found in the table itself:
    as many between its lowest and highest value as `rows_per_read` needs.
    """
    declared = schemas.TABLES[table]
    columns = ", ".join(f.name for f in declared.fields)
    query, key = f"(SELECT {columns} FROM {table}) t", declared.fields[0]
    ranges = {}
    if key.dataType.typeName() in ("long", "integer"):
        found = spark.read.jdbc(
            url, f"(SELECT MIN({key.name}) AS low, MAX({key.name}) AS high, COUNT(*) AS n FROM {table}) r",
            properties=properties).first()
        if found[2] > rows_per_read:
            ranges = {"column": key.name, "lowerBound": int(found[0]), "upperBound": int(found[1]) + 1,
                      "numPartitions": -(-int(found[2]) // rows_per_read)}
    df = spark.read.jdbc(url, query, properties=properties, **ranges)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def jdbc_tables(spark: SparkSession, url: str, properties: dict, names=schemas.REGISTER_TABLES) -> dict[str, DataFrame]:
    """The register's tables over JDBC, for jobs to run on."""
    return {name: read_jdbc(spark, url, name, properties) for name in names}
