"""Target table schemas from the catalog table.

The catalog holds one row per column: database, table, name, Spark SQL type, ordinal and
whether it is a partition column. Only the schema is read; it is a handful of rows per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CatalogColumn:
    name: str
    data_type: str
    is_partition: bool


@dataclass(frozen=True)
class TableSchema:
    database: str
    table: str
    columns: tuple[CatalogColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def partition_names(self) -> list[str]:
        return [c.name for c in self.columns if c.is_partition]

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.data_type)) for c in self.columns]
        )


def table_schema(catalog: DataFrame, database: str, table: str) -> TableSchema:
    """The ordered columns of ``database.table``; raises when the catalog has none."""
    rows = (
        catalog.where((F.col("database_name") == database) & (F.col("table_name") == table))
        .select("column_name", "data_type", "ordinal", "is_partition")
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"catalog has no columns for {database}.{table}")
    cols = tuple(CatalogColumn(r.column_name, r.data_type, bool(r.is_partition)) for r in rows)
    return TableSchema(database, table, cols)
