"""Helpers for building small test tables from tuples. Naive timestamps are treated as UTC."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlens.sources.tables import TABLE_SCHEMAS, table_path
from tests.support.compare import collect_rows


def create_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(data_dir: Path | str, name: str, rows: Sequence[tuple]) -> str:
    path = table_path(str(data_dir), name)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[name]), path)
    return path


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(table_path(data_dir, name)))
