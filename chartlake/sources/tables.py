"""Readers for the warehouse's input tables, each with its declared schema.

A tables folder holds ``<name>.parquet`` per table. Reading with the declared schema
prunes columns the job does not use and ignores extra columns such as a stray index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of one input table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """The input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
