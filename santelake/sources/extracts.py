"""Reading the raw extracts with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from santelake.catalog import EXTRACT_SCHEMAS


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared types and column order.

    The schema is given, never inferred, so a filter or projection on the
    result is pushed into the Parquet scan.
    """
    schema = EXTRACT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(extract_path(root, name))


class Extracts(Mapping):
    """The twelve extracts under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in EXTRACT_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACT_SCHEMAS)

    def __len__(self) -> int:
        return len(EXTRACT_SCHEMAS)


def read_extracts(spark: SparkSession, root: str) -> Extracts:
    return Extracts(spark, root)
