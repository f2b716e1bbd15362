"""Externally managed tables, accessed through a Spark format or connector."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.operators.columns import conform_to_schema


@dataclass(frozen=True)
class ExternalTable:
    """An existing table, identified by a data source ``format`` and its ``options``."""

    spark: SparkSession
    format: str
    options: Mapping[str, str]

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Duplicate key handling depends on the format."""
        conformed_df = conform_to_schema(df, self.read().schema)
        conformed_df.write.format(self.format).options(**self.options).mode(
            "append"
        ).save()
