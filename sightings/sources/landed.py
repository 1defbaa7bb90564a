"""Landed inputs and stored state of one warehouse folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightings import schemas
from sightings.sources.tables import read_table, stored_schema, table_exists


class Tables:
    """The tables of one folder: `<root>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A JSON object may repeat a key; as in most decoders, the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType, *, missing_ok: bool = False) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, missing_ok=missing_ok)

    def responses(self) -> DataFrame:
        return self.read("responses", schemas.RESPONSES)

    def deliveries(self) -> DataFrame:
        return self.read("deliveries", schemas.DELIVERIES)

    def captures(self) -> DataFrame:
        return self.read("captures", schemas.CAPTURES)

    def subdivision(self) -> DataFrame:
        return self.read("subdivision", schemas.SUBDIVISION, missing_ok=True)

    def address(self) -> DataFrame:
        return self.read("address", schemas.ADDRESS, missing_ok=True)

    def parcel(self) -> DataFrame:
        return self.read("parcel", schemas.PARCEL)

    def sites(self) -> DataFrame:
        return self.read("sites", schemas.SITES)

    def subdivisions_stored(self) -> DataFrame:
        """The page-path group table as stored: naive times if an older version wrote it."""
        return self._page_table("subdivisions", schemas.SUBDIVISIONS)

    def addresses_stored(self) -> DataFrame:
        """The page-path member table as stored: naive times if an older version wrote it."""
        return self._page_table("addresses", schemas.ADDRESSES)

    def _page_table(self, name: str, zoned: T.StructType) -> DataFrame:
        """Declared schema, with each time column naive where the footer says it was stored naive."""
        path = self.path(name)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], zoned)
        footer = stored_schema(self.spark, path)
        naive = {f.name for f in footer.fields if isinstance(f.dataType, T.TimestampNTZType)}
        declared = T.StructType(
            [
                T.StructField(f.name, T.TimestampNTZType() if f.name in naive else f.dataType, f.nullable)
                for f in zoned.fields
            ]
        )
        return read_table(self.spark, path, declared)
