"""Read the register from a folder of typed Parquet tables, each named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creelhouse.operators.records import Records
from creelhouse.sources import schemas
from creelhouse.sources.schemas import Dataset


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


class SourceCatalog:
    """Catalog of the source tables in a folder, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[Dataset, Records] = {}

    def __getitem__(self, dataset: Dataset) -> Records:
        """Return the current snapshot of one of the five source datasets."""
        if dataset in self._replaced:
            return self._replaced[dataset]
        return Records(self._table(dataset.name, dataset.columns), (dataset.id,))

    def replacing(self, overrides: Mapping[Dataset, Records]) -> SourceCatalog:
        """Return a new catalog for the same folder with the given datasets overridden."""
        catalog = SourceCatalog(self.spark, self.folder)
        catalog._replaced = {**self._replaced, **overrides}
        return catalog

    def fee_types(self) -> DataFrame:
        return self._table(schemas.FEE_TYPE_TABLE, schemas.FEE_TYPE_COLUMNS)

    def pages(self) -> DataFrame:
        """Return the log of downloaded pages. A page may appear more than once."""
        return self._table(schemas.PAGE_TABLE, schemas.PAGE_COLUMNS)

    def deliveries(self) -> DataFrame:
        """Return incremental campaign records delivered after the snapshot."""
        return self._table("campagne_maj", schemas.DELIVERY_COLUMNS)

    def vessel_archive(self) -> Records:
        """Return historical full snapshots of the fleet."""
        archive = self._table("navire_archive", schemas.VESSEL_ARCHIVE_COLUMNS)
        return Records(archive, ("snapshot_id", "navire_id"))

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _table(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.path(name), columns)
        return self._opened[name]
