"""Data quality checks and jobs on the page log of a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creelhouse.ingest import pages, records
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import CAMPAIGNS
from creelhouse.storage.versions import VersionedFolder

CORE_CAMPAIGN_COLUMNS = (
    "campagne_id",
    "campagne_carte_id",
    "campagne_date_debut",
    "campagne_date_fin",
    "campagne_jours_mer",
    "campagne_recette",
    "campagne_depense",
    "campagne_benefice",
)


def page_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every downloaded page to show where and why downloads failed."""
    return pages.classify_pages(SourceCatalog(spark, folder).pages())


def download_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise page and record counts, timing and completeness per download and dataset."""
    return pages.summarise_page_chains(SourceCatalog(spark, folder).pages())


def record_shape_check(
    spark: SparkSession, folder: str, *, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Quarantine and return the raw records that flattening would silently turn into nulls."""
    target = VersionedFolder(spark, root or new_work_path(spark, "quarantine"))
    stored = records.quarantine_records(
        SourceCatalog(spark, folder).pages(), target, strict=strict
    )
    return stored["quarantine"].drop("content")


def campaign_records_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the core fields of raw campaigns and count the values that failed to cast."""
    return records.parse_typed_records(
        SourceCatalog(spark, folder).pages(), CAMPAIGNS, CORE_CAMPAIGN_COLUMNS
    )


def source_property_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: properties that would be dropped, and nested JSON in flat columns."""
    return records.audit_properties(SourceCatalog(spark, folder).pages())
