"""Child tables and constraint checks, computed directly from a folder of typed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creelhouse.ods import flatten
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import CAMPAIGNS, CAPTURES, CARDS, DATASETS, VESSELS
from creelhouse.storage.versions import VersionedFolder


def ods_vessel_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per vessel and engine id, keeping the first array element for each."""
    engines = flatten.ENGINES.rows(SourceCatalog(spark, folder)[VESSELS])
    return engines.once("navire_id", "moteur_id", "usage", "marque", "carburant")


def ods_card_fisheries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per card and special fishery, keeping the first array element for each."""
    return flatten.FISHERIES.rows(SourceCatalog(spark, folder)[CARDS]).once()


def ods_capture_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per capture and fishing zone, keeping the maximum label for each."""
    return flatten.ZONES.rows(SourceCatalog(spark, folder)[CAPTURES]).once()


def ods_campaign_fees(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return one row per campaign and fee type, quarantining arrays with multiple fee objects."""
    campaigns = SourceCatalog(spark, folder)[CAMPAIGNS]
    with VersionedFolder(
        spark, root or new_work_path(spark, "fee-quarantine")
    ).publish() as draft:
        draft.write("quarantine", flatten.find_ambiguous_fee_lists(campaigns))
    return flatten.fee_lines(campaigns)
