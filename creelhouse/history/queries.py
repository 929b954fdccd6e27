"""Incremental and historical jobs on a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creelhouse.functions.numbers import sum_across
from creelhouse.history import downloads, upsert
from creelhouse.marts.controls import AMOUNT_COLUMNS
from creelhouse.ods.flatten import ENGINES, fee_amount
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import CAMPAIGNS, FEE_TYPES, VESSELS
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import VersionedFolder


def campaign_upsert(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Upsert deliveries, after an initial load if needed; return campaigns with change status."""
    catalog = SourceCatalog(spark, folder)
    target = VersionedFolder(spark, root or new_work_path(spark, "campaigns"))
    if target.current() is None:
        upsert.store_campaigns(catalog[CAMPAIGNS], target)
    merged = upsert.merge_deliveries(catalog.deliveries(), target)
    return merged[CAMPAIGNS.name].selectExpr(
        CAMPAIGNS.id,
        "change_kind",
        "integrated_at",
        "campagne_carte_id",
        "campagne_date_debut",
        "campagne_date_fin",
        *AMOUNT_COLUMNS,
        f"{sum_across([fee_amount(fee_type) for fee_type in FEE_TYPES])} AS fees",
    )


def ods_incremental_load(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Apply new complete downloads to the operational tables and return the full journal."""
    catalog = SourceCatalog(spark, folder)
    target = VersionedFolder(spark, root or new_work_path(spark, "ods"))
    return downloads.apply_downloads(catalog.pages(), catalog.fee_types(), target)[
        "journal"
    ]
