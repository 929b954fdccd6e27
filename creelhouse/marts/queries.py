"""Individual marts and quality checks, computed directly from a folder of typed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creelhouse.marts import controls, tables
from creelhouse.model.source import SourceModel


def mart_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaigns with calendar dates, captain details, catch totals and declared amounts."""
    return tables.build_campaign_performance(SourceModel(spark, folder))


def mart_campaign_species(spark: SparkSession, folder: str) -> DataFrame:
    """Return catch totals per campaign and species."""
    return tables.build_campaign_species(SourceModel(spark, folder))


def mart_campaign_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return fee lines with date, captain, days at sea, licensed vessel and main engine."""
    return tables.build_campaign_fees(SourceModel(spark, folder))


def vessel_main_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's main engine, whose brand and fuel appear in the fee mart."""
    return SourceModel(spark, folder).main_engines()


def campaign_profit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaigns whose declared profit differs from revenue minus expense by over a franc."""
    campaigns = SourceModel(spark, folder).campaigns(
        "campagne_id", *controls.AMOUNT_COLUMNS
    )
    return controls.profit_gaps(campaigns)


def campaign_flaws(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns that reach the marts with no captain, no start date or a profit discrepancy."""
    campaigns = SourceModel(spark, folder).captained_campaigns(
        "annee", *controls.AMOUNT_COLUMNS
    )
    return controls.campaign_flaws(campaigns)
