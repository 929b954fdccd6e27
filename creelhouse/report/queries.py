"""Queries that compute individual indicators directly from a register folder's typed tables.

They run the same code as the published report, which reads the stored warehouse and marts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from creelhouse.model.source import SourceModel
from creelhouse.report import activity, catch, economy, fingerprint, fishers
from creelhouse.report.indicators import AS_OF, TABLES
from creelhouse.report.key_figures import key_figures
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import DATASETS
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import VersionedFolder


def kpi_fishers(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return active fisher KPIs: count, yearly change, age, sex, experience and new entrants."""
    return fishers.key_figures(SourceModel(spark, folder), as_of)


def fisher_yearly_evolution(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the count and mean age of active fishers by year."""
    return fishers.yearly_evolution(SourceModel(spark, folder), as_of)


def fisher_age_bands(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active fishers by age band, including empty bands and unknown ages."""
    return fishers.age_bands(SourceModel(spark, folder), as_of)


def fisher_gender_split(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active fishers by recorded sex."""
    return fishers.gender_split(SourceModel(spark, folder), as_of)


def fishers_by_commune(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank communes by active fisher count."""
    return fishers.by_commune(SourceModel(spark, folder), as_of)


def fisher_experience_bands(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active fishers by number of licensed years."""
    return fishers.experience_bands(SourceModel(spark, folder), as_of)


def captain_patron_split(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active captains who are their own patron, work for another, or have none recorded."""
    return fishers.captain_patron_split(SourceModel(spark, folder), as_of)


def kpi_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return catch totals, mean price, top species and zone, and share of captures with a zone."""
    return catch.key_figures(SourceModel(spark, folder))


def captures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return capture count, weight and quantity by month, including undated captures."""
    return catch.by_month(SourceModel(spark, folder))


def captures_by_species(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate captures by species name, with each species' share of the total weight."""
    return catch.by_species(SourceModel(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by catch weight."""
    return catch.top_products(SourceModel(spark, folder))


def top_campaign_species(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten species by weight among captures linked to a campaign."""
    return catch.top_campaign_species(SourceModel(spark, folder))


def weight_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return catch weight by zone label, allocating each capture across its zones."""
    return catch.by_zone(SourceModel(spark, folder))


def kpi_activity(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return mean and median duration, date anomalies, and active or open-ended campaign counts."""
    return activity.key_figures(SourceModel(spark, folder), as_of)


def campaigns_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns by month of departure."""
    return activity.by_month(SourceModel(spark, folder))


def campaign_duration_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns by duration band, including empty bands."""
    return activity.duration_bands(SourceModel(spark, folder))


def captures_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean capture count and weight per campaign, by year."""
    return activity.captures_per_campaign(SourceModel(spark, folder))


def year_to_date_comparison(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare year-to-date activity and finances with the same period of the previous year."""
    return economy.year_to_date(SourceModel(spark, folder), as_of)


def finance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, expense and profit by year of departure."""
    return economy.finance_by_year(SourceModel(spark, folder))


def profit_by_fisher_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, expense and profit by captain and year. Excluded from the report."""
    return economy.profit_by_fisher_year(SourceModel(spark, folder))


def fisher_profit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise profit per fisher by year, with exact quartiles and the loss-making share."""
    return economy.fisher_profit_summary(SourceModel(spark, folder))


def campaign_profit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean campaign amounts, median profit, loss-making share and profit mismatch count."""
    return economy.campaign_profit_summary(SourceModel(spark, folder))


def campaign_profit_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns by profit or loss band, including empty bands."""
    return economy.campaign_profit_bands(SourceModel(spark, folder))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return a hash of the report's input row counts. A change means a refresh is needed."""
    return fingerprint.expected_fingerprint(SourceModel(spark, folder))


def report_kpi_band(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the KPIs of all five themes, with prior-year value and change where applicable."""
    model = SourceModel(spark, folder)
    model.settle(ScratchSpace(spark, "key-figures"))
    return key_figures(lambda table_name: TABLES[table_name](model, as_of), as_of.year)


def active_campaigns_export(
    spark: SparkSession, folder: str, as_of: date = AS_OF, *, root: str | None = None
) -> DataFrame:
    """Return the campaigns at sea and export them as a CSV file for spreadsheets."""
    campaigns = activity.active_campaigns(SourceModel(spark, folder), as_of)
    with VersionedFolder(
        spark, root or new_work_path(spark, "active-campaigns")
    ).publish() as draft:
        draft.write("active_campaigns", campaigns)
        activity.export_active_campaigns(draft, draft["active_campaigns"])
    return draft["active_campaigns"]
