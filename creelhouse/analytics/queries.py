"""Analytics queries that read directly from the typed tables in a register folder.

The underlying functions accept any model, so they also run on a published site.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creelhouse.analytics import (
    breakdowns,
    daily,
    estimates,
    expense_model,
    groups,
    profiles,
)
from creelhouse.functions.dates import Period
from creelhouse.model.source import SourceModel
from creelhouse.report.indicators import AS_OF
from creelhouse.session import new_work_path
from creelhouse.storage.versions import VersionedFolder


def daily_catch_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, rolling 30-day and year-to-date catch weight, including days with no catch."""
    return daily.compute_catch_running_totals(SourceModel(spark, folder))


def campaigns_at_sea_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns and captains at sea on each calendar day, and campaigns with no end date."""
    return daily.count_campaigns_at_sea(SourceModel(spark, folder))


def activity_by_season_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate departures and catch by the calendar dimension's season and weekday."""
    return daily.compute_weekday_activity(SourceModel(spark, folder))


def catch_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the catch by year, season, species and gear for dashboard drill-downs."""
    return breakdowns.catch_subtotals(SourceModel(spark, folder))


def zone_catch_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return catch weight per square kilometre and distinct captains by zone and year."""
    return breakdowns.compute_zone_catch_density(SourceModel(spark, folder))


def fishery_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly campaigns, revenue and catch of the cards licensed for each special fishery."""
    return breakdowns.compute_fishery_activity(SourceModel(spark, folder))


def campaign_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each campaign's declared revenue and expense with its line items."""
    return breakdowns.reconcile_campaign_accounts(SourceModel(spark, folder))


def approx_distinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct campaigns and captains per species, by year and across all years."""
    return estimates.estimate_distinct_activity(SourceModel(spark, folder))


def approx_profit_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate campaign profit quartiles, by year and across all years."""
    return estimates.estimate_profit_quartiles(SourceModel(spark, folder))


def captain_patron_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's business group, following shared cards transitively."""
    return groups.find_business_groups(SourceModel(spark, folder))


def campaign_expense_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF, *, root: str | None = None
) -> DataFrame:
    """Train on prior years' expenses and score the ``as_of`` year to detect anomalies."""
    columns = ("campagne_id", *expense_model.FEATURES, expense_model.TARGET)
    read_campaigns = partial(SourceModel(spark, folder).campaigns, *columns)
    training_period = Period(last=date(as_of.year - 1, 12, 31))
    scoring_period = Period(date(as_of.year, 1, 1), date(as_of.year, 12, 31))
    target = VersionedFolder(spark, root or new_work_path(spark, "expense-model"))
    model = expense_model.train(read_campaigns(date_debut=training_period), target)
    return expense_model.score(read_campaigns(date_debut=scoring_period), model)


def fisher_catch_profiles(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Cluster captains into six profiles by species mix, with their distance to the centroid."""
    target = VersionedFolder(spark, root or new_work_path(spark, "catch-profiles"))
    return profiles.publish_profiles(SourceModel(spark, folder), target)["members"]
