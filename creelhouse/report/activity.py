"""Fishing trip indicators. Campaigns are assigned to a day, month and year by start date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from creelhouse.functions.bands import Bands
from creelhouse.functions.dates import CALENDAR, Period
from creelhouse.functions.numbers import total
from creelhouse.functions.sql import exprs, literal
from creelhouse.model.base import Model
from creelhouse.operators.lookup import lookup
from creelhouse.operators.quantiles import exact_quantiles, summarise
from creelhouse.operators.reshape import count_by_band, join_summaries, union_all
from creelhouse.storage.documents import write_spreadsheet
from creelhouse.storage.versions import Draft

DURATION_BANDS = Bands(
    ("Même jour", "1 jour", "2 jours", "3 jours", "4 à 6 jours", "7 jours et plus"),
    (1, 2, 3, 4, 7),
)
ACTIVE_CAMPAIGNS_CSV = "campagnes_actives.csv"


def key_figures(model: Model, as_of: date) -> DataFrame:
    """Compute duration statistics and counts of date anomalies, active and open campaigns."""
    metrics = {
        "campaigns": "count(*)",
        "mean_duration": "avg(duree_jours)",
        "median_duration": 0.5,
        "missing_date": "count_if(date_debut IS NULL OR date_fin IS NULL)",
        "end_before_start": "count_if(date_fin < date_debut)",
        "active_campaigns": f"count_if({literal(as_of)} BETWEEN date_debut AND date_fin)",
        "open_without_end": f"count_if(date_debut <= {literal(as_of)} AND date_fin IS NULL)",
    }
    campaigns = model.campaigns("date_debut", "date_fin", "duree_jours")
    return summarise(campaigns, metrics, quantiles_of="duree_jours", few_values=True)


def by_month(model: Model) -> DataFrame:
    return (
        model.campaigns("date_debut", date_debut=CALENDAR)
        .groupBy(*exprs("trunc(date_debut, 'MM') AS month_start"))
        .agg(*exprs("count(*) AS campaigns"))
    )


def duration_bands(model: Model) -> DataFrame:
    campaigns = model.campaigns("duree_jours")
    band_expr = DURATION_BANDS.number("duree_jours")
    return count_by_band(campaigns, band_expr, DURATION_BANDS.labels, "campaigns")


def activity_by_period(model: Model, period_expr: str) -> DataFrame:
    """Aggregate campaigns, captures and weight by ``period_expr``, derived from ``date_debut``."""
    campaigns = model.campaigns("campagne_id", "date_debut").selectExpr(
        "date_debut", "1 AS campaigns"
    )
    sum_exprs = (
        f"{total(name)} AS {name}" for name in ("campaigns", "captures", "weight")
    )
    unioned = union_all([campaigns, model.dated_catch("weight")])
    return unioned.groupBy(*exprs(period_expr)).agg(*exprs(*sum_exprs))


def captures_per_campaign(model: Model) -> DataFrame:
    """Compute yearly mean captures and weight per campaign, including campaigns with no catch."""
    yearly = activity_by_period(model, "year(date_debut) AS annee").where(
        "annee IS NOT NULL"
    )
    return yearly.selectExpr(
        "*",
        "captures / campaigns AS mean_captures",
        "weight / campaigns AS mean_weight",
    )


def active_campaigns(model: Model, as_of: date) -> DataFrame:
    """Return campaigns active on ``as_of``. Those without an end date count as open, not active."""
    period_cols = ("date_debut", "date_fin", "duree_jours")
    effort_cols = ("jours_mer", "jours_peche")
    campaigns = model.captained_campaigns(
        "campagne_id",
        *period_cols,
        *(f"campagne_{name}" for name in effort_cols),
        date_debut=Period(last=as_of),
        date_fin=Period(first=as_of),
    )
    return campaigns.selectExpr(
        "campagne_id",
        "capitaine_id",
        *period_cols,
        *(f"campagne_{name} AS {name}" for name in effort_cols),
    )


def export_active_campaigns(draft: Draft, campaigns: DataFrame) -> None:
    """Export ``active_campaigns`` as a spreadsheet CSV, sorted by start date, with French dates."""
    column_exprs = {
        name: f"date_format({name}, 'dd/MM/yyyy')" if data_type == "date" else name
        for name, data_type in campaigns.dtypes
    }
    write_spreadsheet(
        draft,
        ACTIVE_CAMPAIGNS_CSV,
        campaigns,
        column_exprs,
        ("date_debut", "campagne_id"),
    )


def yearly_figures(campaigns: DataFrame, captains: DataFrame) -> DataFrame:
    """Compute campaign and fisher counts, revenue and median profit by year.

    ``captains`` must have one row per card.
    """
    dated_campaigns = campaigns.where("annee IS NOT NULL")
    yearly_totals = (
        lookup(dated_campaigns, captains, "carte_id")
        .groupBy("annee")
        .agg(
            *exprs(
                "count(*) AS campaigns",
                "count(DISTINCT capitaine_id) AS fishers",
                "sum(campagne_recette) AS recette",
            )
        )
    )
    medians = exact_quantiles(
        dated_campaigns, "campagne_benefice", {"median_benefice": 0.5}, ["annee"]
    )
    return join_summaries(yearly_totals, medians, by=["annee"])
