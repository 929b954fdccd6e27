"""Revenue, expense and profit indicators. Uses declared profits and never card-level totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from creelhouse.functions.bands import Bands
from creelhouse.functions.dates import CALENDAR, Period, subtract_one_year
from creelhouse.functions.numbers import percent, total, percent_change
from creelhouse.functions.sql import explode_rows, exprs, literal
from creelhouse.marts.controls import AMOUNT_COLUMNS, HAS_PROFIT_GAP
from creelhouse.model.base import Model
from creelhouse.operators.quantiles import exact_quantiles, summarise
from creelhouse.operators.reshape import count_by_band, union_all

PROFIT_BANDS = Bands(
    (
        "Perte > 50 k",
        "Perte ≤ 50 k",
        "0 à 50 k",
        "50 à 100 k",
        "100 à 200 k",
        "Plus de 200 k",
    ),
    (-50_000, 0, 50_000, 100_000, 200_000),
)
QUARTILES = {"q1_profit": 0.25, "median_profit": 0.5, "q3_profit": 0.75}

_AMOUNT_AGGREGATES = tuple(
    f"sum({name}) AS {name.removeprefix('campagne_')}" for name in AMOUNT_COLUMNS
)


def finance_by_year(model: Model) -> DataFrame:
    campaigns = model.campaigns("annee", *AMOUNT_COLUMNS, date_debut=CALENDAR)
    return campaigns.groupBy("annee").agg(*exprs(*_AMOUNT_AGGREGATES))


def profit_by_fisher_year(model: Model) -> DataFrame:
    """Sum amounts by year and captain. Null captains get one row per year so totals reconcile."""
    campaigns = model.captained_campaigns("annee", *AMOUNT_COLUMNS, date_debut=CALENDAR)
    return campaigns.groupBy("annee", "capitaine_id").agg(*exprs(*_AMOUNT_AGGREGATES))


def _fisher_profits(campaigns: DataFrame) -> DataFrame:
    by_fisher = campaigns.groupBy("annee", "capitaine_id")
    return by_fisher.agg(*exprs("sum(campagne_benefice) AS profit"))


def fisher_profit_summary(model: Model) -> DataFrame:
    """Summarise the yearly distribution of profit per fisher, without identifying individuals."""
    campaigns = model.captained_campaigns(
        "annee", "campagne_benefice", date_debut=CALENDAR
    )
    metrics = {
        "fishers": "count(capitaine_id)",
        "mean_profit": "avg(profit)",
        "min_profit": "min(profit)",
        **QUARTILES,
        "max_profit": "max(profit)",
        "loss_pct": percent("count_if(profit < 0)", "count(*)"),
    }
    return summarise(
        _fisher_profits(campaigns), metrics, quantiles_of="profit", by=["annee"]
    )


def campaign_profit_summary(model: Model) -> DataFrame:
    metrics = {
        **{
            f"mean_{name.removeprefix('campagne_')}": f"avg({name})"
            for name in AMOUNT_COLUMNS
        },
        "median_benefice": 0.5,
        "loss_pct": percent("count_if(campagne_benefice < 0)", "count(*)"),
        "gaps": f"count_if({HAS_PROFIT_GAP})",
    }
    return summarise(
        model.campaigns(*AMOUNT_COLUMNS), metrics, quantiles_of="campagne_benefice"
    )


def campaign_profit_bands(model: Model) -> DataFrame:
    campaigns = model.campaigns("campagne_benefice")
    band_no = PROFIT_BANDS.number("campagne_benefice")
    return count_by_band(campaigns, band_no, PROFIT_BANDS.labels, "campaigns")


def year_to_date(model: Model, as_of: date) -> DataFrame:
    """Compare measures from 1 January to ``as_of`` with the same period of the previous year."""
    end_dates = (as_of, subtract_one_year(as_of))
    current, previous = (Period(date(end.year, 1, 1), end) for end in end_dates)
    date_range = Period(previous.first, as_of)
    date_cols = ("annee", "date_debut")
    effort_cols = ("campagne_jours_mer", "campagne_jours_peche")
    campaigns = model.campaigns(
        *date_cols, *effort_cols, *AMOUNT_COLUMNS, date_debut=date_range
    )
    captain_campaigns = model.captained_campaigns(
        *date_cols, "campagne_benefice", date_debut=date_range
    )
    ytd_filter = f"{current.holds('date_debut')} OR {previous.holds('date_debut')}"
    yearly_df = _yearly_measures(
        campaigns.where(ytd_filter), captain_campaigns.where(ytd_filter)
    )

    def measure_expr(measure: str, end: date) -> str:
        value_expr = f"double(max(IF(annee = {end.year}, {measure}, NULL)))"
        return f"coalesce({value_expr}, 0)" if measure == "campaigns" else value_expr

    measures = [name for name in yearly_df.columns if name != "annee"]
    pairs = (
        f"array({', '.join(measure_expr(name, end) for end in end_dates)}) AS {name}"
        for name in measures
    )
    rows = ((literal(name), f"{name}[0]", f"{name}[1]") for name in measures)
    return (
        yearly_df.selectExpr(*pairs)
        .selectExpr(explode_rows(("measure", "current_value", "previous_value"), rows))
        .selectExpr(
            "*", f"{percent_change('current_value', 'previous_value')} AS variation_pct"
        )
    )


def _yearly_measures(campaigns: DataFrame, captain_campaigns: DataFrame) -> DataFrame:
    """Aggregate by year with one column per measure. Each year's values span three sparse rows."""
    fishing_share = percent(total("campagne_jours_peche"), "sum(campagne_jours_mer)")
    totals = exprs(
        "count(*) AS campaigns",
        "sum(campagne_jours_mer) AS sea_days",
        f"{fishing_share} AS fishing_days_pct",
        "sum(campagne_recette) AS revenue",
        "sum(campagne_depense) AS expense",
        "sum(campagne_benefice) AS profit",
    )
    profits = _fisher_profits(captain_campaigns).selectExpr(
        "annee", "IF(capitaine_id IS NULL, NULL, profit) AS profit"
    )
    loss_pct_expr = (
        f"{percent('count_if(profit < 0)', 'count(profit)')} AS fishers_at_loss_pct"
    )
    return union_all(
        [
            campaigns.groupBy("annee").agg(*totals),
            exact_quantiles(
                profits, "profit", {"median_fisher_profit": 0.5}, ["annee"]
            ),
            profits.groupBy("annee").agg(*exprs(loss_pct_expr)),
        ]
    )
