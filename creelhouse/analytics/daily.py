"""Daily time series over the warehouse calendar.

Facts are aggregated by day first, so running sums only process the calendar's 22,280 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.dates import LAST_DAY
from creelhouse.functions.numbers import total
from creelhouse.functions.sql import explode_rows, exprs, literal
from creelhouse.model.base import Model
from creelhouse.operators.lookup import lookup
from creelhouse.operators.reshape import union_all
from creelhouse.report.activity import activity_by_period
from creelhouse.warehouse.dimensions import calendar_days, dim_calendar


def _aggregate_daily(dfs: list[DataFrame], *measures: str) -> DataFrame:
    """Sum ``measures`` across ``dfs`` by ``date_id``, filling missing days with zeros."""
    return (
        union_all([calendar_days(dfs[0].sparkSession), *dfs])
        .where(f"date_id <= {literal(LAST_DAY)}")
        .groupBy("date_id")
        .agg(*exprs(*(f"{total(name)} AS {name}" for name in measures)))
    )


def compute_catch_running_totals(model: Model) -> DataFrame:
    catch_df = model.dated_catch("weight").selectExpr(
        "date_debut AS date_id", "captures", "weight"
    )
    return _aggregate_daily([catch_df], "captures", "weight").selectExpr(
        "*",
        "sum(weight) OVER (ORDER BY date_id ROWS 29 PRECEDING) AS weight_30_days",
        "sum(weight) OVER (PARTITION BY year(date_id) ORDER BY date_id) AS weight_year_to_date",
    )


def count_campaigns_at_sea(model: Model) -> DataFrame:
    """Count campaigns and distinct captains at sea each day, and campaigns with no end date.

    Each interval emits +1 on its start date and -1 on the day after its end date, so a campaign
    produces two rows regardless of its duration.
    """
    campaigns_df = model.captained_campaigns("date_debut", "date_fin")
    delta = "int(date_debut <= date_fin)"
    campaign_deltas_df = model.campaigns("date_debut", "date_fin").selectExpr(
        explode_rows(
            ("date_id", "campaigns", "open_without_end"),
            [
                ("date_debut", delta, "int(date_fin IS NULL)"),
                ("date_fin + 1", f"-{delta}", 0),
            ],
        )
    )
    captain_deltas_df = _trim_overlapping_campaigns(campaigns_df).selectExpr(
        explode_rows(("date_id", "captains"), [("date_debut", 1), ("date_fin + 1", -1)])
    )
    measures = ("campaigns", "captains", "open_without_end")
    return _aggregate_daily(
        [campaign_deltas_df, captain_deltas_df], *measures
    ).selectExpr(
        "date_id",
        *(f"sum({name}) OVER (ORDER BY date_id) AS {name}" for name in measures),
    )


def _trim_overlapping_campaigns(campaigns_df: DataFrame) -> DataFrame:
    """Trim each captain's campaigns to non-overlapping date ranges.

    Only the longest campaign per start date is kept, which bounds each captain's window partition
    to one row per calendar day.
    """
    previous_max_end = """max(date_fin) OVER (PARTITION BY capitaine_id ORDER BY date_debut
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        campaigns_df.where("capitaine_id IS NOT NULL AND date_debut <= date_fin")
        .groupBy("capitaine_id", "date_debut")
        .agg(*exprs("max(date_fin) AS date_fin"))
        .selectExpr(
            f"greatest(date_debut, {previous_max_end} + 1) AS date_debut", "date_fin"
        )
        .where("date_debut <= date_fin")
    )


def compute_weekday_activity(model: Model) -> DataFrame:
    """Sum departures and catch by season and weekday; undated rows map to the unknown member."""
    daily_df = activity_by_period(model, "date_debut AS date_id")
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("campaigns", "captures", "weight")
    )
    return (
        lookup(daily_df, dim_calendar(daily_df.sparkSession), "date_id")
        .groupBy("saison", "jour_semaine")
        .agg(*exprs(*sum_exprs))
    )
