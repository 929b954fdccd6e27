"""Aggregations across fact tables. Each fact is aggregated to a common grain before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.dates import CALENDAR, season
from creelhouse.functions.numbers import sum_across, total
from creelhouse.functions.sql import exprs
from creelhouse.model.base import CATCH_MEASURES, Model
from creelhouse.operators.lookup import lookup

DRILL_DOWN_COLUMNS = ("annee", "saison", "categorie_code", "technique")
WAGE_COLUMNS = (
    "campagne_salaire_matelots",
    "campagne_salaire_patron",
    "campagne_charges_sociales",
)


def catch_subtotals(model: Model) -> DataFrame:
    """Roll up the catch by ``DRILL_DOWN_COLUMNS``; ``depth`` distinguishes subtotals from nulls.

    A campaign has one year and season, so flagging its first row, and its first row per species,
    turns every distinct count into a sum. The rollup then only reads the finest-grain aggregates.
    Each window partition holds a campaign's (species, gear) pairs, not its individual captures.
    """
    window = "OVER (PARTITION BY campagne_id ORDER BY categorie_code)"
    catch_df = model.catch_by(
        ("campagne_id", "categorie_code", "technique"), "weight", "value_xpf"
    )
    sum_exprs = [
        f"{total(name)} AS {name}" for name in ("captures", "weight", "value_xpf")
    ]
    finest_grain_df = (
        catch_df.selectExpr(
            "*", f"row_number() {window} AS place", f"rank() {window} AS species_place"
        )
        .join(model.campaigns("campagne_id", "date_debut"), "campagne_id", "left")
        .selectExpr(
            "*", "year(date_debut) AS annee", f"{season('date_debut')} AS saison"
        )
        .groupBy(*DRILL_DOWN_COLUMNS)
        .agg(
            *exprs(
                "count(campagne_id) FILTER (WHERE place = 1) AS by_season",
                "count(campagne_id) FILTER (WHERE place = species_place) AS by_species",
                "count(campagne_id) AS by_gear",
                *sum_exprs,
            )
        )
    )
    depth = f"{len(DRILL_DOWN_COLUMNS)} - bit_count(grouping_id())"
    campaign_count = f"""CASE {depth} WHEN 4 THEN sum(by_gear) WHEN 3 THEN sum(by_species)
                                 ELSE sum(by_season) END"""
    return (
        finest_grain_df.rollup(*DRILL_DOWN_COLUMNS)
        .agg(*exprs(f"{depth} AS depth", f"{campaign_count} AS campaigns", *sum_exprs))
        .selectExpr(
            "depth", *DRILL_DOWN_COLUMNS, "captures", "campaigns", "weight", "value_xpf"
        )
    )


def compute_zone_catch_density(model: Model) -> DataFrame:
    """Return allocated weight, distinct captains and weight per square km by zone and year."""
    zone_weights_df = (
        model.zone_shares("campagne_id", CATCH_MEASURES["weight"])
        .groupBy("campagne_id", "zone_peche_id")
        .agg(*exprs(f"sum(facteur * {CATCH_MEASURES['weight']}) AS weight"))
    )
    zone_totals_df = (
        lookup(
            zone_weights_df,
            model.captained_campaigns("campagne_id", "annee"),
            "campagne_id",
        )
        .where("annee IS NOT NULL")
        .groupBy("zone_peche_id", "annee")
        .agg(
            *exprs(
                f"{total('weight')} AS weight",
                "count(DISTINCT capitaine_id) AS captains",
            )
        )
    )
    return lookup(zone_totals_df, model.zone_areas(), "zone_peche_id").selectExpr(
        "*", "try_divide(weight, superficie_km2) AS weight_per_km2"
    )


def compute_fishery_activity(model: Model) -> DataFrame:
    """Aggregate cards, campaigns, revenue and catch weight by special fishery and year.

    A campaign counts in full for each fishery on its card. Campaigns are pre-aggregated by card
    and year before the join with fisheries fans them out.
    """
    card_totals_df = (
        model.campaigns(
            "campagne_id", "carte_id", "annee", "campagne_recette", date_debut=CALENDAR
        )
        .join(model.catch_by(("campagne_id",), "weight"), "campagne_id", "left")
        .groupBy("carte_id", "annee")
        .agg(
            *exprs(
                "count(*) AS trips",
                "sum(campagne_recette) AS earned",
                "sum(weight) AS caught",
            )
        )
    )
    return (
        card_totals_df.join(model.card_fisheries(), "carte_id")
        .groupBy("code", "annee")
        .agg(
            *exprs(
                "count(*) AS cards",
                "sum(trips) AS campaigns",
                "sum(earned) AS recette",
                "sum(caught) AS weight",
            )
        )
    )


def reconcile_campaign_accounts(model: Model) -> DataFrame:
    """Reconcile each campaign's declared revenue and expense with its captures, fees and wages."""
    campaigns_df = model.campaigns_with_fees(
        "campagne_id", "campagne_recette", "campagne_depense", *WAGE_COLUMNS
    ).selectExpr("*", f"{sum_across(WAGE_COLUMNS)} AS wages")
    catch_df = model.catch_by(("campagne_id",), "value_xpf")
    return campaigns_df.join(catch_df, "campagne_id", "left").selectExpr(
        "campagne_id",
        "value_xpf AS capture_value",
        "fees",
        "wages",
        "campagne_recette - value_xpf AS revenue_gap",
        "campagne_depense - coalesce(fees, 0) - coalesce(wages, 0) AS expense_gap",
    )
