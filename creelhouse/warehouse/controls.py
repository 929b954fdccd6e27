"""Data quality checks on a built warehouse. They report issues but never fail a refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creelhouse.functions.numbers import percent, total
from creelhouse.functions.sql import explode_rows, exprs, literal
from creelhouse.model.base import Model
from creelhouse.operators.lookup import lookup
from creelhouse.operators.reshape import union_all
from creelhouse.warehouse.dimensions import TECHNIQUE, UNKNOWN_KEY

# Amounts are in francs; a difference of up to one franc is treated as rounding error.
AMOUNT_TOLERANCE = 1
FACTOR_TOLERANCE = 1e-6


def unknown_member_share(model: Model) -> DataFrame:
    """Report the count and percentage of fact rows that reference an unknown member.

    A low rate is normal; a high rate suggests a broken join.
    """
    campaign_counts = (
        model.campaigns("carte_id", "annee").groupBy("carte_id", "annee").count()
    )
    captures = model.captures("categorie_code", *TECHNIQUE.natural).selectExpr(
        "*", "1 AS count"
    )
    return union_all(
        [
            _compute_check_rates(
                model.with_cards(campaign_counts, model.card_captains()),
                campaign_card="carte_id IS NULL",
                campaign_captain="capitaine_id IS NULL",
                campaign_start="annee IS NULL",
            ),
            _compute_check_rates(
                captures,
                capture_species="categorie_code IS NULL",
                capture_technique="technique IS NULL AND transformation IS NULL",
            ),
        ]
    )


def _compute_check_rates(counts_df: DataFrame, **conditions: str) -> DataFrame:
    """Return each condition's match count and percentage, weighting input rows by ``count``."""
    sums = (
        f"{total(f'IF({cond}, count, 0)')} AS {name}"
        for name, cond in conditions.items()
    )
    totals = counts_df.selectExpr(f"{total('count')} AS facts", *sums)
    rows = (
        (literal(name), name, "facts", percent(name, "facts")) for name in conditions
    )
    return totals.selectExpr(
        explode_rows(("control", "unknown_rows", "total", "unknown_pct"), rows)
    )


def card_revenue_gaps(cards: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return cards whose revenue differs from their campaign total by more than the tolerance."""
    return _reconcile_card_revenue(cards, campaigns).where(
        f"abs(gap) > {AMOUNT_TOLERANCE}"
    )


def _reconcile_card_revenue(cards: DataFrame, campaigns: DataFrame) -> DataFrame:
    campaign_totals = campaigns.groupBy("carte_id").agg(
        *exprs(
            "count(*) AS campaigns", f"{total('campagne_recette')} AS campaigns_recette"
        )
    )
    return campaign_totals.join(cards, "carte_id").selectExpr(
        "carte_id",
        "campaigns",
        "carte_recette",
        "campaigns_recette",
        "coalesce(carte_recette, 0) - campaigns_recette AS gap",
    )


def integrity_controls(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Run four integrity checks and return the checked and violation counts for each.

    The first three fail only if the warehouse is corrupt. The fourth reflects source data quality.
    """
    known_techniques = TECHNIQUE.members(warehouse["DIM_TECHNIQUE"]).selectExpr(
        *TECHNIQUE.natural, "true AS known"
    )
    captures = warehouse["FAIT_CAPTURE"].where(
        "coalesce(technique, transformation) IS NOT NULL"
    )
    persons = warehouse["DIM_PERSONNE"].where("personne_id IS NOT NULL")
    zones_by_capture = warehouse["PONT_CAPTURE_ZONE"].groupBy("capture_id")
    checks = {
        "captures_mal_rattachees": (
            lookup(captures, known_techniques.distinct(), *TECHNIQUE.natural),
            f"known AND technique_key = {UNKNOWN_KEY}",
        ),
        "personnes_en_double": (persons.groupBy("personne_id").count(), "count > 1"),
        "captures_mal_reparties": (
            zones_by_capture.agg(*exprs("sum(facteur) AS shared")),
            f"abs(shared - 1) > {FACTOR_TOLERANCE}",
        ),
        "cartes_en_ecart": (
            _reconcile_card_revenue(
                warehouse["FAIT_CARTE"], warehouse["FAIT_CAMPAGNE"]
            ),
            f"abs(gap) > {AMOUNT_TOLERANCE}",
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS control",
            "count(*) AS checked",
            f"count_if({condition}) AS violations",
        )
        for name, (df, condition) in checks.items()
    )
