"""Data quality checks for the marts. Discrepancies are reported, never corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.model.stored import CAMPAIGN_MART, FEE_MART, SPECIES_MART
from creelhouse.operators.reshape import unpivot_aggregates, join_summaries
from creelhouse.storage.versions import Version
from creelhouse.warehouse.controls import AMOUNT_TOLERANCE

AMOUNT_COLUMNS = ("campagne_recette", "campagne_depense", "campagne_benefice")
PROFIT_GAP = "campagne_benefice - (campagne_recette - campagne_depense)"
HAS_PROFIT_GAP = f"abs({PROFIT_GAP}) > {AMOUNT_TOLERANCE}"


def profit_gaps(campaigns: DataFrame) -> DataFrame:
    """Return campaigns whose declared profit does not match revenue minus expense."""
    return campaigns.where(HAS_PROFIT_GAP).selectExpr(
        "campagne_id", *AMOUNT_COLUMNS, f"{PROFIT_GAP} AS gap"
    )


def campaign_flaws(campaigns: DataFrame) -> DataFrame:
    """Count campaigns with a missing captain, a missing start date or a profit discrepancy."""
    return campaigns.selectExpr(
        "count(*) AS campaigns",
        "count_if(capitaine_id IS NULL) AS without_captain",
        "count_if(annee IS NULL) AS without_start",
        f"count_if({HAS_PROFIT_GAP}) AS profit_gaps",
    )


def reconciliation(warehouse: Version, marts: Version) -> DataFrame:
    """Reconcile mart counts and sums against the fact tables to detect join fan-out.

    The two weight totals may be lower in the marts, which omit captures with an unknown campaign.
    """
    mart_totals = unpivot_aggregates(
        ("control", "mart_value"),
        (
            marts[CAMPAIGN_MART],
            {
                "campaigns": "count(*)",
                "revenue": "sum(campagne_recette)",
                "weight_by_campaign": "sum(poids_capture_total)",
            },
        ),
        (
            marts[SPECIES_MART],
            {
                "captures": "coalesce(sum(nombre_captures), 0)",
                "weight_by_species": "sum(poids_capture)",
            },
        ),
        (marts[FEE_MART], {"fee_lines": "count(*)", "fees": "sum(montant)"}),
    )
    fact_totals = unpivot_aggregates(
        ("control", "warehouse_value"),
        (
            warehouse["FAIT_CAMPAGNE"],
            {"campaigns": "count(*)", "revenue": "sum(campagne_recette)"},
        ),
        (
            warehouse["FAIT_CAPTURE"],
            {
                "captures": "count(campagne_id)",
                "weight_by_campaign": "sum(capture_poids_entier_total)",
                "weight_by_species": "sum(capture_poids_entier_total)",
            },
        ),
        (warehouse["FAIT_FRAIS"], {"fee_lines": "count(*)", "fees": "sum(montant)"}),
    )
    return join_summaries(mart_totals, fact_totals, by=["control"])
