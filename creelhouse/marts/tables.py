"""The three campaign marts. Amounts are taken from the source and are never recalculated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.sql import literal
from creelhouse.functions.text import or_label
from creelhouse.model.base import VESSEL_DESCRIPTION, Model
from creelhouse.model.stored import EFFORT
from creelhouse.operators.lookup import lookup
from creelhouse.warehouse.conform import NO_COMMUNE, NOT_SPECIFIED, UNKNOWN
from creelhouse.warehouse.dimensions import SPECIES, UNKNOWN_KEY

_ACCOUNT_COLUMNS = (
    "campagne_benefice",
    "campagne_depense",
    "campagne_recette",
    "campagne_rendement",
    "campagne_carburant_qte",
    "campagne_salaire_matelots",
    "campagne_salaire_patron",
    "campagne_charges_sociales",
)
_YEAR_MONTH_EXPRS = ("year(date_debut) AS annee", "month(date_debut) AS mois")


def species_text(column: str, null_label: str) -> str:
    """Return SQL for a species name or product.

    Uses the unknown member's value if the species code is null, or ``null_label`` if the value is.
    """
    unknown_label = literal(SPECIES.unknown[column])
    return (
        f"IF(categorie_code IS NULL, {unknown_label}, {or_label(column, null_label)})"
    )


def build_campaign_performance(model: Model) -> DataFrame:
    """Return one row per campaign, with calendar dates, captain details and catch totals."""
    captains = model.persons().selectExpr(
        "personne_id AS capitaine_id", "commune", "sexe"
    )
    cards = lookup(
        model.cards(*model.CARD_KEYS, "capitaine_id"), captains, "capitaine_id"
    )
    campaigns = model.campaigns_with_catch(
        cards,
        "date_debut",
        "date_fin",
        "duree_jours",
        *(f"campagne_{name}" for name in EFFORT),
        *_ACCOUNT_COLUMNS,
    )
    return campaigns.selectExpr(
        "campagne_id",
        "carte_id",
        *_YEAR_MONTH_EXPRS,
        "quarter(date_debut) AS trimestre",
        "date_debut",
        "date_fin",
        "capitaine_id",
        f"{or_label('commune', NO_COMMUNE)} AS capitaine_commune",
        f"{or_label('sexe', NOT_SPECIFIED, UNKNOWN)} AS capitaine_sexe",
        "duree_jours",
        *(f"campagne_{name} AS {name}" for name in EFFORT),
        "coalesce(captures, 0) AS nombre_captures",
        "quantity AS quantite_capturee_total",
        "weight AS poids_capture_total",
        "value_xpf AS valeur_captures_total",
        *_ACCOUNT_COLUMNS,
    )


def build_campaign_species(model: Model) -> DataFrame:
    """Return catch totals per campaign and species, excluding captures with a null campaign id."""
    return model.species_catch().selectExpr(
        "campagne_id",
        f"coalesce(espece_key, {UNKNOWN_KEY}) AS espece_key",
        "categorie_code",
        f"{species_text('categorie_nom', NOT_SPECIFIED)} AS categorie_nom",
        f"{species_text('produit', NOT_SPECIFIED)} AS produit",
        *_YEAR_MONTH_EXPRS,
        "capitaine_id",
        "captures AS nombre_captures",
        "quantity AS quantite_capturee",
        "weight AS poids_capture",
        "value_xpf AS valeur_captures",
    )


def build_campaign_fees(model: Model) -> DataFrame:
    """Return one row per fee line, with its date, captain, licensed vessel and main engine."""
    fee_lines = model.fee_lines_with(
        model.card_vessels(), "date_debut", "campagne_jours_mer"
    )
    return fee_lines.selectExpr(
        "campagne_id",
        "frais_id",
        "nature_frais",
        "montant",
        *_YEAR_MONTH_EXPRS,
        "capitaine_id",
        "campagne_jours_mer AS jours_mer",
        *(f"{expr} AS {name}" for name, expr in VESSEL_DESCRIPTION.items()),
    )
