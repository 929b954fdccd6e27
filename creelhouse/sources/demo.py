"""Generate a consistent synthetic register of any size, for trying the library without real data.

Values are derived from hashes of the row ID, so the result does not depend on partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creelhouse.functions.sql import literal, literals
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    CELLS,
    FEE_TYPES,
    VESSELS,
    Dataset,
)

_YEARS = 5
_ZONES = 12
_TOWNS = ("Anse-Claire", "Baie-Longue", "Cap-Nord", "Port-Récif")
_SPECIES = ("Vivaneau", "Thon", "Crabe", "Mulet", "Langouste", "Perroquet")


def demo_tables(
    spark: SparkSession, as_of: date, num_campaigns: int = 900, seed: int = 0
) -> dict[Dataset, DataFrame]:
    """Generate five years of campaign data up to ``as_of``, with one card per captain and year."""
    num_captains = max(num_campaigns // 20, 1)

    def rand_int(salt: str, upper_bound: int | str, key: str = "id") -> str:
        return f"int(pmod(xxhash64({seed}, '{salt}', {key}), {upper_bound}))"

    def rand_choice(*options: str, key: str = "id") -> str:
        return (
            f"elt(1 + {rand_int(options[0], len(options), key)}, {literals(options)})"
        )

    def build_table(dataset: Dataset, num_rows: int, **column_exprs: str) -> DataFrame:
        return spark.range(num_rows).selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in dataset.columns.items()
            )
        )

    def year_start_expr(card_index: str) -> str:
        return f"make_date({as_of.year} - int({card_index} % {_YEARS}), 1, 1)"

    captain = f"(id DIV {_YEARS})"
    card = rand_int("card", num_captains * _YEARS)
    available_days = (
        f"least(365, datediff({literal(as_of)}, {year_start_expr(card)}) + 1)"
    )
    start_date = f"{year_start_expr(card)} + {rand_int('start', available_days)}"
    duration = rand_int("days", 8)
    revenue = f"1000 * {rand_int('revenue', 300)}"
    expense = f"1000 * (20 + 15 * {duration})"
    fuel = rand_choice("Essence", "Gazole")
    zone = rand_int("zone", _ZONES)
    engine = f"struct(concat('E', id, '-', n), IF(n = 0, 'Principale', 'Secours'), NULL, {fuel})"
    fishery = "('CRA', 'Crabe', NULL, '14 cm', NULL, NULL, NULL)"
    fees = ", ".join(f"100 * {rand_int(name, 5 * len(name))}" for name in FEE_TYPES)
    tables = {
        VESSELS: build_table(
            VESSELS,
            num_captains,
            navire_id="'V' || id",
            categorie_navigation=rand_choice("Lagon", "Large"),
            navire_annee_construction=f"{as_of.year} - {rand_int('built', 45)}",
            navire_longueur=f"4 + {rand_int('length', 14)}",
            moteurs=f"transform(sequence(0, {rand_int('engines', 2)}), n -> {engine})",
        ),
        CARDS: build_table(
            CARDS,
            num_captains * _YEARS,
            carte_id="'L' || id",
            capitaine_id=f"'P' || {captain}",
            capitaine_commune=rand_choice(*_TOWNS, key=captain),
            capitaine_date_naissance=f"{literal(as_of)} - 7000 - {rand_int('born', 18000, captain)}",
            capitaine_sexe=rand_choice("Masculin", "Masculin", "Féminin", key=captain),
            patron_pecheur_id=f"'P' || ({captain} - {captain} % 2)",
            carte_annee=f"year({year_start_expr('id')})",
            carte_type=rand_choice("Côtière", "Hauturière"),
            carte_date_delivrance=year_start_expr("id"),
            carte_autorisation_navire_id=f"'V' || {captain}",
            carte_autorisation_statut=f"IF({rand_int('status', 8)} = 0, 'Retirée', NULL)",
            carte_pecherie_specifique_details=f"IF(id % 4 = 0, array({fishery}), NULL)",
        ),
        CAMPAIGNS: build_table(
            CAMPAIGNS,
            num_campaigns,
            campagne_id="'T' || id",
            campagne_carte_id=f"'L' || {card}",
            campagne_date_debut=start_date,
            campagne_date_fin=f"{start_date} + {duration}",
            campagne_jours_mer=f"{duration} + 1",
            campagne_jours_peche=f"{duration} + 0.5",
            campagne_recette=revenue,
            campagne_depense=expense,
            campagne_benefice=f"{revenue} - {expense}",
            campagne_frais_details=f"array(struct({fees}))",
        ),
        CAPTURES: build_table(
            CAPTURES,
            3 * num_campaigns,
            capture_id="'C' || id",
            capture_campagne_id=f"'T' || {rand_int('campaign', num_campaigns)}",
            capture_categorie_code=f"upper(left({rand_choice(*_SPECIES)}, 3))",
            capture_categorie_nom=rand_choice(*_SPECIES),
            capture_produit=f"{rand_choice(*_SPECIES)} || {rand_choice(' entier', ' en filets')}",
            capture_technique=rand_choice("Ligne", "Filet", "Casier"),
            capture_poids_entier_total=f"1 + {rand_int('weight', 90)}",
            capture_valeurxpf=f"1100 * (1 + {rand_int('weight', 90)})",
            capture_zone_details=f"IF(id % 3 = 0, array(('Z' || {zone}, 'Zone ' || {zone})), NULL)",
        ),
        CELLS: build_table(
            CELLS,
            4 * _ZONES,
            carroyage_id="id",
            carroyage_commune=rand_choice(*_TOWNS),
            coarroyage_zone_peche_id="'Z' || id DIV 4",
            carroyage_superficie_nv_carroyage_km2="25",
        ),
    }
    return tables | {CARDS: _with_card_revenue(tables[CARDS], tables[CAMPAIGNS])}


def _with_card_revenue(cards: DataFrame, campaigns: DataFrame) -> DataFrame:
    revenue_by_card = campaigns.groupBy("campagne_carte_id").sum("campagne_recette")
    totals = revenue_by_card.toDF("carte_id", "carte_recette")
    return (
        cards.drop("carte_recette")
        .join(totals, "carte_id", "left")
        .selectExpr(*cards.columns)
    )
