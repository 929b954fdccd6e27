"""Warehouse cleaning rules, applied on natural keys before surrogate keys are assigned.

The warehouse stores the cleaned output. Indicators computed directly from source tables use the
same functions, which keeps the two paths consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions.bands import Bands
from creelhouse.functions.dates import calendar_date, days_between
from creelhouse.functions.numbers import positive_or_null
from creelhouse.functions.sql import explode_rows, exprs
from creelhouse.functions.text import or_label, trim_to_null, parse_int
from creelhouse.operators.records import Records, deduplicate_before_agg

# Labels for missing values. French adjectives agree with the noun's gender, hence the pairs.
UNKNOWN = "Inconnu"
UNKNOWN_FEMININE = "Inconnue"
NOT_SPECIFIED = "Non renseigné"
NO_COMMUNE = "Non renseignée"
UNKNOWN_ZONE = "Zone inconnue"

LENGTH_BANDS = Bands(
    ("Moins de 6 m", "6 à 10 m", "10 à 15 m", "15 m et plus"), (6, 10, 15)
)

CARD_MEASURES = (
    "carte_benefice",
    "carte_depense",
    "carte_recette",
    "carte_rendement",
    "carte_carburant_qte",
    "carte_maree",
    "carte_tonnage_epe",
)
CAMPAIGN_MEASURES = (
    "campagne_benefice",
    "campagne_depense",
    "campagne_recette",
    "campagne_rendement",
    "campagne_carburant_qte",
    "campagne_charges_sociales",
    "campagne_jours_mer",
    "campagne_jours_peche",
    "campagne_nbre_equipage",
    "campagne_nbr_femme_abord",
    "campagne_salaire_matelots",
    "campagne_salaire_patron",
    "campagne_tonnage_epe",
)
CAPTURE_MEASURES = (
    "capture_nombre",
    "capture_poids_entier_total",
    "capture_poids_transf_total",
    "capture_valeurxpf",
)


def cards(source: Records) -> Records:
    """Clean each card's references and measures. ``commune`` is the captain's, per the card."""
    return source.derive(
        f"{calendar_date('carte_date_delivrance')} AS date_delivrance",
        "capitaine_id",
        "patron_pecheur_id",
        "carte_autorisation_navire_id AS navire_id",
        f"{trim_to_null('capitaine_commune')} AS commune",
        "carte_annee",
        "carte_autorisation_statut",
        "IF(carte_maree >= 0, carte_maree, NULL) AS carte_maree",
        *(name for name in CARD_MEASURES if name != "carte_maree"),
    )


def card_descriptions(source: Records) -> Records:
    """Normalise card licence attributes. The patterns match misspelt and mis-encoded accents."""
    return source.derive(
        """CASE WHEN carte_type LIKE 'C%ti%re' THEN 'Côtière'
                WHEN carte_type LIKE ANY ('Ha%ri%re', 'Haut%') THEN 'Hauturière'
                ELSE carte_type END AS carte_type""",
        "carte_type AS carte_type_source",
        "carte_annee",
        "carte_renouvellement",
        "carte_autorisation_statut",
        "carte_autorisation_annee",
        "carte_autorisation_province",
        f"{or_label(trim_to_null('carte_autorisation_commune'), NO_COMMUNE)} AS commune",
    )


def communes(source_cards: Records) -> DataFrame:
    names_expr = (
        "array(capitaine_commune, patron_pecheur_commune, carte_autorisation_commune)"
    )
    names_df = source_cards.frame.selectExpr(f"explode({names_expr}) AS name")
    return (
        names_df.selectExpr("trim(name) AS commune").where("commune != ''").distinct()
    )


def persons(source_cards: Records) -> DataFrame:
    """Return one row per captain or patron, resolving conflicts between cards with ``max``."""
    role_rows = (
        (
            f"{role}_id",
            trim_to_null(f"{role}_commune"),
            f"{role}_date_naissance",
            f"{role}_sexe",
            str(role == "capitaine"),
        )
        for role in ("capitaine", "patron_pecheur")
    )
    birth_year = "year(max(born))"
    return (
        source_cards.frame.selectExpr(
            explode_rows(
                ("personne_id", "commune", "born", "sexe", "as_captain"), role_rows
            )
        )
        .where("personne_id IS NOT NULL")
        .groupBy("personne_id")
        .agg(
            *exprs(
                f"{or_label('max(commune)', NO_COMMUNE)} AS commune",
                "max(born) AS date_naissance",
                f"IF({birth_year} BETWEEN 1900 AND 2030, {birth_year}, NULL) AS annee_naissance",
                "max(sexe) AS sexe",
                "bool_or(as_captain) AS est_capitaine",
                "bool_or(NOT as_captain) AS est_patron",
            )
        )
    )


def vessels(source: Records, engine_count_expr: str) -> Records:
    """Clean vessel attributes. ``engine_count_expr`` is the SQL for the number of engines."""
    length = positive_or_null("navire_longueur")
    return source.derive(
        f"{parse_int('navire_annee_construction')} AS annee_construction",
        f"{length} AS longueur",
        f"{or_label(LENGTH_BANDS.label(length), UNKNOWN_FEMININE)} AS tranche_longueur",
        f"{positive_or_null('navire_jauge_brute')} AS jauge_brute",
        "navire_origine AS origine",
        "categorie_navigation",
        "materiau",
        "constructeur",
        f"int({engine_count_expr}) AS nb_moteurs",
    )


def engines(source: Records) -> Records:
    return source.derive(
        "rang",
        "left(usage, 200) AS usage_moteur",
        "left(marque, 200) AS marque",
        "left(carburant, 60) AS carburant",
    )


def fisheries(source: Records) -> DataFrame:
    """Return one row per special fishery, taking the maximum of each attribute across cards."""
    return source.frame.groupBy("code").agg(
        *exprs(
            "max(trim(nom)) AS nom",
            "max(zone) AS zone",
            "max(taille) AS taille_mini",
            "max(periode) AS periode",
            "max(quantite) AS quota",
        )
    )


def campaigns(source: Records, *extra_exprs: str) -> Records:
    """Clean campaign dates and keep the amounts as declared. The duration uses the raw dates."""
    return source.derive(
        "campagne_carte_id AS carte_id",
        f"{calendar_date('campagne_date_debut')} AS date_debut",
        f"{calendar_date('campagne_date_fin')} AS date_fin",
        f"year({calendar_date('campagne_date_debut')}) AS annee",
        f"{days_between('campagne_date_debut', 'campagne_date_fin')} AS duree_jours",
        *CAMPAIGN_MEASURES,
        *extra_exprs,
    )


def captures(source: Records, *extra_exprs: str) -> Records:
    """Clean each capture's species and technique.

    Strings are truncated up front because they are part of those dimensions' natural keys.
    """
    return source.derive(
        "capture_campagne_id AS campagne_id",
        "capture_categorie_code AS categorie_code",
        "IF(capture_categorie_code IS NULL, NULL, left(capture_produit, 400)) AS produit",
        "left(capture_technique, 200) AS technique",
        "left(capture_transformation, 200) AS transformation",
        *CAPTURE_MEASURES,
        *extra_exprs,
    )


def species(source_captures: Records) -> DataFrame:
    """Return one row per species code and product, taking the maximum name and thresholds."""
    attributes = {
        "categorie_nom": "capture_categorie_nom",
        "seuil_fiab70": "capture_categorie_seuil_fiabilite70",
        "seuil_fiab95": "capture_categorie_seuil_fiabilite95",
    }
    valid = captures(source_captures, *attributes.values()).frame.where(
        "categorie_code IS NOT NULL"
    )
    return (
        deduplicate_before_agg(
            valid.selectExpr("categorie_code", "produit", *attributes.values())
        )
        .groupBy("categorie_code", "produit")
        .agg(
            *exprs(
                *(f"max({column}) AS {alias}" for alias, column in attributes.items())
            )
        )
    )


def techniques(source_captures: Records) -> DataFrame:
    pairs = captures(source_captures).frame.selectExpr("technique", "transformation")
    return pairs.where("coalesce(technique, transformation) IS NOT NULL").distinct()


def zone_labels(capture_zones: Records) -> DataFrame:
    """Return one row per zone referenced by a capture, as zones have no reference table."""
    labels = deduplicate_before_agg(
        capture_zones.frame.selectExpr("zone_peche_id", "label")
    )
    return labels.groupBy("zone_peche_id").agg(*exprs("max(label) AS label"))


def cells(source: Records) -> Records:
    return source.derive(
        "carroyage_commune AS commune",
        "carroyage_eth AS eth",
        "carroyage_zone_peche AS zone_ancienne",
        "carroyage_nouvelle_zone_peche AS zone_nouvelle",
        "coarroyage_zone_peche_id AS zone_peche_id",
        "carroyage_superficie_nv_carroyage_km2 AS superficie_km2",
    )


def zone_extents(source_cells: Records) -> DataFrame:
    """Aggregate communes and area by zone from the map grid, which has a fixed number of cells."""
    grid = cells(source_cells).derive(
        "zone_peche_id", "left(commune, 100) AS name", "superficie_km2"
    )
    return (
        grid.once()
        .groupBy("zone_peche_id")
        .agg(
            *exprs(
                "listagg(name, ', ') WITHIN GROUP (ORDER BY name) AS communes",
                "double(sum(superficie_km2)) AS superficie_km2",
            )
        )
    )
