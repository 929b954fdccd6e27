"""Query tests on a synthetic register small enough to compute every expected result by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from creelhouse.cli import discover_queries
from creelhouse.parallel import run_concurrently
from tests.support.compare import assert_same_rows
from tests.support.registers import write_register

day = date.fromisoformat

PEOPLE = {
    "ana": ("Femme", day("1996-12-24")),
    "ben": ("Homme", day("1966-01-09")),
    "cle": (None, None),
    "dom": ("Homme", day("1850-01-01")),
    "eli": ("Homme", day("1981-08-15")),
    None: (None, None),
}


def make_vessel(name, year_built, length, *engines):
    engine_fields = ("id", "usage", "marque", "carburant")
    return {
        "navire_id": name,
        "navire_annee_construction": year_built,
        "navire_longueur": length,
        "moteurs": [dict(zip(engine_fields, engine)) for engine in engines],
    }


def card(
    name, year, issue_date, captain_id, patron_id, vessel_id, commune, **extra_fields
):
    row = {
        "carte_id": name,
        "carte_annee": year,
        "carte_date_delivrance": day(issue_date),
    }
    for role, person_id in {
        "capitaine": captain_id,
        "patron_pecheur": patron_id,
    }.items():
        sex, birth_date = PEOPLE[person_id]
        row |= {
            f"{role}_id": person_id,
            f"{role}_sexe": sex,
            f"{role}_date_naissance": birth_date,
        }
    return row | {
        "carte_autorisation_navire_id": vessel_id,
        "capitaine_commune": commune,
        **extra_fields,
    }


def make_licence_fields(card_type, **fisheries):
    fishery_details = [{"code": code, "nom": name} for code, name in fisheries.items()]
    return {
        "carte_type": card_type,
        "carte_pecherie_specifique_details": fishery_details,
    }


def trip(name, card_id, start_date, end_date, sea_days, financials, *fees):
    return {
        "campagne_id": name,
        "campagne_carte_id": card_id,
        "campagne_date_debut": day(start_date),
        "campagne_date_fin": end_date and day(end_date),
        "campagne_jours_mer": sea_days,
        **dict(
            zip(
                ("campagne_recette", "campagne_depense", "campagne_benefice"),
                financials,
            )
        ),
        "campagne_frais_details": list(fees),
    }


def make_capture(name, campaign_id, species, technique, weight, value, *zones):
    species_columns = (
        "capture_categorie_code",
        "capture_produit",
        "capture_categorie_nom",
    )
    return {
        "capture_id": name,
        "capture_campagne_id": campaign_id,
        **dict(zip(species_columns, species)),
        **dict(zip(("capture_technique", "capture_transformation"), technique)),
        "capture_poids_entier_total": weight,
        "capture_valeurxpf": value,
        "capture_zone_details": [
            {"zone_peche_id": zone_id, "label": label} for zone_id, label in zones
        ],
    }


def cell(cell_id, zone_id, commune, area_km2):
    return {
        "carroyage_id": cell_id,
        "coarroyage_zone_peche_id": zone_id,
        "carroyage_commune": commune,
        "carroyage_superficie_nv_carroyage_km2": Decimal(area_km2),
    }


SPARE = ("e1", "Secours", "Kestrel", "Essence")
MAIN = ("e2", "Principale", "Petrel", "Gazole")
REEF = ("z1", "Récif")
OFFSHORE = ("z2", "Large")
UNNAMED = ("z3", None)
FUEL_AND_FREE_ICE = {"carburant": 120, "glace": 0}
SOURCE_TABLES = {
    "vessels": [
        make_vessel("albatros", " 1996", 6, SPARE, MAIN),
        make_vessel(
            "bonite", "2019", 5.5, ("e3", None, "Skua"), ("e3", "Principale", "Tern")
        ),
        make_vessel("corail", "1890", 0),
        make_vessel("dugong", "vers 2000", 15, (None, "Principale")),
        make_vessel("espadon", "2024", 10),
    ],
    "cards": [
        card(
            "k1",
            "2024",
            "2024-02-05",
            "ana",
            "ana",
            "albatros",
            " Poum ",
            **make_licence_fields("Cotiere"),
        ),
        card("k2", "2026", "2026-01-12", "ana", "dom", "albatros", "Voh")
        | make_licence_fields("Côtière", HOL="Bêche", CRB="Crabe"),
        card("k3", "2026", "2026-06-30", "ana", "ana", "scrapped", "Poum")
        | make_licence_fields("Hauturiere", HOL="Holothurie "),
        card("k4", "2025", "2025-03-03", "ben", "dom", "bonite", "Voh"),
        card("k5", "2026", "2026-04-20", "ben", None, "bonite", "Voh"),
        card("k6", " 2026", "2026-05-02", "cle", None, None, ""),
        card("k7", "2026", "2026-07-01", "eli", None, None, None),
        card("k8", "2026", "2026-02-02", "eli", None, None, None)
        | {"carte_autorisation_statut": "Retirée"},
    ],
    "campaigns": [
        trip(
            "t1",
            "k1",
            "2024-12-30",
            "2025-01-02",
            4,
            (900, 400, 500),
            FUEL_AND_FREE_ICE,
        ),
        trip(
            "t2",
            "k2",
            "2026-06-27",
            "2026-07-03",
            6,
            (2000, 2600, -600),
            {"carburant": 300},
        ),
        trip(
            "t3",
            "k3",
            "2026-06-29",
            "2026-06-30",
            1,
            (700, 100, 450),
            {"mat": 1},
            {"mat": 2},
        ),
        trip("t4", "k5", "2026-06-28", None, None, (), {"vivre": 80}),
        trip("t5", "lost", "2026-03-10", "2026-03-08", None, (50, 20, 30)),
        trip("t6", "k4", "1889-05-01", "1889-05-03", None, (10, 10, 0)),
    ],
    "captures": [
        make_capture(
            "c1",
            "t1",
            ("THO", "entier", "Thon"),
            ["Traîne"],
            60,
            600,
            REEF,
            OFFSHORE,
            UNNAMED,
        ),
        make_capture(
            "c2",
            "t2",
            ("THO", "entier", "Thon jaune"),
            ["Traîne"],
            25,
            300,
            OFFSHORE,
            OFFSHORE,
        ),
        make_capture("c3", "t2", ("THO", "entier"), ["Palangre", "Vidé"], 15, None),
        make_capture("c4", "t2", ("CRA", "vivant", "Crabe"), [], 8, 180),
        make_capture("c5", "gone", (), [], 12, None),
        make_capture("c6", None, ("CRA", "vivant"), [], None, None),
    ],
    "cells": [
        cell(1, "z1", "Voh", "2.5"),
        cell(2, "z1", "Poum", "1.5"),
        cell(3, "z9", "Voh", "4"),
    ],
    "fee_types": [
        {"frais_id": name, "libelle": name.title()}
        for name in ("carburant", "glace", "vivre", "mat")
    ],
}

NO_TOWN = "Non renseignée"
NOT_GIVEN = "Non renseigné"

# Maps each query name to the columns to compare and the full set of expected rows.
EXPECTED = {
    "dim_commune": (
        "commune is_unknown",
        [("Poum", False), ("Voh", False), (NO_TOWN, True)],
    ),
    "dim_person": (
        "personne_id commune annee_naissance est_capitaine est_patron",
        [
            ("ana", "Voh", 1996, True, True),
            ("ben", "Voh", 1966, True, False),
            ("cle", NO_TOWN, None, True, False),
            ("dom", NO_TOWN, None, False, True),
            ("eli", NO_TOWN, 1981, True, False),
            (None, NO_TOWN, None, False, False),
        ],
    ),
    "dim_card": (
        "carte_id carte_type",
        [("k1", "Côtière"), ("k2", "Côtière"), ("k3", "Hauturière"), (None, "Inconnu")]
        + [(f"k{number}", None) for number in range(4, 9)],
    ),
    "dim_vessel": (
        "navire_id annee_construction tranche_longueur nb_moteurs",
        [
            ("albatros", 1996, "6 à 10 m", 2),
            ("bonite", 2019, "Moins de 6 m", 1),
            ("corail", 1890, "Inconnue", 0),
            ("dugong", None, "15 m et plus", 0),
            ("espadon", 2024, "10 à 15 m", 0),
            (None, None, "Inconnue", 0),
        ],
    ),
    "dim_engine": (
        "navire_id marque",
        [
            ("albatros", "Kestrel"),
            ("albatros", "Petrel"),
            ("bonite", "Skua"),
            (None, "Inconnue"),
        ],
    ),
    "dim_species": (
        "categorie_code produit categorie_nom",
        [
            ("THO", "entier", "Thon jaune"),
            ("CRA", "vivant", "Crabe"),
            (None, "Inconnu", "Inconnue"),
        ],
    ),
    "dim_technique": (
        "technique transformation",
        [("Traîne", None), ("Palangre", "Vidé"), ("Inconnue", "Inconnue")],
    ),
    "dim_zone": (
        "zone_peche_id label communes superficie_km2",
        [
            ("z1", "Récif", "Poum, Voh", 4.0),
            ("z2", "Large", None, None),
            ("z3", None, None, None),
            (None, "Zone inconnue", None, None),
        ],
    ),
    "dim_grid": ("carroyage_id zone_known", [(1, True), (2, True), (3, False)]),
    "dim_fishery": (
        "code nom",
        [("HOL", "Holothurie"), ("CRB", "Crabe"), (None, "Inconnue")],
    ),
    "fact_card": (
        "carte_id temps_key navire_id commune",
        [
            ("k1", 20240205, "albatros", "Poum"),
            ("k2", 20260112, "albatros", "Voh"),
            ("k3", 20260630, None, "Poum"),
            ("k4", 20250303, "bonite", "Voh"),
            ("k5", 20260420, "bonite", "Voh"),
            ("k6", 20260502, None, None),
            ("k7", 20260701, None, None),
            ("k8", 20260202, None, None),
        ],
    ),
    "fact_campaign": (
        "campagne_id carte_id navire_id temps_debut_key temps_fin_key duree_jours",
        [
            ("t1", "k1", "albatros", 20241230, 20250102, 3),
            ("t2", "k2", "albatros", 20260627, 20260703, 6),
            ("t3", "k3", None, 20260629, 20260630, 1),
            ("t4", "k5", "bonite", 20260628, -1, None),
            ("t5", None, None, 20260310, 20260308, None),
            ("t6", "k4", "bonite", -1, -1, 2),
        ],
    ),
    "fact_capture": (
        "capture_id carte_id navire_id temps_key",
        [
            ("c1", "k1", "albatros", 20241230),
            ("c5", None, None, -1),
            ("c6", None, None, -1),
        ]
        + [(name, "k2", "albatros", 20260627) for name in ("c2", "c3", "c4")],
    ),
    "fact_fee": (
        "campagne_id nature_frais navire_id temps_key montant",
        [
            ("t1", "Carburant", "albatros", 20241230, 120.0),
            ("t1", "Glace", "albatros", 20241230, 0.0),
            ("t2", "Carburant", "albatros", 20260627, 300.0),
            ("t4", "Vivre", "bonite", 20260628, 80.0),
        ],
    ),
    "bridge_capture_zone": (
        "capture_id zone_peche_id facteur",
        [
            ("c1", "z1", 1 / 3),
            ("c1", "z2", 1 / 3),
            ("c1", "z3", 1 / 3),
            ("c2", "z2", 1.0),
        ],
    ),
    "bridge_card_fishery": (
        "carte_id code",
        [("k2", "HOL"), ("k2", "CRB"), ("k3", "HOL")],
    ),
    "mart_campaign_performance": (
        "campagne_id annee trimestre capitaine_id capitaine_sexe nombre_captures "
        "poids_capture_total",
        [
            ("t1", 2024, 4, "ana", "Femme", 1, 60.0),
            ("t2", 2026, 2, "ana", "Femme", 3, 48.0),
            ("t3", 2026, 2, "ana", "Femme", 0, None),
            ("t4", 2026, 2, "ben", "Homme", 0, None),
            ("t5", 2026, 1, None, NOT_GIVEN, 0, None),
            ("t6", None, None, "ben", "Homme", 0, None),
        ],
    ),
    "mart_campaign_species": (
        "campagne_id categorie_nom capitaine_id nombre_captures poids_capture valeur_captures",
        [
            ("t1", "Thon jaune", "ana", 1, 60.0, 600.0),
            ("t2", "Thon jaune", "ana", 2, 40.0, 300.0),
            ("t2", "Crabe", "ana", 1, 8.0, 180.0),
            ("gone", "Inconnue", None, 1, 12.0, None),
        ],
    ),
    "mart_campaign_fees": (
        "campagne_id frais_id navire_nb_moteurs marque_moteur_principal carburant_moteur_principal",
        [
            ("t1", "carburant", 2, "Petrel", "Gazole"),
            ("t1", "glace", 2, "Petrel", "Gazole"),
            ("t2", "carburant", 2, "Petrel", "Gazole"),
            ("t4", "vivre", 1, "Skua", NOT_GIVEN),
        ],
    ),
    "catch_subtotals": (
        "depth annee saison categorie_code technique captures campaigns weight",
        [
            (0, None, None, None, None, 6, 3, 120.0),
            (1, 2024, None, None, None, 1, 1, 60.0),
            (1, 2026, None, None, None, 3, 1, 48.0),
            (1, None, None, None, None, 2, 1, 12.0),
            (2, 2024, "Été", None, None, 1, 1, 60.0),
            (2, 2026, "Hiver", None, None, 3, 1, 48.0),
            (2, None, "Inconnu", None, None, 2, 1, 12.0),
            (3, 2024, "Été", "THO", None, 1, 1, 60.0),
            (3, 2026, "Hiver", "THO", None, 2, 1, 40.0),
            (3, 2026, "Hiver", "CRA", None, 1, 1, 8.0),
            (3, None, "Inconnu", "CRA", None, 1, 0, 0.0),
            (3, None, "Inconnu", None, None, 1, 1, 12.0),
            (4, 2024, "Été", "THO", "Traîne", 1, 1, 60.0),
            (4, 2026, "Hiver", "THO", "Traîne", 1, 1, 25.0),
            (4, 2026, "Hiver", "THO", "Palangre", 1, 1, 15.0),
            (4, 2026, "Hiver", "CRA", None, 1, 1, 8.0),
            (4, None, "Inconnu", "CRA", None, 1, 0, 0.0),
            (4, None, "Inconnu", None, None, 1, 1, 12.0),
        ],
    ),
    "kpi_fishers": ("*", [(3, 1, 200.0, 45.0, 59.0, 100 / 3, 5 / 3, 1)]),
    "fisher_age_bands": ("band_no fishers", [(1, 0), (2, 1), (3, 0), (4, 1), (5, 1)]),
    "fisher_gender_split": ("*", [("Femme", 1), ("Homme", 1), (NOT_GIVEN, 1)]),
    "fishers_by_commune": ("*", [("Voh", 2, 1), (NO_TOWN, 1, 2), ("Poum", 1, 3)]),
    "captain_patron_split": (
        "captains share_pct",
        [(1, 100 / 3), (1, 100 / 3), (2, 200 / 3)],
    ),
    "kpi_captures": (
        "captures weight mean_price mean_weight species_count main_species main_zone located_pct",
        [(6, 120.0, 9.0, 24.0, 2, "Thon jaune", "Large", 100 / 3)],
    ),
    "captures_by_month": (
        "month_start captures weight",
        [(day("2024-12-01"), 1, 60.0), (day("2026-06-01"), 3, 48.0), (None, 2, 12.0)],
    ),
    "captures_by_species": (
        "species captures weight_pct",
        [("Thon jaune", 3, 250 / 3), ("Crabe", 2, 20 / 3), ("Inconnue", 1, 10.0)],
    ),
    "weight_by_zone": (
        "*",
        [("Récif", 20.0, 1), ("Large", 45.0, 2), ("Zone inconnue", 20.0, 1)],
    ),
    "kpi_activity": ("*", [(6, 3.0, 2.5, 2, 1, 2, 1)]),
    "finance_by_year": (
        "*",
        [(2024, 900.0, 400.0, 500.0), (2026, 2750.0, 2720.0, -120.0)],
    ),
    "profit_by_fisher_year": (
        "annee capitaine_id benefice",
        [
            (2024, "ana", 500.0),
            (2026, "ana", -150.0),
            (2026, "ben", None),
            (2026, None, 30.0),
        ],
    ),
    "campaign_profit_summary": ("*", [(732.0, 626.0, 76.0, 30.0, 100 / 6, 1)]),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source_dir = write_register(tmp_path_factory.mktemp("example"), **SOURCE_TABLES)
    return lambda name, *args: discover_queries()[name](spark, source_dir, *args)


@pytest.fixture(scope="module")
def results(spark, run):
    def collect_rows(name):
        return run(name).select(*EXPECTED[name][0].split()).collect()

    return dict(zip(EXPECTED, run_concurrently(spark, collect_rows, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][1])


def test_daily_counts_handle_overlapping_campaigns_for_same_captain(run):
    daily_df = run("campaigns_at_sea_daily")
    period_df = daily_df.where("date_id BETWEEN '2026-06-26' AND '2026-07-04'").orderBy(
        "date_id"
    )
    expected = [
        (0, 0, 0),
        (1, 1, 0),
        (1, 1, 1),
        *[(2, 1, 1)] * 2,
        *[(1, 1, 1)] * 3,
        (0, 0, 1),
    ]
    assert [row[1:] for row in period_df.collect()] == expected
    assert daily_df.groupBy().sum("campaigns").first()[0] == 4 + 7 + 2


@pytest.mark.parametrize(
    ("as_of", "active"), [("2026-01-11", 0), ("2026-04-20", 2), ("2026-07-01", 4)]
)
def test_card_is_active_from_issue_date(run, as_of, active):
    assert run("kpi_fishers", day(as_of)).first().active_fishers == active
