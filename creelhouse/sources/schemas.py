"""Explicit schemas for the five source datasets. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Dataset:
    """Source dataset schema: flat columns (ID first) and at most one nested array column."""

    name: str
    flat: Mapping[str, str]
    nested: str | None = None
    element: Mapping[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        return next(iter(self.flat))

    @property
    def columns(self) -> dict[str, str]:
        nested = (
            {self.nested: f"ARRAY<STRUCT<{to_ddl(self.element)}>>"}
            if self.nested
            else {}
        )
        return {**self.flat, **nested}


# Fee struct fields, mapped to the default labels used when no fee type table is supplied.
FEE_TYPES = {
    "mat": "Matériel",
    "glace": "Glace",
    "vivre": "Vivres",
    "appats": "Appâts",
    "divers": "Divers",
    "stockage": "Stockage",
    "carburant": "Carburant",
    "petit_mat": "Petit matériel",
    "lubrifiant": "Lubrifiant",
    "commerciaux": "Frais commerciaux",
    "exceptionnel": "Frais exceptionnels",
    "entretien_bateau": "Entretien du bateau",
    "entretien_moteur": "Entretien du moteur",
}

VESSELS = Dataset(
    "navire_peche_anonymise",
    {
        "navire_id": "STRING",
        "categorie_navigation": "STRING",
        "constructeur": "STRING",
        "materiau": "STRING",
        "navire_annee_construction": "STRING",
        "navire_jauge_brute": "DOUBLE",
        "navire_longueur": "DOUBLE",
        "navire_origine": "STRING",
        "row_hash": "STRING",
    },
    nested="moteurs",
    element=dict.fromkeys(("id", "usage", "marque", "carburant"), "STRING"),
)

CARDS = Dataset(
    "pecheur_anonymise",
    {
        "carte_id": "STRING",
        "capitaine_id": "STRING",
        "capitaine_commune": "STRING",
        "capitaine_date_naissance": "DATE",
        "capitaine_sexe": "STRING",
        "patron_pecheur_id": "STRING",
        "patron_pecheur_commune": "STRING",
        "patron_pecheur_date_naissance": "DATE",
        "patron_pecheur_sexe": "STRING",
        "carte_annee": "STRING",
        "carte_type": "STRING",
        "carte_date_delivrance": "DATE",
        "carte_renouvellement": "BOOLEAN",
        "carte_autorisation_annee": "STRING",
        "carte_autorisation_commune": "STRING",
        "carte_autorisation_date_delivrance": "DATE",
        "carte_autorisation_navire_id": "STRING",
        "carte_autorisation_province": "STRING",
        "carte_autorisation_statut": "STRING",
        "carte_maree": "INT",
        "carte_recette": "DOUBLE",
        "carte_depense": "DOUBLE",
        "carte_benefice": "DOUBLE",
        "carte_rendement": "DOUBLE",
        "carte_carburant_qte": "DOUBLE",
        "carte_tonnage_epe": "DOUBLE",
        "row_hash": "STRING",
    },
    nested="carte_pecherie_specifique_details",
    element=dict.fromkeys(
        ("code", "nom", "zone", "taille", "periode", "quantite", "description"),
        "STRING",
    ),
)

CAMPAIGNS = Dataset(
    "campagne_peche",
    {
        "campagne_id": "STRING",
        "campagne_carte_id": "STRING",
        "campagne_date_debut": "DATE",
        "campagne_date_fin": "DATE",
        "campagne_jours_mer": "DOUBLE",
        "campagne_jours_peche": "DOUBLE",
        "campagne_nbre_equipage": "DOUBLE",
        "campagne_nbr_femme_abord": "INT",
        "campagne_recette": "DOUBLE",
        "campagne_depense": "DOUBLE",
        "campagne_benefice": "DOUBLE",
        "campagne_rendement": "DOUBLE",
        "campagne_carburant_qte": "DOUBLE",
        "campagne_salaire_matelots": "DOUBLE",
        "campagne_salaire_patron": "DOUBLE",
        "campagne_charges_sociales": "DOUBLE",
        "campagne_tonnage_epe": "DOUBLE",
        "campagne_commentaire": "STRING",
        "campagne_instance_label": "STRING",
        "row_hash": "STRING",
    },
    nested="campagne_frais_details",
    element=dict.fromkeys(FEE_TYPES, "DOUBLE"),
)

CAPTURES = Dataset(
    "capture_peche",
    {
        "capture_id": "STRING",
        "capture_campagne_id": "STRING",
        "capture_categorie_code": "STRING",
        "capture_categorie_nom": "STRING",
        "capture_produit": "STRING",
        "capture_technique": "STRING",
        "capture_transformation": "STRING",
        "capture_nombre": "DOUBLE",
        "capture_poids_entier_total": "DOUBLE",
        "capture_poids_transf_total": "DOUBLE",
        "capture_valeurxpf": "DOUBLE",
        "capture_categorie_seuil_fiabilite70": "DOUBLE",
        "capture_categorie_seuil_fiabilite95": "DOUBLE",
        "capture_categorie_capt_unit_effort_moyen": "DOUBLE",
        "capture_categorie_nb_moy_camp_declaree": "INT",
        "capture_categorie_poids_prix_moyen": "STRING",
        "row_hash": "STRING",
    },
    nested="capture_zone_details",
    element=dict.fromkeys(("zone_peche_id", "label"), "STRING"),
)

CELLS = Dataset(
    "carroyage_peche",
    {
        "carroyage_id": "BIGINT",
        "carroyage_commune": "STRING",
        "carroyage_eth": "STRING",
        "carroyage_zone_peche": "STRING",
        "carroyage_nouvelle_zone_peche": "STRING",
        "coarroyage_zone_peche_id": "STRING",  # Misspelled in the source data.
        "carroyage_repartition_commune_ancien_carroyage": "INT",
        "carroyage_repartition_commune_nouveau_carroyage": "DOUBLE",
        "carroyage_superficie_commune_associee_km2": "DECIMAL(18,8)",
        "carroyage_superficie_intersectee_km2": "DECIMAL(18,8)",
        "carroyage_superficie_nv_carroyage_km2": "DECIMAL(18,8)",
        "row_hash": "STRING",
    },
)

DATASETS = (VESSELS, CARDS, CAMPAIGNS, CAPTURES, CELLS)

FEE_TYPE_TABLE = "frais"
FEE_TYPE_COLUMNS = {"frais_id": "STRING", "libelle": "STRING"}

# A download is one snapshot of a portal; a chain is the page sequence of one dataset in a download.
DOWNLOAD_KEY = ("portal_id", "snapshot_id")
CHAIN_KEY = (*DOWNLOAD_KEY, "dataset")
PAGE_KEY = (*CHAIN_KEY, "page_no")
PAGE_TABLE = "api_pages"
PAGE_COLUMNS = {
    "portal_id": "BIGINT",
    "snapshot_id": "STRING",
    "dataset": "STRING",
    "page_no": "INT",
    "fetched_at": "TIMESTAMP_NTZ",
    "http_status": "INT",
    "body": "STRING",
}

DELIVERY_COLUMNS = {
    "delivery_id": "BIGINT",
    "extracted_at": "TIMESTAMP_NTZ",
    "received_at": "TIMESTAMP_NTZ",
    **CAMPAIGNS.columns,
}

VESSEL_ARCHIVE_COLUMNS = {"snapshot_id": "STRING", **VESSELS.columns}
