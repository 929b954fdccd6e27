"""Compute individual warehouse tables and quality checks directly from typed source tables.

Results match those of a full build, including surrogate keys, but nothing is published.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creelhouse.model.source import SourceModel, explode_capture_zones
from creelhouse.ods.flatten import ENGINES, FEE_AMOUNTS, FISHERIES, ZONES, unpivot_fees
from creelhouse.session import new_work_path
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    CELLS,
    FEE_TYPES,
    VESSELS,
)
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import VersionedFolder
from creelhouse.warehouse import conform, controls, dimensions, facts
from creelhouse.warehouse.dimensions import (
    CARD,
    COMMUNE,
    FISHERY,
    PERSON,
    SPECIES,
    TECHNIQUE,
    VESSEL,
    ZONE,
)


def dim_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct captain, patron and permit communes found on cards."""
    return dimensions.dim_commune(SourceCatalog(spark, folder)[CARDS])


def dim_person(spark: SparkSession, folder: str) -> DataFrame:
    """Return captains and patrons, deduplicated to one row per person."""
    return dimensions.dim_person(SourceCatalog(spark, folder)[CARDS])


def dim_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards, with licence type spellings normalised to two canonical values."""
    return dimensions.dim_card(SourceCatalog(spark, folder)[CARDS])


def dim_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Return vessels with a safely parsed build year, a length band and an engine count."""
    return dimensions.dim_vessel(SourceCatalog(spark, folder)[VESSELS], ENGINES.size)


def dim_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Return engines with their vessel's surrogate key."""
    catalog = SourceCatalog(spark, folder)
    return dimensions.dim_engine(ENGINES.rows(catalog[VESSELS]), _vessel_keys(catalog))


def dim_species(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct species code and product pairs found in captures."""
    return dimensions.dim_species(SourceCatalog(spark, folder)[CAPTURES])


def dim_technique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct gear and processing pairs, including those with one null value."""
    return dimensions.dim_technique(SourceCatalog(spark, folder)[CAPTURES])


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones referenced by captures, with their communes and area from the map grid."""
    catalog = SourceCatalog(spark, folder)
    return dimensions.dim_zone(ZONES.rows(catalog[CAPTURES]), catalog[CELLS])


def dim_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid cells, each mapped to a fished zone or to the unknown member."""
    catalog = SourceCatalog(spark, folder)
    return dimensions.dim_grid(catalog[CELLS], _zone_keys(catalog))


def dim_fishery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the special fisheries listed on cards, one row per code."""
    return dimensions.dim_fishery(FISHERIES.rows(SourceCatalog(spark, folder)[CARDS]))


def fact_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards with keys for issue date, captain, patron, vessel and commune."""
    catalog = SourceCatalog(spark, folder)
    cards = catalog[CARDS]
    return facts.fact_card(
        cards,
        _card_keys(catalog),
        _vessel_keys(catalog),
        PERSON.number(conform.persons(cards)),
        COMMUNE.number(conform.communes(cards)),
    )


def fact_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaigns with date keys, duration, and the vessel inherited from the card."""
    catalog = SourceCatalog(spark, folder)
    return facts.fact_campaign(catalog[CAMPAIGNS], _cards_with_keys(catalog))


def fact_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Return captures with species and technique, plus their campaign's date, card and vessel."""
    catalog = SourceCatalog(spark, folder)
    captures = catalog[CAPTURES]
    natural_keys = conform.captures(captures).frame.select(
        *SPECIES.natural, *TECHNIQUE.natural
    )
    natural_keys = ScratchSpace(spark, "capture-kinds").save(natural_keys.distinct())
    species_keys, technique_keys = (
        dimension.number(
            natural_keys.select(*dimension.natural).dropna("all").distinct()
        )
        for dimension in (SPECIES, TECHNIQUE)
    )
    return facts.fact_capture(
        captures, _campaigns_with_keys(catalog), species_keys, technique_keys
    )


def fact_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return fee lines with their label and their campaign's keys."""
    catalog = SourceCatalog(spark, folder)
    campaigns = conform.campaigns(catalog[CAMPAIGNS], *FEE_AMOUNTS)
    with_fees = campaigns.derive("carte_id", "date_debut", *FEE_TYPES)
    keyed_campaigns = facts.enrich_campaigns(with_fees, _cards_with_keys(catalog))
    return facts.fact_fee(unpivot_fees(keyed_campaigns), catalog.fee_types())


def bridge_capture_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return capture and zone pairs, with allocation factors that sum to 1 per capture."""
    catalog = SourceCatalog(spark, folder)
    pairs = explode_capture_zones(catalog[CAPTURES]).once(
        "capture_id", "zone_peche_id", "nb_zones"
    )
    return facts.bridge_capture_zone(pairs, _zone_keys(catalog))


def bridge_card_fishery(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per card and special fishery it authorises."""
    catalog = SourceCatalog(spark, folder)
    card_fisheries = FISHERIES.rows(catalog[CARDS])
    fishery_keys = FISHERY.number(conform.fisheries(card_fisheries))
    return facts.bridge_card_fishery(card_fisheries, _card_keys(catalog), fishery_keys)


def unknown_member_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count campaigns and captures with an unknown card, date, captain, species or gear."""
    return controls.unknown_member_share(SourceModel(spark, folder))


def card_revenue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards whose declared revenue differs from the total of their campaigns."""
    model = SourceModel(spark, folder)
    return controls.card_revenue_gaps(
        model.cards("carte_id", "carte_recette"),
        model.campaigns("carte_id", "campagne_recette"),
    )


def warehouse_integrity_controls(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Audit the warehouse published under ``root`` if given, or tables built from ``folder``."""
    if root:
        return controls.integrity_controls(
            VersionedFolder(spark, f"{root}/warehouse").require()
        )
    builders = {
        "DIM_PERSONNE": dim_person,
        "DIM_TECHNIQUE": dim_technique,
        "FAIT_CARTE": fact_card,
        "FAIT_CAMPAGNE": fact_campaign,
        "FAIT_CAPTURE": fact_capture,
        "PONT_CAPTURE_ZONE": bridge_capture_zone,
    }
    with VersionedFolder(spark, new_work_path(spark, "audited")).publish() as draft:
        draft.write_all(
            {name: partial(build, spark, folder) for name, build in builders.items()}
        )
    return controls.integrity_controls(draft)


def _card_keys(catalog: SourceCatalog) -> DataFrame:
    return CARD.number(catalog[CARDS].once("carte_id"))


def _vessel_keys(catalog: SourceCatalog) -> DataFrame:
    return VESSEL.number(catalog[VESSELS].once("navire_id"))


def _zone_keys(catalog: SourceCatalog) -> DataFrame:
    return ZONE.number(
        explode_capture_zones(catalog[CAPTURES])
        .frame.select("zone_peche_id")
        .distinct()
    )


def _cards_with_keys(catalog: SourceCatalog) -> DataFrame:
    cards = conform.cards(catalog[CARDS]).once("carte_id", "navire_id")
    return facts.add_vessel_keys(CARD.number(cards), _vessel_keys(catalog))


def _campaigns_with_keys(catalog: SourceCatalog) -> DataFrame:
    campaigns = conform.campaigns(catalog[CAMPAIGNS]).derive("carte_id", "date_debut")
    return facts.enrich_campaigns(campaigns, _cards_with_keys(catalog))
