"""Full rebuild of the warehouse from the operational data store (ODS)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from creelhouse.model.stored import WarehouseModel
from creelhouse.ods import tables
from creelhouse.ods.flatten import ENGINES, FEE_TABLE, FISHERIES, ZONES
from creelhouse.ods.tables import Ods
from creelhouse.operators.keys import enforce_keys
from creelhouse.operators.lookup import lookup
from creelhouse.operators.reshape import row_counts
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    CELLS,
    FEE_TYPE_TABLE,
    VESSELS,
)
from creelhouse.storage.versions import Draft, Version, VersionedFolder
from creelhouse.warehouse import controls, dimensions, facts

TableBuilders = dict[str, Callable[[], DataFrame]]

PRIMARY_KEYS = {
    "DIM_TEMPS": ["temps_key"],
    "DIM_COMMUNE": ["commune_key"],
    "DIM_PERSONNE": ["personne_key"],
    "DIM_CARTE": ["carte_key"],
    "DIM_NAVIRE": ["navire_key"],
    "DIM_MOTEUR": ["moteur_key"],
    "DIM_ESPECE": ["espece_key"],
    "DIM_TECHNIQUE": ["technique_key"],
    "DIM_ZONE_PECHE": ["zone_key"],
    "DIM_CARROYAGE": ["carroyage_key"],
    "DIM_PECHERIE": ["pecherie_key"],
    "FAIT_CARTE": ["carte_id"],
    "FAIT_CAMPAGNE": ["campagne_id"],
    "FAIT_CAPTURE": ["capture_id"],
    "FAIT_FRAIS": ["campagne_id", "frais_id"],
    "PONT_CAPTURE_ZONE": ["capture_id", "zone_key"],
    "PONT_CARTE_PECHERIE": ["carte_key", "pecherie_key"],
}


def build_warehouse(
    source: VersionedFolder, target: VersionedFolder, *, strict: bool = False
) -> Version:
    """Rebuild all 17 warehouse tables and publish them with their data quality results.

    Each table reads its dependencies from storage to avoid recomputation. Primary keys are valid
    as long as the ODS keys are; ``strict`` validates them at the cost of a shuffle.
    """
    ods_version = source.require(*tables.KEYS)
    ods = tables.stored(ods_version)
    with target.publish(ods=ods_version.name) as draft:
        draft.write_all(
            warehouse_table_builders(draft, ods) | _quality_check_builders(draft)
        )
        if strict:
            enforce_keys(_all_tables(draft), PRIMARY_KEYS)
    return draft


def warehouse_table_builders(draft: Draft, ods: Ods) -> TableBuilders:
    """Return a builder for each warehouse table. Upstream tables are read from ``draft``."""
    return _dimension_builders(draft, ods) | _fact_builders(draft, ods)


def _dimension_builders(draft: Draft, ods: Ods) -> TableBuilders:
    cards, captures, cells = (ods[dataset.name] for dataset in (CARDS, CAPTURES, CELLS))
    return {
        "DIM_PERSONNE": lambda: dimensions.dim_person(cards),
        "DIM_CARTE": lambda: dimensions.dim_card(cards),
        "DIM_COMMUNE": lambda: dimensions.dim_commune(cards),
        "DIM_NAVIRE": lambda: _dim_vessel(ods),
        "DIM_ESPECE": lambda: dimensions.dim_species(captures),
        "DIM_TECHNIQUE": lambda: dimensions.dim_technique(captures),
        "DIM_ZONE_PECHE": lambda: dimensions.dim_zone(ods[ZONES.table], cells),
        "DIM_PECHERIE": lambda: dimensions.dim_fishery(ods[FISHERIES.table]),
        "DIM_TEMPS": lambda: dimensions.dim_calendar(draft.spark),
        "DIM_MOTEUR": lambda: dimensions.dim_engine(
            ods[ENGINES.table], draft["DIM_NAVIRE"]
        ),
        "DIM_CARROYAGE": lambda: dimensions.dim_grid(cells, draft["DIM_ZONE_PECHE"]),
    }


def _dim_vessel(ods: Ods) -> DataFrame:
    vessels = ods[VESSELS.name]
    engines = ods[ENGINES.table]
    with_counts = lookup(
        vessels.frame, engines.frame.groupBy("navire_id").count(), "navire_id"
    )
    return dimensions.dim_vessel(
        replace(vessels, frame=with_counts), "coalesce(count, 0)"
    )


def _fact_builders(draft: Draft, ods: Ods) -> TableBuilders:
    """Return the builders for the fact and bridge tables.

    Large fact tables are sorted by date within partitions to enable Parquet data skipping.
    """
    capture_zones = ods[ZONES.table].frame.selectExpr(
        "*", "int(count(*) OVER (PARTITION BY capture_id)) AS nb_zones"
    )
    return {
        "FAIT_CARTE": lambda: facts.fact_card(
            ods[CARDS.name],
            draft["DIM_CARTE"],
            draft["DIM_NAVIRE"],
            draft["DIM_PERSONNE"],
            draft["DIM_COMMUNE"],
        ),
        "FAIT_CAMPAGNE": lambda: facts.fact_campaign(
            ods[CAMPAIGNS.name], draft["FAIT_CARTE"]
        ).sortWithinPartitions("temps_debut_key"),
        "FAIT_CAPTURE": lambda: facts.fact_capture(
            ods[CAPTURES.name],
            draft["FAIT_CAMPAGNE"],
            draft["DIM_ESPECE"],
            draft["DIM_TECHNIQUE"],
        ).sortWithinPartitions("temps_key"),
        "FAIT_FRAIS": lambda: facts.fact_fee(
            facts.add_campaign_attributes(ods[FEE_TABLE], draft["FAIT_CAMPAGNE"]),
            ods[FEE_TYPE_TABLE].frame,
        ).sortWithinPartitions("temps_key"),
        "PONT_CAPTURE_ZONE": lambda: facts.bridge_capture_zone(
            capture_zones, draft["DIM_ZONE_PECHE"]
        ),
        "PONT_CARTE_PECHERIE": lambda: facts.bridge_card_fishery(
            ods[FISHERIES.table], draft["DIM_CARTE"], draft["DIM_PECHERIE"]
        ),
    }


def _quality_check_builders(draft: Draft) -> TableBuilders:
    return {
        "card_revenue_gaps": lambda: controls.card_revenue_gaps(
            draft["FAIT_CARTE"], draft["FAIT_CAMPAGNE"]
        ),
        "integrity_controls": lambda: controls.integrity_controls(_all_tables(draft)),
        "unknown_member_share": lambda: controls.unknown_member_share(
            WarehouseModel(draft)
        ),
        "row_counts": lambda: row_counts(_all_tables(draft)),
    }


def _all_tables(draft: Draft) -> dict[str, DataFrame]:
    return {table: draft[table] for table in PRIMARY_KEYS}
