"""Fingerprints for detecting changes in the report's input data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creelhouse.functions.sql import literals
from creelhouse.model.base import Model
from creelhouse.model.stored import CAMPAIGN_MART, FEE_MART, SPECIES_MART, MartModel
from creelhouse.operators.reshape import row_counts, union_all
from creelhouse.warehouse.dimensions import SPECIES

# The report's nine input tables, and the schema-qualified names used in fingerprints.
_WAREHOUSE_TABLES = (
    "FAIT_CARTE",
    "DIM_PERSONNE",
    "DIM_NAVIRE",
    "DIM_MOTEUR",
    "FAIT_CAPTURE",
    "PONT_CAPTURE_ZONE",
)
_MARTS = (CAMPAIGN_MART, SPECIES_MART, FEE_MART)
_QUALIFIED_TABLE_NAMES = {
    **{table: f"dwh.{table}" for table in _WAREHOUSE_TABLES},
    **{table: f"dtm_performance_campagnes.{table}" for table in _MARTS},
}


def count_fingerprint(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the tables' row ``counts`` as a string and its hash as ``fingerprint``.

    This reads no columns from stored tables, but misses changes that preserve all row counts.
    """
    position = f"array_position(array({literals(tables)}), table_name)"
    entries = f"listagg(concat(table_name, '=', row_count), ';') WITHIN GROUP (ORDER BY {position})"
    return (
        row_counts(tables)
        .selectExpr(f"{entries} AS counts")
        .selectExpr("counts", "left(sha1(counts), 12) AS fingerprint")
    )


def published_fingerprint(model: MartModel) -> DataFrame:
    """Return the row-count fingerprint of the stored warehouse and marts."""
    tables = {table: model.warehouse[table] for table in _WAREHOUSE_TABLES}
    tables |= {table: model.marts[table] for table in _MARTS}
    return count_fingerprint(
        {name: tables[table] for table, name in _QUALIFIED_TABLE_NAMES.items()}
    )


def expected_fingerprint(model: Model) -> DataFrame:
    """Return the fingerprint a refresh from ``model`` would produce, without building tables."""
    cards = model.cards("carte_id")
    unknown_member = cards.sparkSession.range(1, numPartitions=1)
    campaign_species = model.captures("campagne_id", *SPECIES.natural).where(
        "campagne_id IS NOT NULL"
    )
    tables = {
        "FAIT_CARTE": cards,
        "DIM_PERSONNE": union_all([model.persons(), unknown_member]),
        "DIM_NAVIRE": union_all([model.vessels("navire_id"), unknown_member]),
        "DIM_MOTEUR": union_all([model.engines(), unknown_member]),
        "FAIT_CAPTURE": model.captures("capture_id"),
        "PONT_CAPTURE_ZONE": model.zone_shares(),
        CAMPAIGN_MART: model.campaigns("campagne_id"),
        SPECIES_MART: campaign_species.distinct(),
        FEE_MART: model.fee_lines(),
    }
    return count_fingerprint(
        {name: tables[table] for table, name in _QUALIFIED_TABLE_NAMES.items()}
    )


def content_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's distinct ``records`` count and a ``fingerprint`` that detects updates.

    Rows are hashed map-side and the distinct hashes are summed, so row order and exact duplicates
    do not affect the result, and only 16 bytes per row are shuffled.
    """

    def compute_fingerprint(name: str, table: DataFrame) -> DataFrame:
        hashes = table.selectExpr("unhex(md5(to_json(struct(*)))) AS digest").distinct()
        hash_sum = "coalesce(sum(CAST(xxhash64(digest) AS DECIMAL(38, 0))), 0)"
        return hashes.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS records",
            f"left(sha1(string({hash_sum})), 12) AS fingerprint",
        )

    return union_all(compute_fingerprint(name, table) for name, table in tables.items())
