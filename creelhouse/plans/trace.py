"""Reconcile control totals across published stages to find where rows or amounts are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.model.stored import CAMPAIGN_MART, FEE_MART, SPECIES_MART
from creelhouse.ods.flatten import FEE_TABLE
from creelhouse.operators.reshape import unpivot_aggregates, union_all
from creelhouse.plans.refresh import STAGES, Site
from creelhouse.sources.schemas import CAMPAIGNS, CAPTURES, FEE_TYPE_TABLE
from creelhouse.storage.versions import Version
from creelhouse.warehouse.facts import add_fee_labels

_CAMPAIGN_AGGREGATES = {"campaigns": "count(*)", "revenue": "sum(campagne_recette)"}
_CAPTURE_AGGREGATES = {
    "captures": "count(*)",
    "weight": "sum(capture_poids_entier_total)",
}
_FEE_AGGREGATES = {"fees": "sum(montant)"}
_HAS_DATE_FILTER = "FILTER (WHERE month_start IS NOT NULL)"

# For each stage: the tables to reconcile and the aggregate expression for each measure.
_AGGREGATES_BY_STAGE = {
    "ods": {
        CAMPAIGNS.name: _CAMPAIGN_AGGREGATES,
        CAPTURES.name: _CAPTURE_AGGREGATES,
        FEE_TABLE: _FEE_AGGREGATES,
    },
    "warehouse": {
        "FAIT_CAMPAGNE": _CAMPAIGN_AGGREGATES,
        "FAIT_CAPTURE": _CAPTURE_AGGREGATES,
        "FAIT_FRAIS": _FEE_AGGREGATES,
    },
    "marts": {
        CAMPAIGN_MART: _CAMPAIGN_AGGREGATES,
        SPECIES_MART: {
            "captures": "sum(nombre_captures)",
            "weight": "sum(poids_capture)",
        },
        FEE_MART: _FEE_AGGREGATES,
    },
    "report": {
        "campaigns_by_month": {"campaigns": "sum(campaigns)"},
        "finance_by_year": {"revenue": "sum(recette)"},
        "captures_by_month": {
            name: f"sum({name}) {_HAS_DATE_FILTER}" for name in _CAPTURE_AGGREGATES
        },
        "top_fee_types_by_year": _FEE_AGGREGATES,
    },
}


def stage_totals(site: Site) -> DataFrame:
    """Return total campaigns, captures, revenue, weight and fees for each published stage.

    The ODS and warehouse include all records. The marts exclude captures without a campaign ID,
    and the report's time series exclude undated records.
    """

    def aggregate_stage(stage: str) -> DataFrame:
        version = site[stage].require()
        sources = (
            (_read_comparable_rows(version, table), measures)
            for table, measures in _AGGREGATES_BY_STAGE[stage].items()
        )
        return unpivot_aggregates(("measure", "total"), *sources).selectExpr(
            f"'{stage}' AS stage", "measure", "coalesce(total, 0) AS total"
        )

    return union_all(aggregate_stage(stage) for stage in STAGES)


def _read_comparable_rows(version: Version, table: str) -> DataFrame:
    """Read ``table``, excluding ODS fees of unlisted types since no later stage counts them."""
    if table == FEE_TABLE:
        return add_fee_labels(version[table], version[FEE_TYPE_TABLE])
    return version[table]
