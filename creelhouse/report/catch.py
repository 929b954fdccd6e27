"""Catch indicators by species, product and zone.

Captures are pre-aggregated by species code and product before names are looked up, so the largest
table is never joined on species. Zone labels are resolved per lot rather than per capture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creelhouse.functions.numbers import percent, total
from creelhouse.functions.sql import exprs, literal
from creelhouse.functions.text import or_label
from creelhouse.marts.tables import species_text
from creelhouse.model.base import CATCH_MEASURES, Model
from creelhouse.operators.numbering import rank_top
from creelhouse.operators.reshape import join_summaries, with_share
from creelhouse.warehouse.conform import NOT_SPECIFIED, UNKNOWN_FEMININE, UNKNOWN_ZONE
from creelhouse.warehouse.dimensions import SPECIES

TOP_N = 10

_WEIGHT = CATCH_MEASURES["weight"]


def _sum_partial_totals(
    partial_totals: DataFrame, group_expr: str, *measures: str
) -> DataFrame:
    sum_exprs = (f"{total(name)} AS {name}" for name in ("captures", *measures))
    return partial_totals.groupBy(*exprs(group_expr)).agg(*exprs(*sum_exprs))


def _aggregate_by_species_name(
    model: Model, default_label: str, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    species_totals = model.species_totals(
        columns, **{"captures": "count(*)", **aggregates}
    )
    measures = (name for name in aggregates if name != "captures")
    return _sum_partial_totals(
        species_totals,
        f"{species_text('categorie_nom', default_label)} AS species",
        *measures,
    )


def _allocate_catch_to_zones(model: Model) -> DataFrame:
    return model.zone_lots().selectExpr(
        f"{or_label('label', UNKNOWN_ZONE)} AS zone_label",
        "lot",
        "captures",
        "facteur * captures AS located",
        "facteur * weight AS weight",
    )


def zone_totals(model: Model) -> DataFrame:
    """Return the ``by_zone`` totals plus ``located``, the capture count allocated to each zone."""
    return (
        _allocate_catch_to_zones(model)
        .groupBy("zone_label", "lot", "captures")
        .agg(*exprs("sum(weight) AS weight", "sum(located) AS located"))
        .groupBy("zone_label")
        .agg(
            *exprs(
                f"{total('weight')} AS weight",
                "sum(captures) AS captures",
                "sum(located) AS located",
            )
        )
    )


def key_figures(model: Model, zones: DataFrame | None = None) -> DataFrame:
    """Compute totals, means, the top species and zone, and the percentage of captures with a zone.

    Pass precomputed ``zone_totals`` as ``zones`` to reuse them.
    """
    sum_exprs = {name: f"sum({column})" for name, column in CATCH_MEASURES.items()}
    weight_count_expr = f"count({_WEIGHT})"
    species_totals = _aggregate_by_species_name(
        model,
        UNKNOWN_FEMININE,
        [*CATCH_MEASURES.values()],
        weighed=weight_count_expr,
        **sum_exprs,
    )
    is_known = f"species != {literal(UNKNOWN_FEMININE)}"
    species_summary = species_totals.selectExpr(
        f"count_if({is_known}) AS species_count",
        f"min(struct(-weight AS rank, species, weight)) FILTER (WHERE {is_known}) AS leader",
        *(
            f"{total(name)} AS {name}"
            for name in ("captures", "weighed", *CATCH_MEASURES)
        ),
    )
    zone_summary = (
        (_allocate_catch_to_zones(model) if zones is None else zones)
        .groupBy("zone_label")
        .agg(*exprs(f"{total('weight')} AS weight", "sum(located) AS located"))
        .selectExpr(
            "count(*) AS zone_count",
            "min(struct(-weight AS rank, zone_label)).zone_label AS main_zone",
            # A capture's allocation factors sum to 1, so this counts captures without a DISTINCT.
            f"round({total('located')}) AS located",
        )
    )
    return join_summaries(species_summary, zone_summary).selectExpr(
        "captures",
        *CATCH_MEASURES,
        "try_divide(value_xpf, weight) AS mean_price",
        "try_divide(weight, weighed) AS mean_weight",
        "species_count",
        "leader.species AS main_species",
        f"{percent('leader.weight', 'weight')} AS main_species_pct",
        "zone_count",
        "main_zone",
        f"{percent('located', 'captures')} AS located_pct",
    )


def by_month(model: Model) -> DataFrame:
    """Aggregate catch by campaign start month. Undated captures are grouped under a null month."""
    measures = ("weight", "quantity")
    return _sum_partial_totals(
        model.dated_catch(*measures),
        "trunc(date_debut, 'MM') AS month_start",
        *measures,
    )


def by_species(model: Model) -> DataFrame:
    value_col = CATCH_MEASURES["value_xpf"]
    sum_exprs = {"weight": f"sum({_WEIGHT})", "value_xpf": f"sum({value_col})"}
    species_totals = _aggregate_by_species_name(
        model, UNKNOWN_FEMININE, [_WEIGHT, value_col], **sum_exprs
    )
    return with_share(species_totals, "weight", "weight_pct")


def top_products(model: Model, size: int = TOP_N) -> DataFrame:
    """Return the top products by weight, with their percentage of the total catch weight."""
    measures = ("weight", "value_xpf")
    product_expr = f"{species_text('produit', UNKNOWN_FEMININE)} AS product"
    product_totals = _sum_partial_totals(
        model.catch_by(SPECIES.natural, *measures), product_expr, *measures
    )
    return rank_top(
        with_share(product_totals, "weight", "weight_pct"), size, "weight", "product"
    )


def top_campaign_species(model: Model, size: int = TOP_N) -> DataFrame:
    """Return the top species by weight for captures with a campaign ID, using the marts' labels."""
    campaign_filter = "FILTER (WHERE campagne_id IS NOT NULL)"
    aggregates = {
        "captures": f"count(*) {campaign_filter}",
        "weight": f"sum({_WEIGHT}) {campaign_filter}",
    }
    species_totals = _aggregate_by_species_name(
        model, NOT_SPECIFIED, ["campagne_id", _WEIGHT], **aggregates
    )
    return rank_top(species_totals.where("captures > 0"), size, "weight", "species")


def by_zone(model: Model, zones: DataFrame | None = None) -> DataFrame:
    """Return catch totals by zone. Weights are additive across zones; capture counts are not."""
    return (zone_totals(model) if zones is None else zones).drop("located")
