"""The model derived on the fly from typed source tables, for ad hoc queries between refreshes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creelhouse.functions.dates import Period
from creelhouse.functions.lists import distinct_values
from creelhouse.functions.numbers import sum_across
from creelhouse.functions.sql import exprs
from creelhouse.model.base import CATCH_MEASURES, Model
from creelhouse.ods.flatten import (
    ENGINES,
    FEE_AMOUNTS,
    FISHERIES,
    ZONES,
    fee_amount,
    unpivot_fees,
)
from creelhouse.operators.lookup import lookup
from creelhouse.operators.records import Records
from creelhouse.parallel import run_concurrently
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    CELLS,
    FEE_TYPES,
    VESSELS,
    Dataset,
)
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.warehouse import conform
from creelhouse.warehouse.dimensions import SPECIES
from creelhouse.warehouse.facts import add_fee_labels

_UNUSED_COLUMNS = (
    "row_hash",
    "campagne_commentaire",
    "campagne_instance_label",
    "capture_categorie_capt_unit_effort_moyen",
    "capture_categorie_nb_moy_camp_declaree",
    "capture_categorie_poids_prix_moyen",
)


def explode_capture_zones(source_captures: Records) -> Records:
    """Explode cleaned captures to one row per zone, with the zone count as ``nb_zones``."""
    with_zones = source_captures.where(f"size({ZONES.keys}) > 0")
    captures = conform.captures(with_zones, f"{distinct_values(ZONES.keys)} AS zones")
    exploded = captures.frame.selectExpr("*", "size(zones) AS nb_zones").selectExpr(
        "* EXCEPT (zones)", "explode_outer(zones) AS zone_peche_id"
    )
    return captures.children(
        exploded.where("zone_peche_id IS NOT NULL"), "zone_peche_id"
    )


class SourceModel(Model):
    """A model that needs no surrogate keys and reads zones and fees from arrays without a join."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.register = SourceCatalog(spark, folder)

    def settle(self, scratch: ScratchSpace) -> None:
        """Deduplicate and materialise the four growing tables, for jobs that run many queries."""

        def materialise(dataset: Dataset) -> Records:
            used_columns = (
                name for name in dataset.columns if name not in _UNUSED_COLUMNS
            )
            deduplicated = scratch.save(self.register[dataset].once(*used_columns))
            return Records(deduplicated, (dataset.id,), has_copies=False)

        datasets = (CAPTURES, CAMPAIGNS, CARDS, VESSELS)
        materialised = run_concurrently(self.register.spark, materialise, datasets)
        self.register = self.register.replacing(
            dict(zip(datasets, materialised, strict=True))
        )

    def cards(self, *columns: str) -> DataFrame:
        return conform.cards(self.register[CARDS]).once(*columns)

    def licences(self) -> DataFrame:
        return conform.cards(self.register[CARDS]).frame

    def card_fisheries(self) -> DataFrame:
        return FISHERIES.rows(self.register[CARDS]).once("carte_id", "code")

    def persons(self) -> DataFrame:
        return conform.persons(self.register[CARDS])

    def vessels(self, *columns: str) -> DataFrame:
        return conform.vessels(self.register[VESSELS], ENGINES.size).once(*columns)

    def engines(self) -> DataFrame:
        return conform.engines(ENGINES.rows(self.register[VESSELS])).once()

    def campaigns(self, *columns: str, **periods: Period) -> DataFrame:
        return conform.campaigns(self._campaigns_in(periods)).once(*columns)

    def fee_amounts(self, *columns: str) -> DataFrame:
        return conform.campaigns(self.register[CAMPAIGNS], *FEE_AMOUNTS).once(
            *columns, *FEE_TYPES
        )

    def campaigns_with_fees(self, *columns: str) -> DataFrame:
        total_expr = sum_across([fee_amount(fee_type) for fee_type in FEE_TYPES])
        return conform.campaigns(
            self.register[CAMPAIGNS], f"{total_expr} AS fees"
        ).once(*columns, "fees")

    def fee_lines(self, *columns: str) -> DataFrame:
        return add_fee_labels(
            unpivot_fees(self.fee_amounts(*columns)), self.register.fee_types()
        )

    def fee_lines_with(self, cards: DataFrame, *columns: str) -> DataFrame:
        wide_fees = self.with_cards(
            self.fee_amounts("campagne_id", "carte_id", *columns), cards
        )
        return add_fee_labels(unpivot_fees(wide_fees), self.register.fee_types())

    def captures(self, *columns: str) -> DataFrame:
        return conform.captures(self.register[CAPTURES]).once(*columns)

    def species(self, *, keyed: bool = False) -> DataFrame:
        members = conform.species(self.register[CAPTURES])
        return SPECIES.number(members) if keyed else members

    def species_totals(self, columns: Sequence[str], **aggregates: str) -> DataFrame:
        group_keys = (*SPECIES.natural, "capture_categorie_nom")
        captures = conform.captures(self.register[CAPTURES], group_keys[-1]).once(
            *group_keys, *columns
        )
        agg_exprs = exprs(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        max_name = (
            f"max({group_keys[-1]}) OVER (PARTITION BY {', '.join(SPECIES.natural)})"
        )
        return (
            captures.groupBy(*group_keys)
            .agg(*agg_exprs)
            .selectExpr("*", f"{max_name} AS categorie_nom")
        )

    def zone_shares(self, *columns: str) -> DataFrame:
        exploded = explode_capture_zones(self.register[CAPTURES]).once(
            "zone_peche_id", "nb_zones", *columns
        )
        return exploded.selectExpr(
            "zone_peche_id", "1D / nb_zones AS facteur", *columns
        )

    def zone_labels(self) -> DataFrame:
        return conform.zone_labels(ZONES.rows(self.register[CAPTURES]))

    def zone_lots(self) -> DataFrame:
        zones_col = CAPTURES.nested
        weight_col = CATCH_MEASURES["weight"]
        with_zones = self.register[CAPTURES].where(f"size({zones_col}) > 0")
        lots = (
            conform.captures(with_zones, f"sort_array({zones_col}) AS {zones_col}")
            .once(zones_col, weight_col)
            .groupBy(zones_col)
            .agg(*exprs("count(*) AS captures", f"sum({weight_col}) AS weight"))
            # Make the labels branch depend on the count too, so both branches reuse one scan.
            .where("captures > 0")
        )
        exploded = lots.selectExpr(f"inline_outer({zones_col})")
        labels = conform.zone_labels(Records(exploded, ("zone_peche_id", "label")))
        shares = lots.selectExpr(
            "*", f"{distinct_values(ZONES.keys)} AS zones"
        ).selectExpr(
            f"{zones_col} AS lot",
            "captures",
            "weight",
            "try_divide(1D, size(zones)) AS facteur",
            "explode_outer(zones) AS zone_peche_id",
        )
        labelled_shares = lookup(
            shares.where("zone_peche_id IS NOT NULL"), labels, "zone_peche_id"
        )
        return labelled_shares.drop("zone_peche_id")

    def zone_areas(self) -> DataFrame:
        return conform.zone_extents(self.register[CELLS]).drop("communes")

    def _card_references(self, **periods: Period) -> DataFrame:
        return self._campaigns_in(periods).frame.selectExpr(
            "campagne_carte_id AS carte_id"
        )

    def _campaigns_in(self, periods: Mapping[str, Period]) -> Records:
        campaigns = self.register[CAMPAIGNS]
        for date_col, period in periods.items():
            campaigns = campaigns.where(period.holds(f"campagne_{date_col}"))
        return campaigns
