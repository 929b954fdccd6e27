"""Source-independent data access interface for marts, indicators and analyses."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from creelhouse.functions.dates import Period
from creelhouse.functions.sql import exprs
from creelhouse.functions.text import or_label
from creelhouse.operators.lookup import lookup
from creelhouse.operators.records import first_per_key
from creelhouse.operators.salting import salted_lookup
from creelhouse.sources.schemas import FEE_TYPES
from creelhouse.warehouse.conform import NOT_SPECIFIED, UNKNOWN, UNKNOWN_FEMININE
from creelhouse.warehouse.dimensions import SPECIES

IS_MAIN_ENGINE = "usage_moteur <=> 'Principale'"

# Additive capture measures, mapping each output name to the column it sums.
CATCH_MEASURES = {
    "weight": "capture_poids_entier_total",
    "quantity": "capture_nombre",
    "value_xpf": "capture_valeurxpf",
}

# Licensed vessel attributes reported with fees, as expressions over ``Model.card_vessels``.
VESSEL_DESCRIPTION = {
    "navire_origine": or_label("origine", NOT_SPECIFIED),
    "navire_categorie_navigation": or_label("categorie_navigation", NOT_SPECIFIED),
    "navire_tranche_longueur": or_label(
        "tranche_longueur", NOT_SPECIFIED, UNKNOWN_FEMININE
    ),
    "navire_nb_moteurs": "coalesce(nb_moteurs, 0)",
    "marque_moteur_principal": or_label("marque", NOT_SPECIFIED, UNKNOWN_FEMININE),
    "carburant_moteur_principal": or_label("fuel", NOT_SPECIFIED, UNKNOWN),
}


class Model(ABC):
    """Cleaned entities with one row per natural key and no unknown members.

    Columns follow ``warehouse.conform``. For large entities, callers list the columns they need so
    that no others are read or shuffled. Referential integrity is not guaranteed.
    """

    # Join keys for card lookups. Any DataFrame passed as ``cards`` must include them.
    CARD_KEYS: tuple[str, ...] = ("carte_id",)

    @abstractmethod
    def cards(self, *columns: str) -> DataFrame:
        """Return one row per card."""

    @abstractmethod
    def licences(self) -> DataFrame:
        """Return each card's people, year, status and issue date, possibly with duplicates."""

    @abstractmethod
    def card_fisheries(self) -> DataFrame:
        """Return ``carte_id`` and the ``code`` of each special fishery the card authorises."""

    @abstractmethod
    def persons(self) -> DataFrame:
        """Return one row per captain or patron."""

    @abstractmethod
    def vessels(self, *columns: str) -> DataFrame:
        """Return one row per vessel."""

    @abstractmethod
    def engines(self) -> DataFrame:
        """Return one row per vessel and engine; ``rang`` gives the order in the vessel's list."""

    @abstractmethod
    def campaigns(self, *columns: str, **periods: Period) -> DataFrame:
        """Return one row per campaign. Dates outside the calendar range are null.

        ``periods`` filter on ``date_debut`` or ``date_fin``. They are applied to the stored columns
        rather than the cleaned ones to allow Parquet predicate pushdown.
        """

    @abstractmethod
    def fee_lines(self, *columns: str) -> DataFrame:
        """Return ``frais_id``, ``nature_frais`` and ``montant`` with the given campaign columns."""

    @abstractmethod
    def captures(self, *columns: str) -> DataFrame:
        """Return one row per capture."""

    @abstractmethod
    def species(self, *, keyed: bool = False) -> DataFrame:
        """Return one row per species code and product, with ``espece_key`` if ``keyed``."""

    @abstractmethod
    def zone_shares(self, *columns: str) -> DataFrame:
        """Return ``zone_peche_id``, ``facteur`` and capture ``columns`` per capture and zone."""

    @abstractmethod
    def zone_labels(self) -> DataFrame:
        """Return ``zone_peche_id`` and ``label`` for every fished zone."""

    @abstractmethod
    def zone_areas(self) -> DataFrame:
        """Return ``zone_peche_id`` and ``superficie_km2``."""

    @abstractmethod
    def _card_references(self, **periods: Period) -> DataFrame:
        """Return campaign ``carte_id`` values from a plain scan, for detecting skewed join keys."""

    def card_captains(self) -> DataFrame:
        return self.cards("carte_id", "capitaine_id")

    def captained_campaigns(self, *columns: str, **periods: Period) -> DataFrame:
        """Return ``campaigns`` with the ``capitaine_id`` of their card."""
        campaigns = self.campaigns("carte_id", *columns, **periods)
        return self.with_cards(campaigns, self.card_captains(), **periods).drop(
            "carte_id"
        )

    def with_cards(
        self, campaigns: DataFrame, cards: DataFrame, **periods: Period
    ) -> DataFrame:
        """Left join ``cards`` onto ``campaigns``, setting any unmatched ``carte_id`` to null."""
        card_lookup = cards.selectExpr("*", "carte_id AS existing_card")
        joined = salted_lookup(
            campaigns, card_lookup, "carte_id", self._card_references(**periods)
        )
        return joined.drop("carte_id").withColumnRenamed("existing_card", "carte_id")

    def main_engines(self) -> DataFrame:
        """Return each vessel's first main engine, falling back to its first listed engine.

        Brand and fuel always come from the same engine record.
        """
        return first_per_key(
            self.engines(), ["navire_id"], f"{IS_MAIN_ENGINE} DESC, rang"
        ).selectExpr(
            "navire_id",
            "moteur_id",
            "marque",
            "carburant",
            f"{IS_MAIN_ENGINE} AS is_main",
        )

    def card_vessels(self) -> DataFrame:
        """Return each card with its captain, its licensed vessel and that vessel's main engine."""
        vessels = self.vessels(
            "navire_id",
            "origine",
            "categorie_navigation",
            "tranche_longueur",
            "nb_moteurs",
        )
        engines = self.main_engines().selectExpr(
            "navire_id", "marque", "carburant AS fuel"
        )
        vessels_with_engine = vessels.join(engines, "navire_id", "left")
        cards = self.cards(*self.CARD_KEYS, "capitaine_id", "navire_id")
        return lookup(cards, vessels_with_engine, "navire_id")

    def fee_lines_with(self, cards: DataFrame, *columns: str) -> DataFrame:
        """Return ``fee_lines`` with the columns of ``cards``, looked up once per campaign."""
        campaigns = self.with_cards(
            self.campaigns("campagne_id", "carte_id", *columns), cards
        )
        return self.fee_lines("campagne_id").join(campaigns, "campagne_id", "left")

    def fee_amounts(self, *columns: str) -> DataFrame:
        """Return one column per fee type. A campaign may span several rows, so callers must sum."""
        amount_exprs = (
            f"IF(frais_id = '{name}', montant, NULL) AS {name}" for name in FEE_TYPES
        )
        return self.fee_lines(*columns).selectExpr(*columns, *amount_exprs)

    def campaigns_with_fees(self, *columns: str) -> DataFrame:
        """Return ``campaigns`` with their total ``fees``, or null if they have no fee lines."""
        fee_lines = self.fee_lines("campagne_id")
        fees = fee_lines.groupBy("campagne_id").agg(*exprs("sum(montant) AS fees"))
        return (
            self.campaigns("*")
            .join(fees, "campagne_id", "left")
            .selectExpr(*columns, "fees")
        )

    def campaign_fee_totals(self) -> DataFrame:
        """Return total ``montant``, ``jours_mer`` and vessel attributes per campaign with fees."""
        group_keys = ("campagne_id", "carte_id", "campagne_jours_mer")
        totals = (
            self.fee_lines(*group_keys)
            .groupBy(*group_keys)
            .agg(*exprs("sum(montant) AS montant"))
        )
        return self.with_cards(totals, self.card_vessels()).selectExpr(
            "montant",
            "campagne_jours_mer AS jours_mer",
            *(f"{expr} AS {name}" for name, expr in VESSEL_DESCRIPTION.items()),
        )

    def catch_by(self, group_keys: tuple[str, ...], *measures: str) -> DataFrame:
        """Count ``captures`` and sum the given ``CATCH_MEASURES`` for each group."""
        captures = self.captures(
            *group_keys, *(CATCH_MEASURES[name] for name in measures)
        )
        sum_exprs = (f"sum({CATCH_MEASURES[name]}) AS {name}" for name in measures)
        return captures.groupBy(*group_keys).agg(
            *exprs("count(*) AS captures", *sum_exprs)
        )

    def campaigns_with_catch(self, cards: DataFrame, *columns: str) -> DataFrame:
        """Return ``campaigns`` with their id, ``catch_by`` totals and the columns of ``cards``."""
        campaigns = self.campaigns("campagne_id", "carte_id", *columns)
        catch_totals = self.catch_by(("campagne_id",), *CATCH_MEASURES)
        return self.with_cards(
            campaigns.join(catch_totals, "campagne_id", "left"), cards
        )

    def species_catch(self) -> DataFrame:
        """Return catch totals per campaign id and species.

        Includes ``espece_key``, ``date_debut`` and ``capitaine_id``.
        """
        catch_totals = self.catch_by(("campagne_id", *SPECIES.natural), *CATCH_MEASURES)
        campaigns = self.captained_campaigns("campagne_id", "date_debut")
        joined = lookup(
            catch_totals.where("campagne_id IS NOT NULL"), campaigns, "campagne_id"
        )
        return lookup(joined, self.species(keyed=True), *SPECIES.natural)

    def species_totals(self, columns: Sequence[str], **aggregates: str) -> DataFrame:
        """Return partial aggregates of capture ``columns`` by species, with the species name."""
        agg_exprs = exprs(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        by_product = self.captures(*SPECIES.natural, *columns).groupBy(*SPECIES.natural)
        return lookup(by_product.agg(*agg_exprs), self.species(), *SPECIES.natural)

    def zone_lots(self) -> DataFrame:
        """Return one row per ``lot`` and zone, where a lot groups captures with the same zones.

        Captures without zones are excluded. ``captures`` and ``weight`` are totals for the whole
        lot; ``label`` and ``facteur`` are per zone.
        """
        shares = self.zone_shares("capture_id", CATCH_MEASURES["weight"])
        return lookup(shares, self.zone_labels(), "zone_peche_id").selectExpr(
            "capture_id AS lot",
            "1 AS captures",
            f"{CATCH_MEASURES['weight']} AS weight",
            "label",
            "facteur",
        )

    def dated_catch(self, *measures: str) -> DataFrame:
        """Return ``catch_by`` subtotals per campaign, with the campaign's ``date_debut``.

        Captures are aggregated to one row per campaign before the join to avoid skew.
        """
        start_dates = self.campaigns("campagne_id", "date_debut")
        return self.catch_by(("campagne_id",), *measures).join(
            start_dates, "campagne_id", "left"
        )
