"""The 11 dimension tables: cleaned members, dense surrogate keys and an unknown member (-1)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creelhouse.functions import dates
from creelhouse.functions.sql import Value, literal
from creelhouse.operators.lookup import lookup
from creelhouse.operators.numbering import add_surrogate_keys
from creelhouse.operators.records import Records
from creelhouse.operators.reshape import literal_table, union_all
from creelhouse.warehouse import conform
from creelhouse.warehouse.conform import (
    NO_COMMUNE,
    UNKNOWN,
    UNKNOWN_FEMININE,
    UNKNOWN_ZONE,
)

UNKNOWN_KEY = -1


@dataclass(frozen=True)
class Dimension:
    """A dimension's surrogate ``key``, ``natural`` key columns and ``unknown`` member values."""

    key: str
    natural: tuple[str, ...]
    unknown: Mapping[str, Value] = field(default_factory=dict)

    def number(self, members: DataFrame) -> DataFrame:
        """Assign deterministic surrogate keys that depend only on the set of natural keys."""
        return add_surrogate_keys(members, self.key, self.natural)

    def with_unknown(self, dim_df: DataFrame) -> DataFrame:
        member = {self.key: UNKNOWN_KEY, **self.unknown}
        unknown_df = literal_table(dim_df.sparkSession, list(member), [member.values()])
        return union_all([dim_df, unknown_df])

    def table(self, members: DataFrame) -> DataFrame:
        return self.with_unknown(self.number(members))

    def members(self, dim_df: DataFrame) -> DataFrame:
        """Filter out the unknown member so that real data cannot match its placeholder labels."""
        return dim_df.where(f"{self.key} != {UNKNOWN_KEY}")

    def attach(self, df: DataFrame, dim_df: DataFrame, **aliases: str) -> DataFrame:
        """Look up each row's surrogate key, defaulting to -1 when there is no match.

        ``aliases`` renames the columns of a role-playing dimension, which a fact references more
        than once.
        """
        key, *natural_key = (
            aliases.get(name, name) for name in (self.key, *self.natural)
        )
        keys_df = (
            self.members(dim_df)
            .selectExpr(self.key, *self.natural)
            .toDF(key, *natural_key)
        )
        joined = lookup(df, keys_df, *natural_key)
        return joined.withColumn(key, F.expr(f"coalesce({key}, {UNKNOWN_KEY})"))

    def abbreviate(self, df: DataFrame) -> DataFrame:
        """Null out the natural key of rows with a known surrogate key, to reduce shuffle size."""
        is_unknown = F.col(self.key) == UNKNOWN_KEY
        return df.withColumns(
            {name: F.when(is_unknown, F.col(name)) for name in self.natural}
        )

    def spell_out(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Restore the natural key columns that ``abbreviate`` set to null."""
        member_expr = f"struct({', '.join(self.natural)}) AS _member"
        joined = lookup(
            df, self.members(dim_df).selectExpr(self.key, member_expr), self.key
        )
        restored_columns = {
            name: F.coalesce(name, f"_member.{name}") for name in self.natural
        }
        return joined.withColumns(restored_columns).drop("_member")


DAY = Dimension(
    "temps_key",
    ("date_id",),
    dict.fromkeys(("libelle_mois", "jour_semaine", "saison"), dates.UNKNOWN_PERIOD),
)
COMMUNE = Dimension(
    "commune_key", ("commune",), {"commune": NO_COMMUNE, "is_unknown": True}
)
PERSON = Dimension(
    "personne_key",
    ("personne_id",),
    {
        "commune": NO_COMMUNE,
        "sexe": UNKNOWN,
        "est_capitaine": False,
        "est_patron": False,
    },
)
CARD = Dimension(
    "carte_key", ("carte_id",), {"carte_type": UNKNOWN, "commune": NO_COMMUNE}
)
VESSEL = Dimension(
    "navire_key",
    ("navire_id",),
    {"tranche_longueur": UNKNOWN_FEMININE, "nb_moteurs": 0},
)
ENGINE = Dimension(
    "moteur_key",
    ("navire_id", "moteur_id"),
    {
        "navire_key": UNKNOWN_KEY,
        "usage_moteur": UNKNOWN,
        "marque": UNKNOWN_FEMININE,
        "carburant": UNKNOWN,
    },
)
SPECIES = Dimension(
    "espece_key",
    ("categorie_code", "produit"),
    {"categorie_nom": UNKNOWN_FEMININE, "produit": UNKNOWN},
)
TECHNIQUE = Dimension(
    "technique_key",
    ("technique", "transformation"),
    {
        "technique": UNKNOWN_FEMININE,
        "transformation": UNKNOWN_FEMININE,
        "is_unknown": True,
    },
)
ZONE = Dimension("zone_key", ("zone_peche_id",), {"label": UNKNOWN_ZONE})
CELL = Dimension("carroyage_key", ("carroyage_id",))
FISHERY = Dimension("pecherie_key", ("code",), {"nom": UNKNOWN_FEMININE})


def calendar_days(spark: SparkSession) -> DataFrame:
    """Generate a date spine with one ``date_id`` per day, including days with no activity."""
    days = spark.range((dates.LAST_DAY - dates.FIRST_DAY).days + 1, numPartitions=1)
    return days.selectExpr(f"date_add({literal(dates.FIRST_DAY)}, int(id)) AS date_id")


def dim_calendar(spark: SparkSession) -> DataFrame:
    days = calendar_days(spark).selectExpr(
        f"{dates.date_key('date_id')} AS temps_key",
        "date_id",
        "day(date_id) AS jour",
        "month(date_id) AS mois",
        "quarter(date_id) AS trimestre",
        "year(date_id) AS annee",
        f"{dates.month_name('date_id')} AS libelle_mois",
        f"{dates.weekday_name('date_id')} AS jour_semaine",
        f"{dates.season('date_id')} AS saison",
    )
    return DAY.with_unknown(days)


def dim_commune(cards: Records) -> DataFrame:
    return COMMUNE.table(conform.communes(cards).selectExpr("*", "false AS is_unknown"))


def dim_person(cards: Records) -> DataFrame:
    return PERSON.table(conform.persons(cards))


def dim_card(cards: Records) -> DataFrame:
    return CARD.table(conform.card_descriptions(cards).once())


def dim_vessel(vessels: Records, engine_count_expr: str) -> DataFrame:
    return VESSEL.table(conform.vessels(vessels, engine_count_expr).once())


def dim_engine(engines: Records, vessel_keys: DataFrame) -> DataFrame:
    """Build the engine dimension.

    Surrogate keys follow the order of each vessel's engine list, which determines its main engine.
    """
    keyed = add_surrogate_keys(
        conform.engines(engines).once(), ENGINE.key, ["navire_id"], ["rang"]
    )
    members = VESSEL.attach(keyed, vessel_keys).selectExpr(
        ENGINE.key, VESSEL.key, *ENGINE.natural, "usage_moteur", "marque", "carburant"
    )
    return ENGINE.with_unknown(members)


def dim_species(captures: Records) -> DataFrame:
    return SPECIES.table(conform.species(captures))


def dim_technique(captures: Records) -> DataFrame:
    return TECHNIQUE.table(
        conform.techniques(captures).selectExpr("*", "false AS is_unknown")
    )


def dim_zone(capture_zones: Records, cells: Records) -> DataFrame:
    zones = ZONE.number(conform.zone_labels(capture_zones))
    return ZONE.with_unknown(
        lookup(zones, conform.zone_extents(cells), "zone_peche_id")
    )


def dim_grid(cells: Records, zone_keys: DataFrame) -> DataFrame:
    """Build the grid dimension, the only one with no unknown member as no fact references it."""
    return ZONE.attach(CELL.number(conform.cells(cells).once()), zone_keys).selectExpr(
        "* EXCEPT (zone_peche_id, superficie_km2, zone_key)",
        "zone_peche_id AS zone_peche_id_associe",
        f"zone_key != {UNKNOWN_KEY} AS zone_known",
        "zone_key",
        "double(superficie_km2) AS superficie_km2",
    )


def dim_fishery(card_fisheries: Records) -> DataFrame:
    return FISHERY.table(conform.fisheries(card_fisheries))
