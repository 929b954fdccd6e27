"""The four fact tables and two bridge tables.

Dimension lookups never drop rows: unmatched rows get the key -1. Facts store the natural key
alongside each surrogate key; it is null for the unknown member.

The vessel is always the one *licensed* on the card, which may differ from the one that sailed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.functions.dates import date_key
from creelhouse.functions.sql import literals
from creelhouse.operators.lookup import lookup
from creelhouse.operators.records import Records
from creelhouse.operators.salting import salted_lookup, will_be_broadcast
from creelhouse.sources.schemas import FEE_TYPES
from creelhouse.warehouse import conform
from creelhouse.warehouse.conform import (
    CAMPAIGN_MEASURES,
    CAPTURE_MEASURES,
    CARD_MEASURES,
)
from creelhouse.warehouse.dimensions import (
    CARD,
    COMMUNE,
    FISHERY,
    PERSON,
    SPECIES,
    TECHNIQUE,
    UNKNOWN_KEY,
    VESSEL,
    ZONE,
)

_CARD_KEY_COLUMNS = ("carte_key", "navire_key", "carte_id", "navire_id")


def add_card_keys(
    cards: DataFrame, card_keys: DataFrame, vessel_keys: DataFrame
) -> DataFrame:
    """Add the card and vessel surrogate keys, which campaigns inherit from their card."""
    return add_vessel_keys(CARD.attach(cards, card_keys), vessel_keys)


def add_vessel_keys(cards: DataFrame, vessel_keys: DataFrame) -> DataFrame:
    """Add the licensed vessel's surrogate key to each card and null out unmatched vessel IDs."""
    keyed = VESSEL.attach(cards, vessel_keys)
    return keyed.withColumn("navire_id", F.expr("IF(navire_key > 0, navire_id, NULL)"))


def enrich_campaigns(campaigns: Records, keyed_cards: DataFrame) -> DataFrame:
    """Add card, vessel and start date keys to cleaned campaigns. Captures and fees inherit them."""
    lookup_df = keyed_cards.selectExpr(*_CARD_KEY_COLUMNS)
    joined = salted_lookup(campaigns.once(), lookup_df, "carte_id", campaigns.frame)
    return joined.fillna(UNKNOWN_KEY, ["carte_key", "navire_key"]).selectExpr(
        "* EXCEPT (carte_id)",
        "IF(carte_key > 0, carte_id, NULL) AS carte_id",
        f"{date_key('date_debut')} AS temps_debut_key",
    )


def add_campaign_attributes(
    records: Records,
    keyed_campaigns: DataFrame,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the campaign's card, vessel and start date keys to captures or fee lines.

    If the data is skewed by campaign, pass a plain scan as ``skewed_like`` to detect the hot keys
    for a salted join.
    """
    lookup_df = keyed_campaigns.selectExpr(
        "campagne_id", *_CARD_KEY_COLUMNS, "temps_debut_key"
    )
    if skewed_like is not None:
        joined = salted_lookup(records.once(), lookup_df, "campagne_id", skewed_like)
    else:
        joined = lookup(records.once(), lookup_df, "campagne_id")
    return joined.fillna(UNKNOWN_KEY, ["carte_key", "navire_key", "temps_debut_key"])


def fact_card(
    cards: Records,
    card_keys: DataFrame,
    vessel_keys: DataFrame,
    person_keys: DataFrame,
    commune_keys: DataFrame,
) -> DataFrame:
    """Build the card fact table, with one row per card.

    Card amounts are totals of their campaigns, so adding the two together would double count.
    """
    natural_keys = ("capitaine_id", "patron_pecheur_id", "navire_id", "commune")
    df = conform.cards(cards).once(
        "carte_id", "date_delivrance", *natural_keys, *CARD_MEASURES
    )
    df = COMMUNE.attach(add_card_keys(df, card_keys, vessel_keys), commune_keys)
    for id_col, key_col in (
        ("capitaine_id", "capitaine_key"),
        ("patron_pecheur_id", "patron_key"),
    ):
        df = PERSON.attach(df, person_keys, personne_id=id_col, personne_key=key_col)
    return df.selectExpr(
        "carte_id",
        "carte_key",
        f"{date_key('date_delivrance')} AS temps_key",
        "capitaine_key",
        "patron_key",
        "navire_key",
        "commune_key",
        *natural_keys,
        *CARD_MEASURES,
    )


def fact_campaign(campaigns: Records, keyed_cards: DataFrame) -> DataFrame:
    """Build the campaign fact table, with one row per campaign and amounts as declared."""
    return enrich_campaigns(conform.campaigns(campaigns), keyed_cards).selectExpr(
        "campagne_id",
        *_CARD_KEY_COLUMNS,
        "temps_debut_key",
        f"{date_key('date_fin')} AS temps_fin_key",
        "duree_jours",
        *CAMPAIGN_MEASURES,
    )


def fact_capture(
    captures: Records,
    keyed_campaigns: DataFrame,
    species_keys: DataFrame,
    technique_keys: DataFrame,
) -> DataFrame:
    """Build the capture fact table, with one row per capture.

    Zones are in a bridge table because joining them here would fan out rows and inflate weights.
    """

    def add_dim_keys(df: DataFrame) -> DataFrame:
        return TECHNIQUE.attach(SPECIES.attach(df, species_keys), technique_keys)

    cleaned = conform.captures(captures)
    dimensions = (species_keys, technique_keys)
    if will_be_broadcast(keyed_campaigns) or not all(
        map(will_be_broadcast, dimensions)
    ):
        df = add_dim_keys(
            add_campaign_attributes(cleaned, keyed_campaigns, skewed_like=cleaned.frame)
        )
    else:
        # Strings dominate the row size, so shuffle only their surrogate keys in the campaign join.
        compact_df = TECHNIQUE.abbreviate(
            SPECIES.abbreviate(add_dim_keys(cleaned.once()))
        )
        deduplicated = Records(compact_df, cleaned.key, has_copies=False)
        df = add_campaign_attributes(
            deduplicated, keyed_campaigns, skewed_like=cleaned.frame
        )
        df = TECHNIQUE.spell_out(SPECIES.spell_out(df, species_keys), technique_keys)
    return df.selectExpr(
        "capture_id",
        "campagne_id",
        "carte_key",
        "navire_key",
        "temps_debut_key AS temps_key",
        "espece_key",
        "technique_key",
        "carte_id",
        "navire_id",
        *SPECIES.natural,
        *TECHNIQUE.natural,
        *CAPTURE_MEASURES,
    )


def refresh_capture_keys(fact_df: DataFrame, keyed_campaigns: DataFrame) -> DataFrame:
    """Update capture fact rows with their campaign's current card, vessel and date keys."""
    base = Records(
        fact_df.drop(*_CARD_KEY_COLUMNS, "temps_key"), ("capture_id",), has_copies=False
    )
    refreshed = add_campaign_attributes(base, keyed_campaigns, skewed_like=base.frame)
    return refreshed.withColumnRenamed("temps_debut_key", "temps_key").select(
        fact_df.columns
    )


def add_fee_labels(fee_lines: DataFrame, fee_types: DataFrame) -> DataFrame:
    """Add the fee type's label as ``nature_frais``, dropping lines with an unlisted type.

    Only the 13 fields of a fee object can match, which bounds the broadcast size.
    """
    labels = fee_types.where(f"frais_id IN ({literals(FEE_TYPES)})")
    labelled = fee_lines.join(F.broadcast(labels), "frais_id")
    return labelled.withColumnRenamed("libelle", "nature_frais")


def fact_fee(keyed_fee_lines: DataFrame, fee_types: DataFrame) -> DataFrame:
    """Build the fee fact table, with one row per campaign and fee type.

    Fees exclude wages, so they do not add up to the campaign's total expense.
    """
    return add_fee_labels(keyed_fee_lines, fee_types).selectExpr(
        "campagne_id",
        "frais_id",
        "nature_frais",
        "carte_key",
        "navire_key",
        "temps_debut_key AS temps_key",
        "carte_id",
        "navire_id",
        "montant",
    )


def bridge_capture_zone(capture_zones: DataFrame, zone_keys: DataFrame) -> DataFrame:
    """Build the bridge table with one row per capture and zone.

    ``capture_zones`` must include each capture's ``nb_zones``. Multiply a measure by the
    allocation factor ``facteur`` to avoid double counting when aggregating by zone.
    """
    return ZONE.attach(capture_zones, zone_keys).selectExpr(
        "capture_id",
        "zone_peche_id",
        "zone_key",
        "nb_zones",
        "1D / nb_zones AS facteur",
    )


def bridge_card_fishery(
    card_fisheries: Records, card_keys: DataFrame, fishery_keys: DataFrame
) -> DataFrame:
    """Build the bridge table with one row per card and special fishery it authorises."""
    pairs = card_fisheries.once("carte_id", "code")
    return FISHERY.attach(CARD.attach(pairs, card_keys), fishery_keys)
