"""Flatten the nested arrays of source records into child tables.

Each parent row is processed independently, so flattening itself never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from creelhouse.functions.lists import distinct_values
from creelhouse.operators.records import Records
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    FEE_TYPES,
    VESSELS,
    Dataset,
)

FEE_TABLE = "campagne_frais"


@dataclass(frozen=True)
class KeyedList:
    """A nested array flattened into ``table``, with one row per parent and distinct non-null key.

    ``key`` is the output column name for an element's first field. Elements are deduplicated by
    key, keeping the first, or the greatest if ``greatest_wins`` is set. If ``ranked`` is set, the
    table includes each element's 1-based array position as ``rang``.
    """

    table: str
    parent: Dataset
    key: str
    greatest_wins: bool = False
    ranked: bool = False

    @property
    def keys(self) -> str:
        """SQL expression for the array of a parent's element keys."""
        return f"{self.parent.nested}.{next(iter(self.parent.element))}"

    @property
    def size(self) -> str:
        """SQL expression for the number of child rows a parent produces."""
        return f"array_size({distinct_values(self.keys)})"

    def elements(self, parents: Records) -> DataFrame:
        """Explode all elements and add a rejection ``reason``, which is null for valid ones."""
        array_col = self.parent.nested
        parent_id = self.parent.id
        key_field, *other_fields = self.parent.element
        non_empty = parents.frame.where(f"size({array_col}) > 0")
        if self.greatest_wins:
            non_empty = non_empty.selectExpr(
                parent_id, f"sort_array({array_col}, false) AS {array_col}"
            )
        exploded = non_empty.selectExpr(
            parent_id, array_col, f"{self.keys} AS keys"
        ).selectExpr(parent_id, "keys", f"posexplode({array_col}) AS (index, item)")
        return exploded.selectExpr(
            parent_id,
            f"item.{key_field} AS {self.key}",
            *(f"item.{field} AS {field}" for field in other_fields),
            *(["index + 1 AS rang"] if self.ranked else []),
            f"""CASE WHEN item.{key_field} IS NULL THEN 'missing_key'
                     WHEN array_position(keys, item.{key_field}) <= index THEN 'repeated_key'
                END AS reason""",
        )

    def rows(self, parents: Records) -> Records:
        valid_rows = self.elements(parents).where("reason IS NULL").drop("reason")
        return parents.children(valid_rows, self.key)


ENGINES = KeyedList("navire_moteur", VESSELS, "moteur_id", ranked=True)
FISHERIES = KeyedList("carte_pecherie_specifique", CARDS, "code")
ZONES = KeyedList("capture_zone", CAPTURES, "zone_peche_id", greatest_wins=True)
KEYED_LISTS = (ENGINES, FISHERIES, ZONES)
CHILD_TABLES = {
    CAMPAIGNS: FEE_TABLE,
    **{child.parent: child.table for child in KEYED_LISTS},
}


def fee_amount(fee_type: str) -> str:
    """Return SQL for a campaign's ``fee_type`` amount.

    Multiple fee objects are ambiguous, so the amount is null unless there is exactly one.
    """
    return f"IF(array_size({CAMPAIGNS.nested}) = 1, {CAMPAIGNS.nested}[0].{fee_type}, NULL)"


FEE_AMOUNTS = tuple(f"{fee_amount(fee_type)} AS {fee_type}" for fee_type in FEE_TYPES)


def unpivot_fees(wide_fees: DataFrame) -> DataFrame:
    """Unpivot fee columns into ``frais_id`` and ``montant``, dropping nulls but keeping zeros."""
    id_columns = (name for name in wide_fees.columns if name not in FEE_TYPES)
    stack_args = ", ".join(f"'{fee_type}', {fee_type}" for fee_type in FEE_TYPES)
    unpivoted = wide_fees.selectExpr(
        *id_columns, f"stack({len(FEE_TYPES)}, {stack_args}) AS (frais_id, montant)"
    )
    return unpivoted.where("montant IS NOT NULL")


def fee_lines(campaigns: Records) -> DataFrame:
    """Return one row per campaign and fee type, deduplicating campaigns before the unpivot."""
    return unpivot_fees(campaigns.derive(*FEE_AMOUNTS).once())


def build_child_rows(dataset: Dataset, records: Records) -> DataFrame:
    """Build the child table rows for a dataset that has a nested array."""
    if dataset is CAMPAIGNS:
        return fee_lines(records)
    (child,) = (child for child in KEYED_LISTS if child.parent is dataset)
    return child.rows(records).once()


def find_ambiguous_fee_lists(campaigns: Records) -> DataFrame:
    """Return the id and fee array of each campaign that has multiple fee objects."""
    ambiguous = campaigns.where(f"array_size({CAMPAIGNS.nested}) > 1")
    return ambiguous.once(CAMPAIGNS.id, CAMPAIGNS.nested)


def find_ambiguous_fee_lines(campaigns: Records) -> DataFrame:
    """Return the ambiguous amounts that ``fee_lines`` excludes."""
    wide_fees = find_ambiguous_fee_lists(campaigns).selectExpr(
        CAMPAIGNS.id, f"inline({CAMPAIGNS.nested})"
    )
    return unpivot_fees(wide_fees)
