"""Read-only key integrity checks for a published warehouse and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.marts.build import MARTS
from creelhouse.operators.keys import key_controls
from creelhouse.storage.versions import Version
from creelhouse.warehouse.build import PRIMARY_KEYS

_DIMENSIONS = [table for table in PRIMARY_KEYS if table.startswith("DIM_")]

# Maps each foreign key column to its dimension, including role-playing dimensions.
DIMENSION_BY_KEY = {
    **{PRIMARY_KEYS[table][0]: table for table in _DIMENSIONS},
    "temps_debut_key": "DIM_TEMPS",
    "temps_fin_key": "DIM_TEMPS",
    "capitaine_key": "DIM_PERSONNE",
    "patron_key": "DIM_PERSONNE",
}


def audit_keys(warehouse: Version, marts: Version) -> DataFrame:
    """Report duplicate, null and orphaned keys in the four facts, two bridges and three marts."""
    tables = {name: warehouse[name] for name in PRIMARY_KEYS if name not in _DIMENSIONS}
    tables |= {name: marts[name] for name in MARTS}
    primary_keys = PRIMARY_KEYS | {name: mart.key for name, mart in MARTS.items()}
    dimension_keys = {
        column: warehouse[table].select(*PRIMARY_KEYS[table])
        for column, table in DIMENSION_BY_KEY.items()
    }
    return key_controls(tables, primary_keys, dimension_keys)
