"""Write register folders from plain Python rows. Omitted values default to null."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from creelhouse.sources import schemas

Row = Mapping[str, Any]

TABLES = {
    "vessels": (schemas.VESSELS.name, schemas.VESSELS.columns),
    "cards": (schemas.CARDS.name, schemas.CARDS.columns),
    "campaigns": (schemas.CAMPAIGNS.name, schemas.CAMPAIGNS.columns),
    "captures": (schemas.CAPTURES.name, schemas.CAPTURES.columns),
    "cells": (schemas.CELLS.name, schemas.CELLS.columns),
    "fee_types": (schemas.FEE_TYPE_TABLE, schemas.FEE_TYPE_COLUMNS),
    "pages": (schemas.PAGE_TABLE, schemas.PAGE_COLUMNS),
    "deliveries": ("campagne_maj", schemas.DELIVERY_COLUMNS),
    "vessel_archive": ("navire_archive", schemas.VESSEL_ARCHIVE_COLUMNS),
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(18,8)": pa.decimal128(18, 8),
}
_ARROW_TYPES |= {
    dataset.columns[dataset.nested]: pa.list_(
        pa.struct(
            {
                name: _ARROW_TYPES[data_type]
                for name, data_type in dataset.element.items()
            }
        )
    )
    for dataset in schemas.DATASETS
    if dataset.nested
}


def write_rows(path: Path, columns: Mapping[str, str], rows: Sequence[Row]) -> None:
    unknown_columns = {name for row in rows for name in row} - set(columns)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_register(folder: Path, **tables: Sequence[Row]) -> str:
    """Write all register tables. Omitted tables are empty, except fee types, which use defaults."""
    fee_types = [
        {"frais_id": name, "libelle": label}
        for name, label in schemas.FEE_TYPES.items()
    ]
    for table, rows in (
        dict.fromkeys(TABLES, []) | {"fee_types": fee_types} | tables
    ).items():
        name, columns = TABLES[table]
        write_rows(folder / f"{name}.parquet", columns, rows)
    return str(folder)


def page(
    dataset: str, page_no: int, data: Any, cursor: Any = None, **columns: Any
) -> Row:
    """Build a page log row, with ``hasNextPage`` set to true if a cursor is given."""
    body = {
        "data": data,
        "hasNextPage": cursor is not None,
        "paramsNextPageQuery": cursor,
    }
    return {
        "portal_id": 1,
        "snapshot_id": "s1",
        "dataset": dataset,
        "page_no": page_no,
        "fetched_at": datetime(2026, 7, 1, 8),
        "http_status": 200,
        "body": json.dumps(body),
        **columns,
    }


def make_download(records: Mapping[str, list], **columns: Any) -> list[Row]:
    """Build a complete download with one page per dataset."""
    return [
        page(d.name, 1, records.get(d.name, []), **columns) for d in schemas.DATASETS
    ]
