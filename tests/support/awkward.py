"""Generate a small register in which nearly every value is an edge case for some rule.

All data is synthetic, including the garbled strings and the placeholder API key.
Amounts are multiples of 60 or 0.25, so ties and thresholds do not depend on rounding.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    CARDS,
    CELLS,
    DATASETS,
    FEE_TYPES,
    VESSELS,
    Dataset,
)
from tests.support.registers import Row, page

FAKE_API_KEY = "made-up-key-0000"

_ROW_COUNTS = {VESSELS: 40, CARDS: 160, CAMPAIGNS: 300, CAPTURES: 600, CELLS: 30}


def _ids(dataset: Dataset) -> list:
    if dataset is CELLS:
        return list(range(-1, _ROW_COUNTS[CELLS]))
    return [
        "",
        " ",
        *(f"{dataset.name[:3]}{number}" for number in range(_ROW_COUNTS[dataset])),
    ]


def _parse_dates(*days: str) -> list[date]:
    return [date.fromisoformat(day) for day in days]


_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "é",
    "e\u0301",
    "～",
    "🐟",
    "Inconnu",
    "Inconnue",
    "Non renseigné",
]
_TEXTS += ["🐟" * size + suffix for size in (60, 200, 400) for suffix in "xy"]
_TEXTS += [
    '{"a": 1}',
    "[1]",
    "[no",
    'say "hi";\r\nthere\\',
    "<b>&",
    " 900 kg ",
    "1000 kg",
]
_DAYS = _parse_dates(
    *(
        "0001-01-01",
        "1989-12-31",
        "1990-01-01",
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
    ),
    *(
        "2025-06-30",
        "2025-07-01",
        "2026-01-01",
        "2026-06-23",
        "2026-06-27",
        "2026-06-29",
    ),
    *(
        "2026-06-30",
        "2026-07-01",
        "2026-09-15",
        "2050-12-31",
        "2051-01-01",
        "9999-12-31",
    ),
)
_VALUES_BY_TYPE = {
    "STRING": _TEXTS,
    "DOUBLE": [0.0, -1.0, 0.25, 1.0, 2.0, 4.0, 4.25, 6.0, 10.0, 15.0, 1200.0],
    "INT": [-1, 0, 3],
    "BOOLEAN": [True, False],
    "DATE": _DAYS,
    "DECIMAL(18,8)": [Decimal(0), Decimal("0.00000001"), Decimal("19.78765411")],
}
_PERSON_IDS = ["", "～", "🐟", *(f"p{number}" for number in range(60))]
_ZONES = ["", "z1", "Z1", "z2", "z3", "z4", "z5"]
_AMOUNTS = [-50000.25, -50000.0, -1.0, 0.0, 1.0, 1.25, 50000.0, 100000.0, 200000.0]
# Candidate values for columns and nested fields, keyed by name suffix.
_VALUES_BY_COLUMN = {
    "capitaine_id": _PERSON_IDS[:25],
    "patron_pecheur_id": _PERSON_IDS[:3] + _PERSON_IDS[20:] + [None] * 60,
    "_navire_id": [*_ids(VESSELS), "lost", "gone"],
    "_carte_id": [*_ids(CARDS)[:80], "lost", "gone"] + _ids(CARDS)[2:3] * 30,
    "_campagne_id": [*_ids(CAMPAIGNS)[:150], "lost", "gone"]
    + _ids(CAMPAIGNS)[2:3] * 60,
    "_commune": [
        "",
        "  ",
        "Anse",
        " Anse ",
        "ANSE",
        "\tAnse",
        "Non renseignée",
        "🐟" * 101,
    ],
    "_sexe": ["", "Féminin", "\u00a0f", "Inconnu", "F", None, None],
    "_naissance": _parse_dates(
        "1800-01-01", "1899-12-31", "1966-12-31", "1981-01-01", "1997-01-01"
    )
    * 3
    + _parse_dates("2026-06-30", "2026-07-01", "2031-01-01"),
    "carte_annee": ["2026", "\u00a02026\n", " 2025"] * 5
    + ["2024", "2027", "02026", "0", "", "2025/2026", "+2023", "٢٠٢٦", "9" * 30],
    "_statut": [None] * 8 + ["", "Retirée"],
    "carte_type": [
        "Côtière",
        "CÃ´tiÃ¨re",
        "Ctire",
        "C\nti\nre",
        "Cotiere\n",
        "Haut",
        "Harire",
    ],
    "_construction": [
        "1949",
        "1950",
        " +1996 ",
        "1997",
        "2026",
        "2027",
        "-5",
        "",
        "12.5",
        "1e3",
    ]
    + ["2000\n", "\t2000", "٢٠٠٠", "2147483648", "0000000000002001"],
    "_recette": _AMOUNTS,
    "_depense": _AMOUNTS,
    "_benefice": _AMOUNTS,
    "_entier_total": [-60.0, 0.0, 60.0, 120.0, 600.0],
    "code": ["", "E1", "e1", "E1 ", "E2", "E3", "E4", "E5"],
    "zone_peche_id": _ZONES,
    "label": [None] * 40 + ["Lagon", "Zone inconnue"],
    "usage": ["Principale", "Principale", "principale", "Principale ", "x" * 201],
    "id": [f"engine{number}" for number in range(5)],
}

INVALID_VALUES = [
    None,
    True,
    7,
    2.5,
    "",
    "12",
    "-2.5",
    "1e3",
    "+1",
    "1.",
    "12\n",
    " 1",
    "١",
    "[]",
]
INVALID_VALUES += [
    "2026-02-30",
    "2026-1-5",
    "2026-01-05\n",
    "2026-01-05T00:00",
    "2026-01-05",
]
INVALID_VALUES += [{}, {"a": 1}, [], [None], [{}, {}], [{}, "x"], [[]]]
_BAD_BODIES = [None, "", "<html>", '{"data": [', "[]", "null", '"x"', '{"data": {}}']
_BAD_BODIES += [
    '{"data": []} x',
    '{"data": []}}',
    '{"Data": []}',
    '{"data": "[]"}',
    "{'data': []}",
]
_BAD_BODIES += ['{"data": [], "hasNextPage": "true"}', '{"data": [], "hasNextPage": 1}']
_BAD_BODIES += [f'{{"paramsNextPageQuery": {{"apiKey": "{FAKE_API_KEY}"}}, "data": [']
_BAD_CURSORS = [{}, "next", [1], {"apiKey": FAKE_API_KEY}, {"at": 1, "of": "x"}]
_BAD_CURSORS += [{"at": "1", "of": "x"}, {"APIKEY": None, "～": [1], "🐟": {}}]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value: Any) -> Any:
        return None if self.chance(0.12) else value

    def values(self, columns: Mapping[str, str]) -> dict[str, Any]:
        def sample_value(name: str, data_type: str) -> Any:
            matching_pools = (
                pool
                for suffix, pool in _VALUES_BY_COLUMN.items()
                if name.endswith(suffix)
            )
            pool = next(matching_pools, None) or _VALUES_BY_TYPE[data_type]
            return self.or_null(self.random.choice(pool))

        return {
            name: sample_value(name, data_type) for name, data_type in columns.items()
        }

    def record(self, dataset: Dataset, record_id: Any) -> dict[str, Any]:
        record = self.values(dataset.flat) | {dataset.id: record_id}
        if dataset.nested:
            size = self.random.choice(
                [0, 1, 1, 1, 1, 2] if dataset is CAMPAIGNS else range(5)
            )
            items = [self.or_null(self.values(dataset.element)) for _ in range(size)]
            record[dataset.nested] = self.or_null(items)
        return record

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[3:4] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def variant_of(self, dataset: Dataset, record: Row) -> dict[str, Any]:
        """Copy a record, resampling its hash and at most one other column.

        An empty nested list is randomly represented as null or ``[]``.
        """
        changed_columns = self.random.sample(
            list(dataset.columns), self.random.randint(0, 1)
        )
        resampled = self.record(dataset, record[dataset.id])
        variant = {
            **record,
            **{name: resampled[name] for name in ["row_hash", *changed_columns]},
        }
        return variant | {
            dataset.nested: variant[dataset.nested] or self.random.choice([None, []])
        }

    def deliveries(self, campaigns: list[Row]) -> list[Row]:
        candidates = campaigns[:80] + [
            self.record(CAMPAIGNS, f"new{number}") for number in range(9)
        ]
        start = datetime(2026, 10, 1)
        return [
            self.variant_of(CAMPAIGNS, self.random.choice(candidates))
            | {
                "delivery_id": delivery_id,
                "extracted_at": start + timedelta(days=self.random.randrange(3)),
                "received_at": start + timedelta(hours=self.random.randrange(300)),
            }
            for delivery_id in range(-5, 200)
        ]

    def archive(self, vessels: list[Row]) -> list[Row]:
        return [
            self.variant_of(VESSELS, vessel) | {"snapshot_id": f"s{number}"}
            for vessel in [*vessels, self.record(VESSELS, "sunk")]
            for number in range(5)
            if self.chance(0.8)
        ]

    def raw_record(self, dataset: Dataset) -> Any:
        if self.chance(0.05):
            return self.random.choice(INVALID_VALUES)
        record = self.record(dataset, self.random.choice(_ids(dataset)[:40]))
        for name in [*record, dataset.id.upper(), "extra.field"]:
            if self.chance(0.08):
                record[name] = self.random.choice(INVALID_VALUES)
            elif self.chance(0.04):
                record.pop(name, None)
        return json.loads(json.dumps(record, default=str))

    def chain(
        self, dataset: Dataset, inject_faults: bool, **metadata: Any
    ) -> list[Row]:
        pages, page_count = [], self.random.randint(1, 4)
        for page_no in range(1, page_count + 1):
            cursor = (
                {"of": "x", "apiKey": FAKE_API_KEY, "at": page_no}
                if page_no < page_count
                else None
            )
            data = [self.raw_record(dataset) for _ in range(self.random.randrange(6))]
            faults = [
                {"body": self.random.choice(_BAD_BODIES)},
                {"http_status": self.random.choice([None, 399, 400, 503])},
                {"cursor": self.random.choice(_BAD_CURSORS)},
                {"page_no": -page_no},
            ]
            fault = (
                self.random.choice(faults) if inject_faults and self.chance(0.5) else {}
            )
            page_kwargs = {"page_no": page_no, "cursor": cursor, **metadata, **fault}
            pages.append(page(dataset.name, data=data, **page_kwargs))
        return pages

    def pages(self) -> list[Row]:
        pages = [page("unheard_of", 1, [{"a": 1}, 5], portal_id=2, snapshot_id="s09")]
        for portal in range(5):
            for week in range(10):
                inject_faults = portal == 0 or self.chance(0.2)
                metadata = {
                    "portal_id": portal,
                    "snapshot_id": f"s{week:02d}",
                    "fetched_at": datetime(2026, 7, 1 + week // 4, week),
                }
                pages += [
                    row
                    for d in DATASETS
                    for row in self.chain(d, inject_faults, **metadata)
                ]
        return pages


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate shuffled rows for every register table, including many exact duplicates."""
    generator = _EdgeCaseGenerator(seed)
    records = {
        d: [generator.record(d, record_id) for record_id in _ids(d)] for d in DATASETS
    }
    tables = {
        "vessels": records[VESSELS],
        "cards": records[CARDS],
        "campaigns": records[CAMPAIGNS],
        "captures": records[CAPTURES],
        "cells": records[CELLS],
        "pages": generator.pages(),
        "deliveries": generator.deliveries(records[CAMPAIGNS]),
        "vessel_archive": generator.archive(records[VESSELS]),
    }
    # Omit one fee type from the lookup table and add one that never occurs in the data.
    fee_labels = {**dict(list(FEE_TYPES.items())[1:]), "unused": "Jamais vu"}
    fee_types = [
        {"frais_id": name, "libelle": label} for name, label in fee_labels.items()
    ]
    tables_with_duplicates = {
        name: generator.with_copies(rows) for name, rows in tables.items()
    }
    return tables_with_duplicates | {"fee_types": fee_types}
