"""Test that incremental loads match full loads regardless of batching, with few rewrites."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from creelhouse.history.downloads import apply_downloads
from creelhouse.sources.register import SourceCatalog
from creelhouse.sources.schemas import (
    CAMPAIGNS,
    CAPTURES,
    DATASETS,
    FEE_TYPE_TABLE,
    PAGE_TABLE,
    VESSELS,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import InjectedFailure, failing_after, read_all_files
from tests.support.registers import make_download, page


def get_bucket_versions(version):
    return {name: entry.buckets for name, entry in version.tables.items()}


def comparable(value):
    """Normalize a JSON value so that booleans do not compare equal to numbers."""
    if isinstance(value, dict):
        return {name: comparable(child) for name, child in value.items()}
    if isinstance(value, list):
        return list(map(comparable, value))
    return (value,) if isinstance(value, bool) else value


def extract_first_records(pages):
    """Return the comparison values of the first record per dataset and ID in a download."""
    records = {}
    for dataset in DATASETS:
        bodies = sorted(
            {(p["page_no"], p["body"]) for p in pages if p["dataset"] == dataset.name}
        )
        id_type = str if dataset.flat[dataset.id] == "STRING" else int
        for record in (
            record for _, body in bodies for record in json.loads(body)["data"]
        ):
            if isinstance(record, dict) and type(record.get(dataset.id)) is id_type:
                values = (
                    record.get(name) for name in dataset.columns if name != "row_hash"
                )
                content = [
                    None if value == [] else comparable(value) for value in values
                ]
                records.setdefault((dataset.name, str(record[dataset.id])), content)
    return records


def test_journal_compares_json_values_and_rerun_is_idempotent(spark, register, target):
    weight_col = "capture_poids_entier_total"
    zones_col = "capture_zone_details"
    versions = [
        f'{{"capture_id": "a", "{weight_col}": 15000000, "{zones_col}": []}}',
        f'{{"{weight_col}": 1.5e7, "capture_id": "a", "row_hash": "x", "extra": 1, "{zones_col}": null}}',
        f'{{"capture_id": "a", "{weight_col}": "15000000", "{zones_col}": [{{"zone_peche_id": "z"}}]}}',
        "7",
        '{"capture_id": "a"}, {"capture_id": "a", "capture_nombre": 1}',
    ]
    page_log = []
    for week, records in enumerate(versions):
        metadata = {
            "snapshot_id": f"s{week}",
            "fetched_at": datetime(2026, 7, week + 1),
        }
        page_log += [
            row
            for row in make_download({}, **metadata)
            if row["dataset"] != CAPTURES.name
        ]
        page_log.append(
            page(CAPTURES.name, 1, [], body=f'{{"data": [{records}]}}', **metadata)
        )
    source = SourceCatalog(spark, register(pages=page_log))
    pages = source.pages()
    fee_types = source.fee_types()

    first_load = apply_downloads(pages.where("snapshot_id <= 's2'"), fee_types, target)
    assert first_load["capture_zone"].count() == 1
    files_before = read_all_files(target.path)
    with pytest.raises(InjectedFailure):
        apply_downloads(pages, fee_types, failing_after("holdings", target))
    assert read_all_files(target.path) == files_before

    second_load = apply_downloads(pages, fee_types, target)
    rerun = apply_downloads(pages, fee_types, target)
    changes = [("s0", "new"), ("s2", "modified"), ("s3", "removed"), ("s4", "new")]
    assert_same_rows(
        rerun["journal"].select("snapshot_id", "change_kind").collect(), changes
    )
    stored = rerun[CAPTURES.name].select(
        "capture_nombre", "snapshot_id", "integrated_at"
    )
    assert stored.collect() == [(None, "s4", datetime(2026, 7, 5))]
    assert rerun["capture_zone"].isEmpty()
    assert rerun["quarantine"].select("reason", "content").collect() == [
        ("not_object", "7")
    ]
    assert get_bucket_versions(rerun) == get_bucket_versions(second_load)
