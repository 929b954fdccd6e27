"""Incremental load of the operational data store from the changes between downloads.

In addition to the ten tables, the store maintains

- ``portals``: the last applied download of each portal,
- ``holdings``: the records of that download, each with a digest of its content,
- ``journal``: a change log of the new, modified and removed records in each download,
- ``quarantine``: the malformed elements of the applied downloads.

All new downloads are compared in a single pass over the digests. Only changed records are cast
and flattened, and only their hash buckets are rewritten. When several portals have the same
record id, the portal with the lowest id takes precedence in the tables.
"""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame

from creelhouse.functions import variants
from creelhouse.functions.sql import literal, literals
from creelhouse.history.changes import compared_columns
from creelhouse.ingest.pages import (
    IS_KNOWN_DATASET,
    summarise_downloads,
    explode_page_records,
    parse_pages,
)
from creelhouse.ingest.records import by_dataset
from creelhouse.ods.flatten import CHILD_TABLES, build_child_rows
from creelhouse.operators.lookup import lookup
from creelhouse.operators.records import Records, first_per_key
from creelhouse.operators.reshape import union_all
from creelhouse.parallel import run_concurrently
from creelhouse.sources.elements import declared_value, shape_fault
from creelhouse.sources.schemas import (
    DATASETS,
    DOWNLOAD_KEY,
    FEE_TYPE_TABLE,
    PAGE_KEY,
    Dataset,
)
from creelhouse.storage.scratch import ScratchSpace
from creelhouse.storage.versions import Draft, Version, VersionedFolder, bucket_count

_PORTAL_RECORD_KEY = ["portal_id", "dataset", "record_id"]
_LAST_CHANGE_COLUMNS = ("snapshot_id", "integrated_at")


def apply_downloads(
    pages: DataFrame, fee_types: DataFrame, target: VersionedFolder
) -> Version:
    """Apply the complete downloads in ``pages`` newer than their portal's last applied download."""
    with ScratchSpace(target.spark, "downloads") as scratch, target.publish() as draft:
        downloads = scratch.save(_get_pending_downloads(pages, draft.previous))
        elements = scratch.save(_extract_elements(pages, downloads))
        records = scratch.save(
            first_per_key(
                elements.where("record_id IS NOT NULL").drop("json", "reason"),
                [*_PORTAL_RECORD_KEY, "step"],
                "page_no, record_no",
            )
        )
        changes = scratch.save(_detect_changes(records, downloads, draft.previous))
        latest_changes = scratch.save(_get_latest_changes(changes, records, elements))

        replace_rows = partial(_replace, draft, bucket_count(pages))
        portal_records = scratch.save(
            _get_updated_portal_records(latest_changes, draft.previous)
        )
        replace_rows("holdings", latest_changes.select("record_id"), portal_records)
        deduplicated = scratch.save(
            first_per_key(portal_records, ["dataset", "record_id"], "portal_id")
        )
        malformed = elements.where("reason IS NOT NULL").selectExpr(
            *PAGE_KEY, "record_no", "record_id", "reason", "json AS content"
        )
        writes = [
            partial(draft.write, "journal", changes.drop("step"), append=True),
            partial(draft.write, "quarantine", malformed.distinct(), append=True),
            partial(
                draft.write,
                "portals",
                _get_last_applied_downloads(downloads, draft.previous),
            ),
            partial(
                draft.write, FEE_TYPE_TABLE, fee_types.dropDuplicates(["frais_id"])
            ),
        ]
        for dataset in DATASETS:
            ids, tables = _build_changed_rows(dataset, latest_changes, deduplicated)
            writes += [
                partial(replace_rows, table, ids, rows)
                for table, rows in tables.items()
            ]
        run_concurrently(target.spark, operator.call, writes)
    return draft


def _get_pending_downloads(pages: DataFrame, previous: Version | None) -> DataFrame:
    """Return the downloads to apply, with ``step`` as a 1-based sequence number per portal."""
    pending = summarise_downloads(pages).where("complete")
    if previous:
        applied = previous["portals"].toDF("portal_id", "applied")
        is_newer = "applied IS NULL OR snapshot_id > applied"
        pending = lookup(pending, applied, "portal_id").where(is_newer)
    return pending.selectExpr(
        *DOWNLOAD_KEY,
        "ended_at AS integrated_at",
        "row_number() OVER (PARTITION BY portal_id ORDER BY snapshot_id) AS step",
    )


def _get_last_applied_downloads(
    downloads: DataFrame, previous: Version | None
) -> DataFrame:
    applied = union_all(
        [downloads.select(*DOWNLOAD_KEY), *([previous["portals"]] if previous else [])]
    )
    return first_per_key(applied, ["portal_id"], "snapshot_id DESC")


def _extract_elements(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Extract the pending downloads' elements with their id, masked JSON, digest and any error."""
    pending_pages = pages.where(IS_KNOWN_DATASET).join(
        downloads.drop("integrated_at"), list(DOWNLOAD_KEY)
    )
    record_id = by_dataset(
        lambda dataset: f"string({declared_value(dataset, dataset.id)})"
    )
    is_compared = by_dataset(
        lambda dataset: f"name IN ({literals(compared_columns(dataset))})"
    )
    has_value = f"NOT is_variant_null(value) AND NOT array_size({variants.as_list('value')}) <=> 0"
    properties = variants.as_properties("record")
    # Variants sort properties by name, so equal objects serialise identically.
    content = f"to_json(map_filter({properties}, (name, value) -> {is_compared} AND {has_value}))"
    return (
        explode_page_records(parse_pages(pending_pages), *PAGE_KEY, "step")
        .selectExpr("*", f"{record_id} AS record_id", f"{content} AS content")
        .selectExpr(
            "* EXCEPT (record, content)",
            f"{variants.mask_secret('to_json(record)')} AS json",
            f"unhex(sha2({variants.normalise_numbers('content')}, 256)) AS digest",
            f"coalesce({by_dataset(shape_fault)}, IF(record_id IS NULL, 'unreadable_id', NULL))"
            " AS reason",
        )
    )


def _detect_changes(
    records: DataFrame, downloads: DataFrame, previous: Version | None
) -> DataFrame:
    """Return the new journal entries, treating a portal's stored records as its step 0."""
    record_versions = records.select(*_PORTAL_RECORD_KEY, "step", "digest")
    if previous:
        existing = previous["holdings"].join(downloads, "portal_id", "left_semi")
        record_versions = record_versions.union(
            existing.selectExpr(*_PORTAL_RECORD_KEY, "0", "digest")
        )
    window = f"OVER (PARTITION BY {', '.join(_PORTAL_RECORD_KEY)} ORDER BY step)"
    upsert_event = f"""CASE WHEN NOT lag(step) {window} <=> step - 1 THEN 'new'
                       WHEN lag(digest) {window} != digest THEN 'modified' END"""
    delete_event = f"IF(lead(step) {window} <=> step + 1, NULL, 'removed')"
    events = record_versions.selectExpr(
        "*", f"{upsert_event} AS arrival", f"{delete_event} AS departure"
    )
    unpivot_expr = "stack(2, step, arrival, step + 1, departure) AS (step, change_kind)"
    # Step 0 and the step after the last have no matching download, so the join drops their events.
    return (
        events.selectExpr(*_PORTAL_RECORD_KEY, unpivot_expr)
        .where("change_kind IS NOT NULL")
        .join(downloads, ["portal_id", "step"])
        .select(
            *DOWNLOAD_KEY,
            "dataset",
            "record_id",
            "change_kind",
            "integrated_at",
            "step",
        )
    )


def _get_latest_changes(
    changes: DataFrame, records: DataFrame, elements: DataFrame
) -> DataFrame:
    """Return the latest change per portal and record, with its ``json`` (null for removals)."""
    element_key = [*PAGE_KEY, "record_no", "record_id"]
    latest = first_per_key(changes, _PORTAL_RECORD_KEY, "step DESC")
    with_position = latest.join(
        records, [*_PORTAL_RECORD_KEY, "step", "snapshot_id"], "left"
    )
    with_json = with_position.join(
        elements.select(*element_key, "json"), element_key, "left"
    )
    deduplicated = first_per_key(with_json, _PORTAL_RECORD_KEY, "step")
    return deduplicated.select(
        *_PORTAL_RECORD_KEY, *_LAST_CHANGE_COLUMNS, "digest", "json"
    )


def _get_updated_portal_records(
    latest_changes: DataFrame, previous: Version | None
) -> DataFrame:
    """Return every portal's current records for the ids that changed in any portal."""
    upserts = latest_changes.where("json IS NOT NULL")
    if previous is None:
        return upserts
    existing = previous.rows_of("holdings", latest_changes.select("record_id"))
    return upserts.unionByName(
        existing.join(latest_changes, _PORTAL_RECORD_KEY, "left_anti")
    )


def _build_changed_rows(
    dataset: Dataset, latest_changes: DataFrame, current_records: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a dataset's changed ids and their current rows for its table and any child table."""
    dataset_filter = f"dataset = {literal(dataset.name)}"
    changed_ids = latest_changes.where(dataset_filter).select("record_id")
    column_exprs = (
        f"{declared_value(dataset, name)} AS {name}" for name in dataset.columns
    )
    typed = (
        current_records.where(dataset_filter)
        .join(changed_ids, "record_id", "left_semi")
        .selectExpr("parse_json(json) AS record", *_LAST_CHANGE_COLUMNS)
        .selectExpr(*column_exprs, *_LAST_CHANGE_COLUMNS)
    )
    tables = {dataset.name: typed.select(*dataset.flat, *_LAST_CHANGE_COLUMNS)}
    if dataset.nested:
        parents = Records(typed, (dataset.id,), has_copies=False)
        tables[CHILD_TABLES[dataset]] = build_child_rows(dataset, parents)
    ids = changed_ids.selectExpr(
        f"CAST(record_id AS {dataset.flat[dataset.id]}) AS {dataset.id}"
    )
    return ids, tables


def _replace(
    draft: Draft, buckets: int, table: str, keys: DataFrame, rows: DataFrame
) -> None:
    if draft.previous:
        draft.replace_rows(table, keys, rows)
    else:
        draft.write_buckets(table, rows, keys.columns[0], buckets)
