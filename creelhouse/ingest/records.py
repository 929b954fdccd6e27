"""Validate raw JSON records against the declared schemas: structure, types and extra properties."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creelhouse.errors import DataValidationError
from creelhouse.functions import variants
from creelhouse.functions.sql import exprs, literal, literals
from creelhouse.ingest.pages import IS_KNOWN_DATASET, explode_page_records, parse_pages
from creelhouse.sources.elements import declared_value, shape_fault
from creelhouse.sources.schemas import DATASETS, DOWNLOAD_KEY, PAGE_KEY, Dataset
from creelhouse.storage.versions import Version, VersionedFolder


def parse_typed_records(
    pages: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Parse a dataset's objects into typed ``columns``, counting failed casts in ``bad_values``."""
    key_columns = (*DOWNLOAD_KEY, "page_no")
    dataset_pages = pages.where(f"dataset = {literal(dataset.name)}")
    present_count = " + ".join(
        f"int({variants.is_present(variants.get('record', c))})" for c in columns
    )
    valid_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    return (
        explode_page_records(parse_pages(dataset_pages), *key_columns)
        .where(variants.is_object("record"))
        .selectExpr(
            "*", *(f"{declared_value(dataset, name)} AS {name}" for name in columns)
        )
        .selectExpr(
            *key_columns,
            "record_no",
            *columns,
            f"{present_count} - ({valid_count}) AS bad_values",
        )
        .distinct()
    )


def find_malformed_records(pages: DataFrame) -> DataFrame:
    """Return every malformed element with its position, ``reason`` and JSON ``content``."""
    records = explode_page_records(
        parse_pages(pages.where(IS_KNOWN_DATASET)), *PAGE_KEY
    )
    content = variants.mask_secret("to_json(record)")
    return (
        records.selectExpr("*", f"{by_dataset(shape_fault)} AS reason")
        .where("reason IS NOT NULL")
        .selectExpr(*PAGE_KEY, "record_no", "reason", f"{content} AS content")
        .distinct()
    )


def quarantine_records(
    pages: DataFrame, target: VersionedFolder, *, strict: bool = False
) -> Version:
    """Publish malformed elements as ``quarantine``, then raise if ``strict`` and any were found."""
    with target.publish() as draft:
        draft.write("quarantine", find_malformed_records(pages))
    if strict and not draft["quarantine"].isEmpty():
        raise DataValidationError(
            f"malformed records, listed in {draft.path}/quarantine"
        )
    return draft


def audit_properties(pages: DataFrame) -> DataFrame:
    """Profile each top-level property and report whether its dataset's schema declares it.

    A ``residual`` property is declared as a flat column but contains objects or arrays.
    """
    pages = pages.where(IS_KNOWN_DATASET)
    is_nested = (
        f"{variants.is_object('value')} OR {variants.as_list('value')} IS NOT NULL"
    )
    conditions = {
        "present": "true",
        "null_values": "is_variant_null(value)",
        "nested_values": is_nested,
    }
    per_page = (
        explode_page_records(parse_pages(pages), *PAGE_KEY)
        .selectExpr(
            *PAGE_KEY,
            f"explode({variants.as_properties('record')}) AS (property, value)",
        )
        .groupBy(*PAGE_KEY, "property")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
    )
    # Pages logged more than once are exact duplicates, so divide by their count to count each once.
    counts = (
        per_page.join(pages.groupBy(*PAGE_KEY).count(), list(PAGE_KEY))
        .groupBy("dataset", "property")
        .agg(*exprs(*(f"sum({name} DIV count) AS {name}" for name in conditions)))
    )
    is_declared = by_dataset(
        lambda dataset: f"property IN ({literals(dataset.columns)})"
    )
    is_flat = by_dataset(lambda dataset: f"property IN ({literals(dataset.flat)})")
    return counts.selectExpr(
        "dataset",
        "property",
        f"{is_declared} AS declared",
        "present",
        "null_values",
        "nested_values",
        f"{is_flat} AND nested_values > 0 AS residual",
    )


def by_dataset(build_expr: Callable[[Dataset], str]) -> str:
    """Build a CASE expression on the ``dataset`` column, using ``build_expr`` for each branch."""
    cases = (
        f"WHEN {literal(dataset.name)} THEN {build_expr(dataset)}"
        for dataset in DATASETS
    )
    return f"CASE dataset {' '.join(cases)} END"
