"""Parse downloaded pages and validate their pagination chains.

Response bodies are parsed before any shuffle, so only compact page metadata is shuffled. Cursor
values may contain the API key and are never exposed outside this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creelhouse.functions import variants
from creelhouse.functions.sql import exprs, literal, literals
from creelhouse.operators.lookup import lookup
from creelhouse.session import allow_repeated_json_keys
from creelhouse.sources.schemas import CHAIN_KEY, DATASETS, DOWNLOAD_KEY, PAGE_KEY

IS_KNOWN_DATASET = f"dataset IN ({literals(dataset.name for dataset in DATASETS)})"


def parse_pages(pages: DataFrame, element: str = "VARIANT") -> DataFrame:
    """Add ``document`` (the parsed body) and ``data`` (its record array, or null if invalid).

    ``element`` is the array's element type. An empty struct is sufficient for counting records.
    """
    allow_repeated_json_keys(pages.sparkSession)
    data = variants.document_property("document", "data", f"ARRAY<{element}>")
    return pages.selectExpr(
        "*", f"{variants.parse_document('body')} AS document"
    ).selectExpr(
        "*", f"IF({variants.is_valid_document('document')}, {data}, NULL) AS data"
    )


def validate_pages(pages: DataFrame, element: str = "VARIANT") -> DataFrame:
    """Parse the pages and add ``has_next`` and a ``fault`` error code, null for valid pages."""
    is_valid_json = variants.is_valid_document("document")
    has_next_page = variants.document_property("document", "hasNextPage")
    return parse_pages(pages, element).selectExpr(
        "*",
        f"""CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                 WHEN NOT {is_valid_json} THEN 'bad_json'
                 WHEN data IS NULL THEN 'bad_data' END AS fault""",
        f"{is_valid_json} AND to_json({has_next_page}) <=> 'true' AS has_next",
    )


def explode_page_records(parsed: DataFrame, *columns: str) -> DataFrame:
    """Explode ``data`` into rows of ``columns``, a 1-based ``record_no`` and the ``record``."""
    # A plain explode makes Spark add a filter on ``data``, which would parse each body again.
    elements = parsed.selectExpr(*columns, "posexplode_outer(data) AS (index, record)")
    return elements.where("index IS NOT NULL").selectExpr(
        *columns, "index + 1 AS record_no", "record"
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return metadata per page. ``verdict`` is null if it has a usable next-page ``cursor``."""
    query = variants.document_property("document", "paramsNextPageQuery")
    parameters = variants.as_properties(query)
    validated = validate_pages(pages, element="STRUCT<>").selectExpr(
        *PAGE_KEY,
        "fetched_at",
        "coalesce(fault, IF(has_next, NULL, 'last')) AS verdict",
        "IF(fault IS NULL, array_size(data), NULL) AS records",
        f"""IF(fault IS NULL AND has_next,
               map_filter({parameters}, (name, value) -> name != '{variants.SECRET_PROPERTY}'),
               NULL) AS cursor""",
    )
    has_cursor = "size(cursor) > 0"
    return validated.selectExpr(
        *PAGE_KEY,
        "fetched_at",
        f"coalesce(verdict, IF({has_cursor}, NULL, 'no_cursor')) AS verdict",
        "records",
        f"IF({has_cursor}, array_join(sort_array(map_keys(cursor)), ','), NULL) AS cursor_keys",
        # Variants sort properties by name, so equal cursors serialise identically.
        f"IF({has_cursor}, sha2(to_json(cursor), 256), NULL) AS cursor",
    ).distinct()


def classify_pages(pages: DataFrame) -> DataFrame:
    """Label each page with its first validation error, otherwise 'ok' or 'last'."""
    metadata = extract_page_metadata(pages)
    duplicate_cursors = (
        metadata.groupBy(*CHAIN_KEY, "cursor")
        .agg(*exprs("min(page_no) AS first_use", "count(cursor) AS uses"))
        .where("uses > 1")
    )
    next_page_flags = pages.selectExpr(
        *CHAIN_KEY, "page_no - 1L AS page_no", "true AS followed"
    ).distinct()
    enriched = lookup(
        lookup(metadata, duplicate_cursors, *CHAIN_KEY, "cursor"),
        next_page_flags,
        *PAGE_KEY,
    )
    return enriched.selectExpr(
        *PAGE_KEY,
        """CASE WHEN verdict IS NOT NULL THEN verdict
                WHEN first_use < page_no THEN 'repeated_cursor'
                WHEN followed THEN 'ok'
                ELSE 'next_missing' END AS verdict""",
        "records",
        "cursor_keys",
    )


def summarise_page_chains(pages: DataFrame) -> DataFrame:
    """Return page and record counts, timing and a ``complete`` flag for each pagination chain.

    A complete chain has exactly the pages 1..n, where page n is marked as the last and the others
    have n - 1 distinct cursors.
    """
    return (
        extract_page_metadata(pages)
        .groupBy(*CHAIN_KEY)
        .agg(
            *exprs(
                "count(*) AS pages",
                "coalesce(sum(records), 0) AS records",
                "min(fetched_at) AS started_at",
                "max(fetched_at) AS ended_at",
                """min(page_no) = 1 AND max(page_no) = count(*)
               AND max(IF(verdict = 'last', page_no, NULL)) <=> max(page_no)
               AND count(DISTINCT cursor) = count(*) - 1 AS complete""",
            )
        )
    )


def summarise_downloads(pages: DataFrame) -> DataFrame:
    """Return one row per download, marked ``complete`` if all five datasets' chains are complete.

    ``chain_pages`` and ``chain_records`` hold per-dataset counts, in the order of ``DATASETS``.
    """

    def sum_by_dataset(column: str) -> str:
        sums = (
            f"sum(IF(dataset = {literal(dataset.name)}, {column}, 0))"
            for dataset in DATASETS
        )
        return f"array({', '.join(sums)}) AS chain_{column}"

    return (
        summarise_page_chains(pages)
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            *exprs(
                "sum(pages) AS pages",
                sum_by_dataset("pages"),
                sum_by_dataset("records"),
                "date(min(started_at)) AS taken_on",
                "max(ended_at) AS ended_at",
                f"count_if(complete AND {IS_KNOWN_DATASET}) = {len(DATASETS)} AS complete",
            )
        )
    )
