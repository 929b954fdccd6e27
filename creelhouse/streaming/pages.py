"""Streaming ingestion of records from downloaded API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creelhouse.functions.sql import exprs
from creelhouse.functions.variants import mask_secret
from creelhouse.ingest.pages import validate_pages
from creelhouse.operators.lookup import lookup
from creelhouse.sources.schemas import CHAIN_KEY, PAGE_KEY
from creelhouse.storage.versions import Draft, Version, VersionedFolder
from creelhouse.streaming.batches import deduplicate_stream, publish_batches


def land_pages(
    pages_df: DataFrame, target: VersionedFolder, interval: str | None = None
) -> StreamingQuery:
    """Append every new page to ``pages``, and either to ``records`` or to ``quarantine``.

    Response bodies are never stored: the secret key cannot be reliably masked in a malformed body.
    """
    masked_json = mask_secret("to_json(r)")
    parsed_df = validate_pages(pages_df).selectExpr(
        *PAGE_KEY,
        "fetched_at",
        "http_status",
        "length(body) AS body_length",
        "fault",
        "has_next",
        f"IF(fault IS NULL, transform(data, r -> {masked_json}), array()) AS records",
    )
    return publish_batches(
        deduplicate_stream(parsed_df, PAGE_KEY), target, _land_batch, interval
    )


def _land_batch(batch: DataFrame, draft: Draft) -> None:
    batch.persist()
    try:
        page_metadata_df = batch.selectExpr(
            "* EXCEPT (records)", "size(records) AS records"
        )
        draft.write("pages", page_metadata_df, append=True)
        exploded_df = batch.selectExpr(
            *PAGE_KEY, "posexplode(records) AS (index, record)"
        )
        records_df = exploded_df.selectExpr(
            *PAGE_KEY, "index + 1 AS record_no", "record"
        )
        draft.write("records", records_df, append=True, partition_by=["dataset"])
        invalid_df = page_metadata_df.where("fault IS NOT NULL").drop(
            "has_next", "records"
        )
        draft.write("quarantine", invalid_df, append=True)
    finally:
        batch.unpersist()


def pagination_progress(version: Version) -> DataFrame:
    """Return pagination progress per chain, including whether all its pages have been received."""
    pages_df = version["pages"]
    last_pages_df = (
        pages_df.where("fault IS NULL AND NOT has_next")
        .groupBy(*CHAIN_KEY)
        .agg(*exprs("min(page_no) AS last_page"))
    )
    valid_page_count = "count_if(fault IS NULL AND page_no BETWEEN 1 AND last_page)"
    progress_exprs = exprs(
        "count(*) AS pages",
        "count(fault) AS bad_pages",
        "sum(records) AS records",
        "max(last_page) AS last_page",
        f"{valid_page_count} > 0 AND {valid_page_count} = max(last_page) AS all_received",
        "max(fetched_at) AS last_fetched_at",
    )
    return (
        lookup(pages_df, last_pages_df, *CHAIN_KEY)
        .groupBy(*CHAIN_KEY)
        .agg(*progress_exprs)
    )
