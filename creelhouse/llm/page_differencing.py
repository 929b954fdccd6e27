"""Extract the main text of web pages by diffing each page against pages with similar URLs.

Pages with nearby paths on the same host share a template. Each page is aligned with its
neighbours using the longest common subsequence (LCS) of their lines, and shared lines are removed
as boilerplate. Diffing cannot detect boilerplate that varies between pages, such as adverts and
comments, so markup heuristics remove as much of it as possible first.

Only line hashes are shuffled. Pages are numbered in URL order and partitioned into overlapping
blocks, so large hosts are distributed across tasks and pages at a boundary keep their neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.llm.batches import bind_settings, split_batches, to_string_list
from creelhouse.llm.frames import with_position
from creelhouse.llm.html_lines import Zone, extract_text_lines
from creelhouse.operators.lookup import lookup
from creelhouse.storage.scratch import ScratchSpace

# Removing a line inside an article requires at least this many reference pages, all sharing it.
MIN_REFERENCE_PAGES = 6
_URL_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_PARSED_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "version": pa.int64(),
        "text": pa.string(),
        "lines": pa.list_(pa.int64()),
        "vouched": pa.list_(pa.int32()),
    }
)
_PARSED_SCHEMA = (
    "page_id BIGINT, url STRING, version BIGINT, text STRING, "
    "lines ARRAY<BIGINT>, vouched ARRAY<INT>"
)
_DELETIONS_ARROW_SCHEMA = pa.schema(
    {"page": pa.binary(), "deleted": pa.list_(pa.bool_())}
)


def extract_main_text(
    pages: DataFrame, neighbours: int = 6, block_pages: int = 512
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, where ``text`` holds the retained text
    blocks of the whole page, one per line. Each page is aligned with up to ``neighbours`` pages on
    either side in URL order, excluding its duplicates. A line is removed if it is shared by a
    majority of the nearer half of those pages, or by all of them if it is in an ``<article>``.

    Null HTML produces empty text. A page with no host, or the only page on its host, is cleaned
    using markup alone. Rows with the same URL and HTML count as one neighbour but are all
    returned. IDs are passed through, and other columns are ignored.
    """
    scratch = ScratchSpace(pages.sparkSession, "pages")
    parsed_df = scratch.save(
        pages.selectExpr(
            "bigint(page_id)", "string(url)", "xxhash64(html)", "string(html)"
        )
        .toDF("page_id", "url", "version", "text")
        .mapInArrow(_parse_html_batches, _PARSED_SCHEMA)
    ).withColumn("page", F.expr("unhex(md5(concat_ws(' ', version, url)))"))

    line_hashes_df = (
        parsed_df.withColumn("host", F.lower(F.regexp_extract("url", _URL_PATTERN, 1)))
        .select(
            "page",
            "host",
            F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
            "lines",
            "vouched",
        )
        .where("host != '' AND size(lines) > 0")
        .distinct()
    )
    with ScratchSpace(pages.sparkSession, "page-order") as sort_scratch:
        ordered_df = with_position(line_hashes_df, sort_scratch, "host", "path", "page")
        first_block, last_block = (
            f"(position {sign} {neighbours}) DIV {block_pages}" for sign in "-+"
        )
        deletions_df = scratch.save(
            ordered_df.selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS block"
            )
            .withColumn("own", F.expr(f"position DIV {block_pages} = block"))
            .groupBy("block")
            .applyInArrow(
                bind_settings(_diff_pages, neighbours),
                "page BINARY, deleted ARRAY<BOOLEAN>",
            )
        )

    cleaned_text_sql = (
        r"array_join(filter(split(text, '\n'), (line, i) -> NOT deleted[i]), '\n')"
    )
    return (
        lookup(parsed_df.select("page_id", "url", "page", "text"), deletions_df, "page")
        .selectExpr(
            "page_id", "url", f"if(deleted IS NULL, text, {cleaned_text_sql}) AS text"
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def find_lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, in linear space (Hirschberg)."""
    common_lines = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common_lines]
    left, right = [left[i] for i in indices], [
        line for line in right if line in common_lines
    ]
    if len(left) <= 1 or left == right:
        return indices
    mid = len(left) // 2
    prefix_lengths = _compute_lcs_lengths(left[:mid], right)
    suffix_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    return [indices[i] for i in find_lcs_indices(left[:mid], right[:split])] + [
        indices[mid + i] for i in find_lcs_indices(left[mid:], right[split:])
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum(lengths[1:], lengths[:-1] + (right_array == line))
        np.maximum.accumulate(lengths, out=lengths)
    return lengths


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page into candidate text, line hashes and line lengths (0 outside articles)."""
    for batch in split_batches(batches):
        pages = [extract_text_lines(html) for html in to_string_list(batch["text"])]
        texts = ["\n".join(line.text for line in page) for page in pages]
        hashes = [
            [
                xxhash.xxh3_64_intdigest(f"{line.element} {line.text}") >> 1
                for line in page
            ]
            for page in pages
        ]
        article_lengths = [
            [len(line.text) if line.zone == Zone.ARTICLE else 0 for line in page]
            for page in pages
        ]
        yield pa.record_batch(
            [*batch.columns[:3], texts, hashes, article_lengths], _PARSED_ARROW_SCHEMA
        )


def _diff_pages(neighbours: int, block: pa.Table) -> pa.Table:
    """Return a ``deleted`` line mask for each page owned by this block that has template lines."""
    pages = block.sort_by("position").to_pylist()
    deletions = []
    for i, page in enumerate(pages):
        if not page["own"]:
            continue
        window = pages[max(i - neighbours, 0) : i + neighbours + 1]
        nearest_pages = sorted(
            (
                other
                for other in window
                if other is not page and other["host"] == page["host"]
            ),
            key=partial(_page_distance, page),
        )
        deletion_mask = _flag_template_lines(page, nearest_pages, neighbours)
        if any(deletion_mask):
            deletions.append({"page": page["page"], "deleted": deletion_mask})
    return pa.Table.from_pylist(deletions, _DELETIONS_ARROW_SCHEMA)


def _page_distance(page: dict, other: dict) -> tuple[int, int]:
    common_prefix = commonprefix([page["path"], other["path"]])
    return -len(common_prefix), abs(page["position"] - other["position"])


def _flag_template_lines(
    page: dict, nearest_pages: list[dict], neighbours: int
) -> list[bool]:
    lines = page["lines"]
    article_lengths = page["vouched"]
    alignments = (find_lcs_indices(lines, other["lines"]) for other in nearest_pages)
    # Matching every line, or most of the article text, indicates a duplicate, not a template.
    references = [
        matched
        for matched in alignments
        if len(matched) < len(lines)
        and 2 * sum(article_lengths[i] for i in matched) <= sum(article_lengths)
    ]
    nearest_references = references[:neighbours]
    nearest_votes, all_votes = (
        Counter(chain.from_iterable(refs)) for refs in (nearest_references, references)
    )
    return [
        (
            all_votes[i] == len(references) >= MIN_REFERENCE_PAGES
            if in_article
            else 2 * nearest_votes[i] > len(nearest_references)
        )
        for i, in_article in enumerate(article_lengths)
    ]
