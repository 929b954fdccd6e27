"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creelhouse.operators.components import connected_components
from creelhouse.operators.lookup import lookup
from creelhouse.operators.salting import salted_lookup
from creelhouse.storage.scratch import ScratchSpace

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of ids.
BLOOM_FILTER_WORDS = 1 << 18
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id as they cannot be referenced."""
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.where("doc_id IS NOT NULL")


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns with the same names."""
    # The explode blocks predicate pushdown, which would evaluate the struct twice.
    nested_df = df.select(
        F.struct("*").alias("row"), F.explode(F.array(struct_col)).alias("record")
    )
    passthrough_cols = [name for name in df.columns if name.lower() not in field_names]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(F.col("record")[name].alias(name) for name in field_names),
    )


def join_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` to ``df`` on ``doc_id``, using a Bloom filter to reduce the shuffle."""
    texts = (
        _flag_candidate_rows(select_texts_with_id(documents), df)
        .where("maybe")
        .select("row.*")
    )
    return df.join(texts, "doc_id")


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by ``doc_id`` hash and join their ``text``.

    The limit allows the labels to be broadcast, so no text is shuffled.
    """
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    sampled_labels = (
        labels.where(sample_key < 2 * max_rows)
        .orderBy(sample_key, *labels.columns)
        .limit(max_rows)
    )
    return select_texts_with_id(documents).join(F.broadcast(sampled_labels), "doc_id")


def filter_kept_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows kept by deduplication, one per group.

    ``dedup_results`` has ``doc_id``, ``group_size`` and ``kept``. Rows with the same kept id and
    text are deduplicated to one. Most documents in singleton groups bypass the shuffle, as do rows
    with a null id, which have no deduplication result and pass through.
    """
    duplicates = ScratchSpace(documents.sparkSession, "verdicts").save(
        dedup_results.where("group_size > 1")
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    flagged_rows = _flag_candidate_rows(documents, duplicates)
    window_spec = (
        "PARTITION BY doc_id, xxhash64(row.text) ORDER BY xxhash64(to_json(row))"
    )
    row_number_expr = f"row_number() OVER ({window_spec}) AS copy"
    candidates = lookup(flagged_rows.where("maybe"), duplicates, "doc_id").selectExpr(
        "row", "kept", row_number_expr
    )
    deduplicated = candidates.where("kept IS NULL OR kept AND copy = 1")
    return (
        flagged_rows.where("NOT maybe")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _flag_candidate_rows(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Test each document against a Bloom filter built from ``ids``.

    Returns ``doc_id``, the full ``row`` and ``maybe``, which is false only for ids not in ``ids``.
    """
    word_expr = (
        f"shiftright(xxhash64(bigint(doc_id)), 6) & {BLOOM_FILTER_WORDS - 1} AS word"
    )
    bit_expr = "shiftleft(1L, int(xxhash64(bigint(doc_id)) & 63))"
    bloom_filter = ids.groupBy(F.expr(word_expr)).agg(
        F.expr(f"bit_or({bit_expr}) AS bits")
    )
    rows = documents.selectExpr("doc_id", "struct(*) AS row", word_expr)
    match_expr = f"doc_id IS NOT NULL AND coalesce(bits, 0) & {bit_expr} != 0 AS maybe"
    return rows.join(F.broadcast(bloom_filter), "word", "left").selectExpr(
        "doc_id", "row", match_expr
    )


def with_position(
    df: DataFrame, scratch: ScratchSpace, *sort_cols: Column | str
) -> DataFrame:
    """Add each row's zero-based ``position`` in a total sort order. ``df`` is read twice.

    Range partitions are sorted in parallel and materialised, so a retried task cannot see different
    range bounds. Only the row counts, one per partition, go through one task and are broadcast.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = scratch.save(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("place", _ROW_INDEX_BITS))
    offset_expr = "sum(count) OVER (ORDER BY part) - count AS before"
    offsets = indexed_df.groupBy("part").count().selectExpr("part", offset_expr)
    position_expr = f"before + (place & {2**_ROW_INDEX_BITS - 1}) AS position"
    return indexed_df.join(F.broadcast(offsets), "part").selectExpr(
        *df.columns, position_expr
    )


def save_bucketed(df: DataFrame, scratch: ScratchSpace, join_key: str) -> DataFrame:
    """Save ``df`` bucketed by ``join_key``, so later joins on it shuffle only the other side."""
    spark = df.sparkSession
    table_name = f"creelhouse_{uuid.uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name, "parquet", path=scratch.new_path()
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved the bucketing, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` in ``edges`` with its component's ``smallest`` node, possibly itself."""
    components = connected_components(edges)
    min_nodes = scratch.save(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return salted_lookup(components, min_nodes, "component", components).select(
        "node", "smallest"
    )
