"""Helpers for combining and reshaping aggregated results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from creelhouse.functions.numbers import percent
from creelhouse.functions.sql import Value, explode_rows, exprs, literal, literals


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Iterable[Value]]
) -> DataFrame:
    """Build a small table of literals. Unlike ``createDataFrame``, this starts no Python worker."""
    values = ", ".join(f"({literals(row)})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full outer join summaries in a single aggregation. Each must be unique on ``by``."""
    unioned = union_all(summaries)
    agg_exprs = (f"max({name}) AS {name}" for name in unioned.columns if name not in by)
    return unioned.groupBy(*by).agg(*exprs(*agg_exprs))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, even if empty, in one aggregation."""
    source_ids = union_all(
        table.selectExpr(f"{index} AS source")
        for index, table in enumerate(tables.values())
    )
    map_entries = ", ".join(
        f"{literal(name)}, count_if(source = {index})"
        for index, name in enumerate(tables)
    )
    return source_ids.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (table_name, row_count)"
    )


def count_by_band(
    df: DataFrame, band_expr: str, labels: Sequence[str], output_col: str
) -> DataFrame:
    """Count rows per band, including empty bands. ``band_expr`` gives the 1-based band number."""
    bands = list(enumerate(labels, 1))
    counts = df.selectExpr(f"{band_expr} AS band_no").selectExpr(
        *(f"count_if(band_no = {number}) AS band_{number}" for number, _ in bands)
    )
    rows = ((number, literal(label), f"band_{number}") for number, label in bands)
    return counts.selectExpr(explode_rows(("band_no", "band", output_col), rows))


def with_share(totals: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add each row's percentage of the grand total of ``measure``, or null if that total is zero.

    The grand total is a scalar subquery, so the rows stay distributed at any scale. The subquery
    sums every numeric column so that it has the same input as the main query and reuses its shuffles.
    """
    numeric_cols = (
        field.name for field in totals.schema if isinstance(field.dataType, NumericType)
    )
    grand_totals = totals.selectExpr(
        f"struct({', '.join(f'sum({c}) AS {c}' for c in numeric_cols)})"
    ).scalar()
    percent_expr = f"{percent(measure, f'_whole.{measure}')} AS {output_col}"
    return totals.withColumn("_whole", grand_totals).selectExpr(
        *totals.columns, percent_expr
    )


def unpivot_aggregates(
    columns: tuple[str, str], *sources: tuple[DataFrame, Mapping[str, str]]
) -> DataFrame:
    """Return a (name, value) row per named aggregate, with a single pass over each DataFrame."""

    def aggregate_source(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, double({expr})" for name, expr in aggregates.items()
        )
        return df.selectExpr(f"map({map_entries}) AS totals").selectExpr(
            f"explode(totals) AS ({', '.join(columns)})"
        )

    return union_all(aggregate_source(df, aggregates) for df, aggregates in sources)
