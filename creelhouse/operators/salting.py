"""Salted joins for keys with known skew, such as bulk campaigns and collective cards.

Adaptive query execution only splits a skewed partition once it is far larger than the others, and
each split then rereads the whole matching partition on the other side. Salting distributes the
hottest keys up front and replicates only the lookup rows for those keys.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creelhouse.operators.lookup import lookup
from creelhouse.storage.files import input_sizes

# Caps the broadcast list of salted keys. All other keys are joined without salting.
MAX_SALTED_KEYS = 100
ROWS_PER_SALT = 2_000
# Salts are hash-partitioned, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 8
# Number of hash buckets for hot key detection. Only the largest buckets are searched.
CELLS = 4096

_SALT_COUNT_EXPR = "coalesce(_salts, 1)"


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str,
    key_source: DataFrame,
    spread_by: str = "*",
) -> DataFrame:
    """Run ``lookup`` with hot keys salted to distribute their rows across tasks.

    Hot keys are detected in column ``on`` of ``key_source``, which should be a plain scan of the
    source of ``df``. The salt is derived from a hash of the ``spread_by`` columns. Salting is
    skipped if ``table`` is small enough to broadcast.
    """
    if will_be_broadcast(table):
        return lookup(df, table, on)
    # Adding the partition ID distributes identical rows and keeps the salt stable across retries.
    salt_expr = f"(pmod(xxhash64({spread_by}), {_SALT_COUNT_EXPR}) + spark_partition_id()) % {_SALT_COUNT_EXPR}"
    salted, replicated = _salt_join_inputs(df, table, on, key_source, salt_expr)
    return lookup(salted, replicated, on, "_salt").drop("_salt")


def grouped_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str,
    key_source: DataFrame,
    group_col: str,
    combine: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Combine rows by ``group_col``, then left join on the non-null key ``on``, in one shuffle.

    ``combine`` receives a DataFrame and the columns to aggregate or window by, which it must
    preserve. Hot keys are salted as in ``salted_lookup``, but each group stays in one partition.
    """
    if will_be_broadcast(table):
        return combine(df, [on, group_col]).join(table, on, "left")
    join_keys = [on, "_salt"]
    salted, replicated = _salt_join_inputs(
        df, table, on, key_source, f"pmod(xxhash64({group_col}), {_SALT_COUNT_EXPR})"
    )
    combined = combine(salted.repartition(*join_keys), [*join_keys, group_col])
    return combined.join(replicated, join_keys, "left").drop("_salt")


def find_hot_keys(df: DataFrame, on: str) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` high-frequency values of ``on``, with their ``count``.

    Hash buckets are counted first, because counting every key would shuffle about as many rows as
    the join being optimised.
    """

    def top_by_count(input_df: DataFrame, key: str) -> DataFrame:
        counts = input_df.groupBy(key).count().where(f"count > {ROWS_PER_SALT}")
        return counts.orderBy(F.desc("count"), key).limit(MAX_SALTED_KEYS)

    bucketed = df.selectExpr(on, f"xxhash64({on}) & {CELLS - 1} AS _cell")
    return top_by_count(
        bucketed.join(
            F.broadcast(top_by_count(bucketed, "_cell")), "_cell", "left_semi"
        ),
        on,
    )


def _salt_join_inputs(
    df: DataFrame, table: DataFrame, on: str, key_source: DataFrame, salt_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to ``df`` and replicate each row of ``table`` once per salt of its key."""
    max_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts_expr = f"int(least(ceil(count / {ROWS_PER_SALT}), {max_salts})) AS _salts"
    hot_keys = F.broadcast(find_hot_keys(key_source, on).selectExpr(on, num_salts_expr))
    salted = lookup(df, hot_keys, on).selectExpr(
        *df.columns, f"int({salt_expr}) AS _salt"
    )
    replicated = lookup(table, hot_keys, on).selectExpr(
        *table.columns, f"explode(sequence(0, {_SALT_COUNT_EXPR} - 1)) AS _salt"
    )
    return salted, replicated


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the total input file size of ``table`` is within the broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(size <= threshold for size in accumulate(input_sizes(table), initial=0))
