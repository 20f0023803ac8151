"""Relational building blocks used across the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (e.g. newest version of each record).

    ``row_number() == 1`` lets Spark insert a partial top-1 (WindowGroupLimit) before
    the shuffle, so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once (hash aggregate with map-side combine)."""
    return df.dropDuplicates()


def union_padded(*dfs: DataFrame) -> DataFrame:
    """Stack frames with different measures by name, padding missing columns with NULL."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def expand_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times (at least once), numbering copies 1..count."""
    n = F.greatest(F.col(count_col).cast("int"), F.lit(1))
    return df.withColumn(index_col, F.explode(F.sequence(F.lit(1), n)))


def effective_dated_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, at: str,
                         start: str, end: str, how: str = "left") -> DataFrame:
    """Point-in-time join to a type-2 dimension: every version with start <= at <= end
    (NULL end open) matches. The equi key stays outside the range test so Spark can
    hash- or sort-merge on it and apply the range as a residual filter."""
    cond = (
        (fact[fact_key] == dim[dim_key])
        & (dim[start] <= fact[at])
        & (dim[end].isNull() | (dim[end] >= fact[at]))
    )
    return fact.join(dim, cond, how)


def rows_near_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], slots: int = 1 << 24) -> DataFrame:
    """All rows whose ``keys`` are in ``wanted``, and few others, without moving any.

    Keys are hashed to one of ``slots`` bits. The bits, 64 to a row, go to every task and never
    outgrow ``slots / 64`` rows; with far more keys than slots they let most rows pass. The
    caller's own join by the keys drops the rest; an exact join here would first shuffle all rows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots))
    place = {"_word": F.shiftright(slot, 6), "_bit": slot.bitwiseAND(63).cast("int")}
    words = wanted.withColumns(place).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return (rows.withColumns(place).join(F.broadcast(words), "_word").filter("getbit(_bits, _bit) = 1")
            .select(*rows.columns))


def key_or_spread(key: str, *others: str) -> Column:
    """A text key for a left join; rows without one get one of a thousand values that match no record,
    by their other columns, so that they don't all land in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*others), F.lit(1000)).cast("string")))


def count_where(cond: Column, name: str) -> Column:
    """COUNT of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)


def subject_counts(subject_col: str, buckets: Mapping[str, str]) -> list[Column]:
    """Zero-filled pivot: one ``count_if`` per output column, in one aggregate pass.

    ``pivot().count()`` would leave NULL in empty cells and needs the values listed
    anyway; exact text matches only (case and spaces count)."""
    s = F.col(subject_col)
    return [count_where(s == value, name) for name, value in buckets.items()]


def sort_nulls_like_sql(df: DataFrame, spec: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort with SQL-standard NULL placement: last when ascending, first when descending."""
    cols = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in spec]
    return df.orderBy(*cols)


def running_total(df: DataFrame, group_cols: Sequence[str], order_col: str, amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows of a group up to and with each row, by ascending
    ``order_col`` (unique within its group; groups are not NULL).

    A plain window sums each group in one task, which stalls when one group holds a third of
    the data. Here rows are range-partitioned by group and key, so a large group spans many
    tasks. Each piece sums its own rows, and a small table of the pieces' totals gives what
    comes before it. The partitioned rows are kept in the checkpoint folder, so that a retried
    task can't deal them out differently.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pieces = (df.repartitionByRange(*group_cols, order_col)
              .withColumns({"_piece": F.spark_partition_id(), "_amount": amount}).checkpoint())
    keys = [*group_cols, "_piece"]
    earlier = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy(*keys).agg(F.sum("_amount").alias("_own"))
              .withColumn("_before", F.coalesce(F.sum("_own").over(earlier), F.lit(0))).drop("_own"))
    so_far = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pieces.withColumn("_so_far", F.sum("_amount").over(so_far)).join(before, keys)
            .withColumn(name, F.col("_before") + F.col("_so_far"))
            .drop("_piece", "_amount", "_so_far", "_before"))


def position_in_group(df: DataFrame, group_cols: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Number rows 1.. within each group by ascending ``order_col`` (see ``running_total``)."""
    return running_total(df, group_cols, order_col, F.lit(1), name).withColumn(name, F.col(name).cast("int"))


def running_slots(df: DataFrame, group_cols: Sequence[str], order_col: str, count_col: str,
                  slot_col: str) -> DataFrame:
    """Expand each row into ``count`` slots numbered consecutively within its group, all
    slots of a lower ``order_col`` first.

    A running sum over the (small) per-row counts gives each row its first slot, and
    the expansion happens after it, so the window never sees the expanded rows."""
    before = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(count_col).over(before), F.lit(0))
    return (df.filter(F.col(count_col) > 0).withColumn("_start", start)
            .transform(expand_rows, count_col, "_k")
            .withColumn(slot_col, (F.col("_start") + F.col("_k")).cast("int"))
            .drop("_start", "_k"))
