"""Generic DataFrame helpers used by the case-count operators."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, max_by, min_by, struct


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how often it is referenced.

    Spark inlines a column's expression into every filter on it, which would reparse a payload for
    each predicate. Exploding a single-element array prevents this, as generators are never inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def enable_shuffle_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Allow multiple branches of a query plan to share an aggregate without recomputing it.

    Spark reuses a shuffle only if the child plans are identical, and per-branch column pruning
    makes them differ.
    """
    return _add_optimizer_barrier(aggregated_df)


def left_join_skewed(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a DataFrame with potentially skewed keys to an aggregate with one row per key.

    Spark's skew join optimization applies only if both sides are shuffled for the join. Without the
    barrier, it would skip shuffling the aggregate, which is already partitioned by the join keys.
    """
    return df.join(_add_optimizer_barrier(aggregated_df), list(keys), "left")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key. Nulls sort lowest.

    Partial aggregation means each task emits one row per key, regardless of skew.
    """
    return _select_row_per_key(df, keys, order_cols, max_by)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` values for each key."""
    return _select_row_per_key(df, keys, order_cols, min_by)


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other_df``, using null-safe equality."""
    other_keys = other_df.select(*[col(name).alias(f"other_{name}") for name in keys])
    join_conditions = [col(name).eqNullSafe(col(f"other_{name}")) for name in keys]
    return df.join(other_keys, join_conditions, "left_anti")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_cols)).alias("picked")
    )
    return aggregated_df.select(*keys, "picked.*").select(*df.columns)


def _add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to hide the upstream plan from the optimizer."""
    return df.select(inline(array(struct(*df.columns))))
