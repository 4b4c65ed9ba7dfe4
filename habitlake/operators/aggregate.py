"""Counting operators: group counts, list-element counts and per-user pivots.

All counts are computed with hash aggregation that combines map-side before the
shuffle, so a key that holds a large share of the rows costs one partial row per
input partition, not one task holding the whole key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.functions.columns import parse_json_list, row_total, split_list
from habitlake.session import shared_dir


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Order by the measure descending, ties by key ascending with NULL first."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_first())


def group_aggregate(df: DataFrame, column: str, agg: str = "count", ordered: bool = True) -> DataFrame:
    """Group by ``column`` and apply the aggregate ``agg`` to that same column.

    With ``count`` this counts non-NULL values, so the NULL group reports 0.
    The result column is named after the aggregate and, if ``ordered``, sorted by it.
    """
    out = df.groupBy(column).agg(F.call_function(agg, F.col(column)).alias(agg))
    return sort_by_measure(out, agg, column) if ordered else out


def value_counts(df: DataFrame, column: str, alias: str | None = None, ordered: bool = True) -> DataFrame:
    """Rows per distinct value, the NULL group counted, sorted by count if ``ordered``."""
    key = alias or column
    out = df.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("count"))
    return sort_by_measure(out, "count", key) if ordered else out


def explode_list(df: DataFrame, array: Column, keep: list[str], alias: str) -> DataFrame:
    """One row per array element beside ``keep``; an empty or NULL array gives no row."""
    return df.select(*keep, F.explode(array).alias(alias))


def token_counts(df: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """Count the plain comma-split tokens of list text, quotes kept."""
    tokens = explode_list(df.where(F.col(column).isNotNull()), split_list(column), [], column)
    return value_counts(tokens, column, ordered=ordered)


def element_counts(df: DataFrame, column: str, alias: str, ordered: bool = True) -> DataFrame:
    """Count the elements of list text parsed as a JSON array; unparsable text adds none."""
    elements = explode_list(df, parse_json_list(column), [], alias)
    return value_counts(elements, alias, ordered=ordered)


def pivot_fixed(df: DataFrame, key: str, column: str, values: list[str], agg: str = "count") -> DataFrame:
    """One row per key, one conditional aggregate per listed value, then ``total``.

    ``total`` applies the aggregate to every non-NULL value, listed or not. All
    columns come from one aggregation, so the plan has a single shuffle.
    """
    cols = [F.call_function(agg, F.when(F.col(column) == F.lit(v), F.col(column))).alias(v) for v in values]
    cols.append(F.call_function(agg, F.col(column)).alias("total"))
    return df.groupBy(key).agg(*cols)


def pivot_column_names(values: list, reserved: set[str]) -> list[str]:
    """Column names for pivot values: NULL becomes ``null``, the empty string ``empty``,
    characters outside letters, digits and '_' become '_', and names that clash
    (case-insensitively, or with ``reserved``) get a numeric suffix.

    Values that are already plain lower-case names choose first, then other plain
    names, then the rest, each group in value order, so ``photo`` keeps its name
    beside ``Photo``."""
    bases = ["null" if v is None else (re.sub(r"[^0-9A-Za-z_]", "_", str(v)) or "empty") for v in values]

    def rank(i: int) -> tuple:
        v = values[i]
        plain = v is not None and bases[i] == v
        return (0 if plain and v == v.lower() else 1 if plain else 2, i)

    taken = {r.lower() for r in reserved}
    names: list[str] = [""] * len(values)
    for i in sorted(range(len(values)), key=rank):
        name, n = bases[i], 2
        while name.lower() in taken:
            name, n = f"{bases[i]}_{n}", n + 1
        taken.add(name.lower())
        names[i] = name
    return names


def pivot_dynamic(df: DataFrame, key: str, column: str, total: str = "total_amount",
                  measure: str | None = None, materialize: bool = True) -> DataFrame:
    """One row per key and one count column per value found in the data, then a row total.

    Rows are first reduced to counts per (key, value), combined map-side. With
    ``materialize`` those counts are checkpointed to the shared folder, so the input
    is scanned once: finding the values and pivoting both read the small counts. Only
    the distinct values reach the driver, as they name the columns. Value columns are in sorted order (NULL first); cells without
    rows are 0. With ``measure`` the rows already hold counts, which are summed.
    """
    amount = F.count(F.lit(1)) if measure is None else F.sum(measure)
    counts = df.groupBy(key, column).agg(amount.cast("bigint").alias("_n"))
    if materialize:
        shared_dir(df.sparkSession)
        counts = counts.checkpoint()
    values = [r[0] for r in counts.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).collect()]
    if not values:
        return counts.groupBy(key).agg(F.lit(0).cast("bigint").alias(total))
    names = pivot_column_names(values, {key, total})
    wide = counts.groupBy(key).pivot(column, values).agg(F.first("_n"))
    out = fill_zero(wide.toDF(key, *names), names)
    return out.withColumn(total, row_total(names))


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn empty (NULL) count cells into 0."""
    return df.na.fill(0, subset=columns)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows for a quick look; ``order_by`` makes the choice repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
