"""Preparation of raw export rows: splitting, filling, validating and loading all or nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlake.functions.columns import MISSING


def split_columns(df: DataFrame, sets: dict[str, list[str]]) -> dict[str, DataFrame]:
    """One projection per named column set; each keeps every input row."""
    return {name: df.select(*cols) for name, cols in sets.items()}


def fill_missing(df: DataFrame, columns: list[str], value: str = MISSING) -> DataFrame:
    """Replace NULL with a marker in the given text columns."""
    return df.na.fill(value, subset=columns)


# A whole number written as an integer or as a decimal with a zero fraction.
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"


def whole_number(c: Column) -> Column:
    """The text as a BIGINT when it is a whole number, else NULL."""
    return F.when(c.rlike(WHOLE_NUMBER), F.regexp_replace(c, r"\.0+\z", "").try_cast("bigint"))


def violations(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order; empty when all pass."""
    flagged = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def length_checks(max_lengths: dict[str, int], order: list[str]) -> list[tuple[str, Column]]:
    """One check per bounded column: the value is longer than its limit (in characters)."""
    return [(c, F.coalesce(F.length(c) > max_lengths[c], F.lit(False))) for c in order if c in max_lengths]


def has_violations(df: DataFrame, column: str = "violations") -> bool:
    """True when any row reports a violation; stops at the first one found."""
    return bool(df.where(F.size(column) > 0).limit(1).count())


def load_all_or_nothing(df: DataFrame, target_path: str | None = None, column: str = "violations",
                        table: str | None = None) -> bool:
    """Append every row to the table at ``target_path`` (or catalog ``table``) in one
    write job, or none.

    Validation runs first over the violation column only; the write is a single
    job whose output becomes visible at job commit. Returns whether rows were loaded.
    """
    if (target_path is None) == (table is None):
        raise ValueError("give exactly one of target_path and table")
    if has_violations(df, column):
        return False
    writer = df.drop(column).write.mode("append")
    if table is not None:
        writer.format("parquet").saveAsTable(table)
    else:
        writer.parquet(target_path)
    return True


def enforce_schema(df: DataFrame, schema: T.StructType, max_lengths: dict[str, int],
                   column: str = "violations") -> DataFrame:
    """Coerce text columns to the table's types and report the columns that do not fit.

    Whole-number columns accept integers and decimals with a zero fraction; blank
    text becomes NULL, other text becomes NULL and a violation. Text columns listed
    in ``max_lengths`` are checked in characters. Violations follow table order.
    """
    cols, checks = [], []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            value = whole_number(c.cast("string")).cast(f.dataType)
            bad = c.isNotNull() & ~c.cast("string").rlike(r"^\s*\z") & value.isNull()
            cols.append(value.alias(f.name))
            checks.append((f.name, bad))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
            if f.name in max_lengths:
                checks.append((f.name, F.coalesce(F.length(c) > max_lengths[f.name], F.lit(False))))
    return df.select(*cols, violations(checks).alias(column))
