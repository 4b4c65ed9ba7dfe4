"""Column profile of the three replicas: rows, NULLs, missing markers and empty values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitlake import schemas
from habitlake.functions.columns import MISSING
from habitlake.plans.common import table


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df`` from a single aggregation pass over the table.

    All counters are computed in one global aggregate (partial per partition,
    one small merge), then unpivoted with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = []
    for f in df.schema.fields:
        is_text = isinstance(f.dataType, T.StringType)
        c = F.col(f.name)
        names.append(f.name)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null"),
            (F.count(F.when(c == MISSING, 1)) if is_text else F.lit(0).cast("bigint")).alias(f"{f.name}__nd"),
            (F.count(F.when(c == "", 1)) if is_text else F.lit(0).cast("bigint")).alias(f"{f.name}__empty"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{n}', `{n}__null`, `{n}__nd`, `{n}__empty`" for n in names)
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "rows",
        f"stack({len(names)}, {parts}) AS (column_name, null_values, nd_values, empty_values)"
    ).select("table_name", "column_name", "rows", "null_values", "nd_values", "empty_values")


def data_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, NULLs, missing markers and empty values per column of the three replicas."""
    parts = [profile(table(spark, sf_dir, name), name) for name in schemas.REPLICATED]
    return reduce(DataFrame.unionByName, parts)


def _duck_profile(name: str) -> str:
    selects = []
    for f in schemas.REPLICATED[name].fields:
        text = not isinstance(f.dataType, T.LongType)
        nd = f"count(*) FILTER (WHERE {f.name} = 'ND')" if text else "0"
        empty = f"count(*) FILTER (WHERE {f.name} = '')" if text else "0"
        selects.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS \"rows\", "
                       f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_values, "
                       f"CAST({nd} AS BIGINT) AS nd_values, CAST({empty} AS BIGINT) AS empty_values FROM {name}")
    return " UNION ALL ".join(selects)


COLUMN_PROFILE_SQL = " UNION ALL ".join(_duck_profile(n) for n in schemas.REPLICATED)
