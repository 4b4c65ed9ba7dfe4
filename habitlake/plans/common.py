"""Pieces shared by the query plans: table access and DuckDB-side helper SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlake.sources.tables import read_table


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` below ``sf_dir``."""
    return read_table(spark, sf_dir, name)


def duck_json_list(c: str) -> str:
    """DuckDB expression parsing list text like ``from_json(c, 'array<string>')``:
    JSON arrays, also with single-quoted strings; anything else gives NULL."""
    fixed = f"replace({c}, '''', '\"')"
    return (f"from_json(CASE WHEN json_valid({c}) AND json_type({c}) = 'ARRAY' THEN {c} "
            f"WHEN json_valid({fixed}) AND json_type({fixed}) = 'ARRAY' THEN {fixed} END, '[\"VARCHAR\"]')")


def duck_split_list(c: str) -> str:
    """DuckDB expression for the plain comma split of list text, leading spaces removed."""
    return (f"list_transform(string_split(regexp_replace({c}, '^[\\[\\]]+|[\\[\\]]+$', '', 'g'), ','), "
            f"lambda t: ltrim(t, ' '))")
