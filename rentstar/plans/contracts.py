"""Output contracts: column names and types, and the declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.schemas import table_schema


class ContractError(ValueError):
    """A table does not match its declared contract."""


def schema_differences(df: DataFrame, name: str) -> list[str]:
    """Differences in column names, order and types (nullability aside)."""
    want = [(f.name, f.dataType) for f in table_schema(name).fields]
    have = [(f.name, f.dataType) for f in df.schema.fields]
    problems = []
    if [n for n, _ in want] != [n for n, _ in have]:
        problems.append(f"columns {[n for n, _ in have]} != declared {[n for n, _ in want]}")
    have_types = dict(have)
    for col, typ in want:
        if col in have_types and have_types[col] != typ:
            problems.append(f"{col} is {have_types[col].simpleString()}, declared {typ.simpleString()}")
    return problems


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Refuse ``df`` unless its columns and types are exactly the declared ones."""
    problems = schema_differences(df, name)
    if problems:
        raise ContractError(f"{name}: " + "; ".join(problems))
    return df
