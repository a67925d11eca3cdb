"""Readers for the raw rental sources.

Sources are read by name from a location (a folder of Parquet tables, one per
source) and checked against their declared schema before any work is planned:
a missing column or a column of another type stops the job, where reading with
a forced schema would silently fill it with NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SOURCE_DDL, SOURCE_NAMES, source_schema


class SourceSchemaError(ValueError):
    """A raw source does not carry the declared columns and types."""


def source_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of source ``name`` and project it
    to exactly the declared columns, in declared order."""
    declared = source_schema(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"source {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read raw source ``name`` from ``location`` with its declared schema."""
    if name not in SOURCE_DDL:
        raise KeyError(f"unknown source {name}")
    return conform(spark.read.parquet(source_path(location, name)), name)


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, location, name) for name in SOURCE_NAMES}


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a raw source from header CSV files with its declared schema.

    JSON amenity lists contain commas and double quotes, so fields are parsed
    with RFC 4180 quoting (a quote inside a quoted field is doubled).  An empty
    unquoted field is NULL and an empty quoted field is the empty string.
    """
    schema: T.StructType = source_schema(name)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .csv(path)
    )
