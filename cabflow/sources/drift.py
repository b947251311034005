"""Reading files whose physical column types drift between months.

A declared schema alone cannot read int64 as double or an all-NULL column as
a string, and ``mergeSchema`` rejects conflicting types. Instead the files are
grouped by their physical schema (read from footers or from a landing
listing), each group is scanned under its own schema and cast to the target,
and the groups are unioned by name. The plan has one scan per distinct schema,
not one per file.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def physical_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in one Parquet file's footer."""
    return spark.read.parquet(path).schema


def _schema_key(schema: T.StructType) -> tuple[tuple[str, str], ...]:
    return tuple((f.name, f.dataType.simpleString()) for f in schema.fields)


def _cast_to(df: DataFrame, physical: T.StructType, target: T.StructType) -> DataFrame:
    present = {f.name: f.dataType for f in physical.fields}
    cols = []
    for f in target.fields:
        kind = present.get(f.name)
        if kind is None or isinstance(kind, T.NullType):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_schema(
    spark: SparkSession,
    files: list[str] | dict[str, T.StructType],
    target: T.StructType,
) -> DataFrame:
    """All files as one table under ``target``; no file is skipped on a type change.

    ``files`` is a list of paths (footers are inspected) or a mapping from path
    to its known physical schema. Columns a file lacks or stores as the null
    type read as NULL; integral and floating columns are cast to the target type.
    """
    known = files if isinstance(files, dict) else {p: physical_schema(spark, p) for p in files}
    groups: dict[tuple, list[str]] = defaultdict(list)
    schemas: dict[tuple, T.StructType] = {}
    for path, schema in known.items():
        key = _schema_key(schema)
        groups[key].append(path)
        schemas[key] = schema
    if not groups:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields])
    parts = []
    for key, paths in sorted(groups.items()):
        physical = schemas[key]
        readable = T.StructType([f for f in physical.fields if not isinstance(f.dataType, T.NullType)])
        scan = spark.read.schema(readable).parquet(*sorted(paths))
        parts.append(_cast_to(scan, physical, target))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Physical type names used in landing listings ('name:type' entries) and the Spark type each reads as.
PHYSICAL_TYPES: dict[str, T.DataType] = {
    "null": T.NullType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "large_string": T.StringType(),
    "bool": T.BooleanType(),
    "timestamp[us]": T.TimestampNTZType(),
    "timestamp[ns]": T.TimestampNTZType(),
}


def schema_from_entries(entries: list[str]) -> T.StructType:
    """A physical schema from listing entries such as 'SR_Flag:int64' (split at the first colon)."""
    fields = []
    for entry in entries:
        name, _, kind = entry.partition(":")
        fields.append(T.StructField(name, PHYSICAL_TYPES[kind], True))
    return T.StructType(fields)
