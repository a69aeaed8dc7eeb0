"""Entity specifications and schema conformance.

An :class:`EntitySpec` describes one captured source table: the name of its
change table, the staged name of its ``id`` column and its business payload.
Every schema the library reads or writes is derived from a spec, so a new
source table needs only a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Capture columns every change table carries, in stored order.
CAPTURE_FIELDS = (
    ("start_lsn", T.BinaryType()),
    ("seqval", T.BinaryType()),
    ("operation", T.IntegerType()),
    ("update_mask", T.BinaryType()),
)


@dataclass(frozen=True)
class EntitySpec:
    """One captured source table.

    ``name`` is the entity ('customer'), ``table`` the change table
    ('cdc_customer'), ``key`` the staged name of its ``id`` column and
    ``payload`` the business columns other than ``id`` and ``last_modified``.
    """

    name: str
    table: str
    key: str
    payload: tuple[tuple[str, T.DataType], ...]

    @property
    def payload_names(self) -> list[str]:
        return [n for n, _ in self.payload]

    def change_schema(self) -> T.StructType:
        """Declared schema of the raw change table."""
        fields = [T.StructField(n, t, True) for n, t in CAPTURE_FIELDS]
        fields.append(T.StructField("id", T.LongType(), True))
        fields += [T.StructField(n, t, True) for n, t in self.payload]
        fields.append(T.StructField("last_modified", T.TimestampNTZType(), True))
        fields.append(T.StructField("command_id", T.IntegerType(), True))
        return T.StructType(fields)

    def staged_schema(self) -> T.StructType:
        """Schema of one staged batch."""
        fields = [
            T.StructField("start_lsn", T.BinaryType(), True),
            T.StructField("command_id", T.IntegerType(), True),
            T.StructField("operation", T.IntegerType(), True),
            T.StructField(self.key, T.LongType(), True),
        ]
        fields += [T.StructField(n, t, True) for n, t in self.payload]
        fields.append(T.StructField("last_modified", T.TimestampNTZType(), True))
        return T.StructType(fields)

    def dimension_schema(self) -> T.StructType:
        """Schema of the type 2 dimension built from this entity."""
        fields = [
            T.StructField("dimkey", T.LongType(), True),
            T.StructField(self.key, T.LongType(), True),
        ]
        fields += [T.StructField(n, t, True) for n, t in self.payload]
        fields.append(T.StructField("start_date", T.TimestampNTZType(), True))
        fields.append(T.StructField("end_date", T.TimestampNTZType(), True))
        return T.StructType(fields)

    def replica_schema(self) -> T.StructType:
        """Schema of the current copy of the source table."""
        fields = [T.StructField(self.key, T.LongType(), True)]
        fields += [T.StructField(n, t, True) for n, t in self.payload]
        fields.append(T.StructField("last_modified", T.TimestampNTZType(), True))
        fields.append(T.StructField("last_lsn", T.BinaryType(), True))
        return T.StructType(fields)

    def staged_columns(self) -> list[Column]:
        """Rename a change row to its staged form, in staged column order."""
        return [
            F.col("start_lsn"),
            F.col("command_id"),
            F.col("operation"),
            F.col("id").alias(self.key),
            *[F.col(n) for n in self.payload_names],
            F.col("last_modified"),
        ]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring ``df`` to ``schema``: select its fields by name and cast each once.

    Union by position silently moves values between columns; this makes every
    union a union by name over identical types.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark, schema: T.StructType) -> DataFrame:
    """An empty frame of ``schema``."""
    return spark.createDataFrame([], schema)
