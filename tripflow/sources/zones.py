"""The zone lookup: LocationID -> Borough, Zone, service_zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published lookup CSV (with header) under a declared schema.

    Texts such as 'N/A' stay text; only empty fields become NULL.
    """
    return spark.read.csv(path, header=True, schema=ZONE_SCHEMA, enforceSchema=False)
