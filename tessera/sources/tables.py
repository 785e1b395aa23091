"""Named Parquet tables inside one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.times import ntz_as_utc
from tessera.session import new_path


def read_table(spark: SparkSession, base: str, name: str, utc_wall_clock: bool = False) -> DataFrame:
    """Read ``{base}/{name}.parquet``.

    With ``utc_wall_clock``, timestamp columns stored without a zone are
    read as UTC instants, independent of the session time zone.
    """
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return as_utc_instants(df) if utc_wall_clock else df


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that several uses share one computation."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_utc_instants(df: DataFrame) -> DataFrame:
    """Timestamp columns without a zone read as UTC instants."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    return df.withColumns({c: ntz_as_utc(F.col(c)) for c in ntz}) if ntz else df
