"""Published reports: CSV with a header, written from the executors.

Dates are ISO text and non-finite numbers (NaN, infinities) are written as empty
values, so spreadsheets and BI tools read them without surprises. Text is written
as it is, blanks at its ends, quotes and line breaks included; only empty text
can't be told from NULL. Jobs publish reports in releases (`releases.py`), so that
readers never see half a report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), where
    jobs keep lineage cuts, stream checkpoints and run outputs."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/creditlens/{job}/{uuid.uuid4().hex}"


def for_export(df: DataFrame) -> DataFrame:
    """Dates and timestamps as ISO text; NaN and infinities as NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


#: Quotes inside text are doubled, as spreadsheets do.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report(df: DataFrame, path: str) -> int:
    """Write the report at `path` (CSV, header, empty for NULL), in place of any
    former one, and return its number of rows, counted while it is written."""
    written = Observation()
    for_export(df).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return written.get["rows"]


def read_report(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a report back, as text or with the types of `schema`."""
    reader = spark.read.options(**CSV_FORMAT, multiLine="true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    return reader.csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table at `path` whole."""
    df.write.mode("overwrite").parquet(path)
