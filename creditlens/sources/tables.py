"""Reading the source tables with declared schemas.

`Tables` is the bundle of source DataFrames every operator takes. It reads
Parquet (one `<table>.parquet` file or folder per table under a root path),
CSV with a header, or a catalog database; `snapshots.py` copies the tables of the
operational database into such a folder. All readers apply the declared schema, so no job depends on inference, and the
reads stay lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.schemas import SOURCE_SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema, by column name, dropping extra columns.
    Instants become UTC wall time, whatever the session's time zone."""
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def cast(f: T.StructField):
        if isinstance(f.dataType, T.TimestampNTZType) and isinstance(kinds.get(f.name), T.TimestampType):
            return F.timestamp_add("MICROSECOND", F.unix_micros(f.name), F.lit("1970-01-01").cast("timestamp_ntz"))
        return F.col(f.name).cast(f.dataType)

    return df.select([cast(f).alias(f.name) for f in SOURCE_SCHEMAS[name].fields])


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as Parquet at `<root>/<name>.parquet`."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as CSV with a header at `<root>/<name>.csv`."""
    return (
        spark.read.schema(SOURCE_SCHEMAS[name])
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(f"{root.rstrip('/')}/{name}.csv")
    )


@dataclass
class Tables:
    """The five source tables (and, optionally, a saved model run)."""

    debtors: DataFrame
    brokers: DataFrame
    invoices: DataFrame
    debtors_history: DataFrame
    invoice_updates: DataFrame
    limit_proposals: DataFrame | None = None
    extra: dict = field(default_factory=dict)
    # True when `invoices` holds no repeated rows (see with_unique_invoices).
    unique_invoices: bool = False
    # When each debtor's invoices were open, stored for the limit model (see
    # `operators.exposure.model_open_intervals`).
    open_intervals: DataFrame | None = None

    @classmethod
    def parquet(cls, spark: SparkSession, root: str, with_proposals: bool = True) -> "Tables":
        def read(n):
            return read_parquet_table(spark, root, n)

        return cls(
            debtors=read("debtors"),
            brokers=read("brokers"),
            invoices=read("invoices"),
            debtors_history=read("debtors_history"),
            invoice_updates=read("invoice_updates"),
            limit_proposals=read("limit_proposals") if with_proposals else None,
        )

    @classmethod
    def csv(cls, spark: SparkSession, root: str) -> "Tables":
        def read(n):
            return read_csv_table(spark, root, n)

        return cls(
            debtors=read("debtors"),
            brokers=read("brokers"),
            invoices=read("invoices"),
            debtors_history=read("debtors_history"),
            invoice_updates=read("invoice_updates"),
        )

    @classmethod
    def catalog(cls, spark: SparkSession, database: str) -> "Tables":
        def read(n):
            return conform(spark.table(f"{database}.{n}"), n)

        return cls(
            debtors=read("debtors"),
            brokers=read("brokers"),
            invoices=read("invoices"),
            debtors_history=read("debtors_history"),
            invoice_updates=read("invoice_updates"),
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Tables":
        """Conform in-memory or derived frames to the declared schemas."""
        conformed = {k: conform(v, k) if k in SOURCE_SCHEMAS else v for k, v in frames.items()}
        return cls(**conformed)

    def with_unique_invoices(self, path: str) -> "Tables":
        """Write the invoices once without repeated rows to `path` (Parquet)
        and return tables that read them from there, marked so operators
        skip their own de-duplication. Reports built from the result share
        one de-duplication shuffle, and the written table cuts their
        lineage: a lost executor re-reads it instead of the raw source."""
        spark = self.invoices.sparkSession
        self.invoices.select(*[f.name for f in SOURCE_SCHEMAS["invoices"].fields]).distinct() \
            .write.mode("overwrite").parquet(path)
        written = spark.read.schema(SOURCE_SCHEMAS["invoices"]).parquet(path)
        return replace(self, invoices=written, unique_invoices=True)

    def register_views(self, spark: SparkSession) -> None:
        """Expose the tables as temporary views for ad-hoc SQL (`spark.sql`)."""
        for name in SOURCE_SCHEMAS:
            df = getattr(self, name, None)
            if df is not None:
                df.createOrReplaceTempView(name)

    def sql(self, spark: SparkSession, text: str, **params) -> DataFrame:
        """Run ad-hoc SQL over the tables (as temporary views named after
        them) with bound named parameters (`:name` markers), so values are
        never pasted into the text. Returns a lazy DataFrame."""
        self.register_views(spark)
        return spark.sql(text, args=params or None)
