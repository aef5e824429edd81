"""Releases are seen whole or not at all: reports, snapshots of the sources and
applied limit changes, also when a run stops part-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import  ts
from creditlens.functions.columns import display_round
from creditlens.operators.ranking import number_rows
from creditlens.plans.common import load
from creditlens.sources.reports import read_report, write_report
from creditlens.sources.tables import conform


class Stopped(Exception):
    pass


def rows(df):
    return sorted(map(repr, df.collect()))


def stop_at(monkeypatch, module, name, call):
    """Makes the given call of a function raise, as if the run were stopped there."""
    whole, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return whole(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)


def test_report_text_comes_back_unchanged(spark, scratch):
    # Made-up names with everything that CSV treats specially.
    names = [" both ends\t", "a,b", 'say "x"', '"', '\\"', "back\\", "two\nlines", "old\r\nlines", "é ñ", "#x", " ", "null", None]
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string").coalesce(1)
    assert write_report(df, f"{scratch}/r") == len(names)
    for reader in (read_report(spark, f"{scratch}/r", df.schema), read_report(spark, f"{scratch}/r").withColumn("id", F.col("id").cast("int"))):
        assert [r["name"] for r in reader.orderBy("id").collect()] == names


def test_rows_are_numbered_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 500).alias("x"), "id").repartition(7)
    found = number_rows(df, [F.desc("x"), F.asc("id")], "place").collect()
    assert [(r.x, r.id) for r in sorted(found, key=lambda r: r.place)] == sorted(((r.x, r.id) for r in found), key=lambda p: (-p[0], p[1]))
    assert sorted(r.place for r in found) == list(range(1, 1001))
    assert number_rows(df.limit(0), [F.asc("x")], "place").count() == 0


def test_display_rounding_takes_halves_to_even(spark):
    values = [0.125, 0.375, 2.675, -0.125, 1.005, None]
    found = spark.createDataFrame([(x,) for x in values], "x double").select(display_round("x").alias("x")).collect()
    assert [r.x for r in found] == [None if x is None else round(x * 100) / 100 for x in values]


def test_instants_become_utc_wall_time(spark):
    instants = spark.range(1).select(F.timestamp_seconds(F.lit(1_730_000_000)).alias("created_at"), F.lit("a").alias("original_id"),
                                     F.lit(5).alias("debtor_limit"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert conform(instants, "debtors_history").first().created_at == ts("2024-10-27 03:33:20")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
