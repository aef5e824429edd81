"""How likely open invoices are to be paid late, learnt from past payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import AMOUNT, as_date, dollars, midnight, whole_days
from creditlens.operators.intervals import dedupe_by
from creditlens.operators.skew import split_join
from creditlens.sources.tables import Tables

#: A debtor's own payments count as much as this many payments of an average one.
AVERAGE_PAYMENTS = 3.0
FITTING_ROUNDS = 5


def _dot(values: Column, weights: list[float]) -> Column:
    """The sum of an array's entries times fixed weights."""
    products = F.zip_with(values, F.array(*map(F.lit, weights)), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _pace(hazards: list[float]) -> Column:
    """How fast a debtor pays, against what its invoices' ages let one expect."""
    return (F.col("payments") + AVERAGE_PAYMENTS) / (_dot(F.col("at_risk"), hazards) + AVERAGE_PAYMENTS)


def payment_hazards(invoices: DataFrame, late_days: int) -> tuple[DataFrame, list[float]]:
    """A survival model of payment: the pace of each debtor (debtor_id, pace) and the
    rate at which invoices of an average debtor are paid on each day of their age.

    `invoices` has debtor_id, age (days from approval to payment, or until now) and
    paid. Only ages up to `late_days` whole days count. Each invoice adds the days it
    was open to its debtor's time at risk, so unpaid ones count too. The rates and
    paces are fitted in turns; between them Spark adds up one row per debtor, and
    only one number per day of age reaches the driver.
    """
    days = range(late_days + 1)
    day = F.least(F.floor("age"), F.lit(late_days + 1)).cast("int")
    # First to at most one row per debtor and day, however many invoices it has.
    ends = invoices.withColumn("day", day).groupBy("debtor_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("age") - F.col("day")).alias("part"), F.count(F.when(F.col("paid"), 1)).alias("paid"))
    own = ends.groupBy("debtor_id").agg(
        F.sum(F.when(F.col("day") <= late_days, F.col("paid")).otherwise(0)).alias("payments"),
        F.collect_list(F.struct("day", F.col("n").cast("double").alias("n"), "part")).alias("ends"))

    def open_on(day):
        """Days that the debtor's invoices spent at this age, a day or a part of it each."""
        return F.aggregate("ends", F.lit(0.0), lambda total, x: total + F.when(x["day"] > day, x["n"]).when(
            x["day"] == day, x["part"]).otherwise(0.0))

    own = own.select("debtor_id", "payments", F.transform(F.sequence(F.lit(0), F.lit(late_days)), open_on).alias("at_risk")).checkpoint()
    paid = {r["day"]: r["n"] for r in ends.groupBy("day").agg(F.sum("paid").alias("n")).collect()}
    hazards, pace = [0.0] * len(days), F.lit(1.0)
    for _ in range(FITTING_ROUNDS):
        exposed = own.select(pace.alias("pace"), F.posexplode("at_risk")).groupBy("pos").agg(F.sum(F.col("col") * F.col("pace")).alias("sum"))
        for r in exposed.collect():
            hazards[r["pos"]] = paid.get(r["pos"], 0) / r["sum"] if r["sum"] > 0 else 0.0
        pace = _pace(hazards)
    return own.select("debtor_id", pace.alias("pace")), hazards


def late_payment_risk(t: Tables, as_of, late_days: int = 60) -> DataFrame:
    """For each invoice open at `as_of` midnight, the probability that it takes more
    than `late_days` whole days from approval to payment.

    It is certain for older invoices. For others it follows from their age and from
    how fast their debtor has paid so far (`payment_hazards`), a debtor with few
    payments counting as nearly average. Nothing dated `as_of` or later is used. If
    no invoice was ever paid, every risk is 1.
    """
    tick = midnight(as_date(as_of))
    known = dedupe_by(t.invoices.where(F.col("approved_date") < tick).select("id", "debtor_id", AMOUNT, "approved_date", "paid_date"),
                      unique=t.unique_invoices)
    paid = F.coalesce(F.col("paid_date") < tick, F.lit(False))
    until = F.when(paid, F.col("paid_date")).otherwise(tick)
    known = known.select("id", "debtor_id", AMOUNT, paid.alias("paid"), whole_days("approved_date", tick).alias("age_days"),
                         (F.timestamp_diff("SECOND", F.col("approved_date"), until) / 86400.0).alias("age"))
    paces, hazards = payment_hazards(known.where("age >= 0"), late_days)
    rest = [sum(hazards[j:]) for j in range(len(hazards))]
    day = F.floor("age").cast("int") + 1

    def at(values):
        return F.element_at(F.array(*map(F.lit, values)), day)

    ahead = at(rest) - (F.col("age") + 1 - day) * at(hazards)
    risk = F.when(F.col("age_days") > late_days, 1.0).otherwise(F.exp(-F.greatest(ahead, F.lit(0.0)) * F.col("pace")))
    return split_join(known.where(~F.col("paid")), paces, "debtor_id", "left", "id").select(
        "id", "debtor_id", dollars(AMOUNT).alias("amount"), "age_days", risk.alias("late_risk"))
