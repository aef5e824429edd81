"""Debtor accounts that belong to one company, by their names and registry
numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import AMOUNT, as_date, col, dollars, midnight, open_at
from creditlens.operators.components import connected_components
from creditlens.operators.intervals import dedupe_by
from creditlens.operators.monitor import BLOCKED_LIMIT_CENTS
from creditlens.operators.skew import split_join
from creditlens.sources.tables import Tables

WHITE_SPACE = r"[ \t\r\n]+"


def plain_name(name) -> Column:
    """A name in lower case, without white space at its ends and with one blank for
    each run of it inside; NULL if nothing remains."""
    text = F.trim(F.regexp_replace(F.lower(col(name)), WHITE_SPACE, " "))
    return F.when(text != "", text)


def linked_debtors(t: Tables) -> DataFrame:
    """The company of every debtor: (id, company_id).

    Debtors are linked by equal names (see `plain_name`) and by a registry number
    they share; links chain. company_id is the smallest id of the company.
    """
    names = t.debtors.select("id", F.struct(F.lit("name").alias("kind"), plain_name("name").alias("value")).alias("mark"))
    number = F.trim(F.regexp_replace("dot", rf"^{WHITE_SPACE}|{WHITE_SPACE}$", ""))
    numbers = t.brokers.select(F.col("debtor_id").alias("id"), F.struct(F.lit("dot").alias("kind"), number.alias("value")).alias("mark")).join(
        t.debtors.select("id"), "id", "left_semi")
    marks = names.unionAll(numbers).where("mark.value <> ''").distinct()
    # One debtor stands for each name or number, so links grow with the debtors
    # however many share one.
    first = marks.groupBy("mark").agg(F.min("id").alias("first"))
    companies = connected_components(split_join(marks, first, "mark", "inner", "id").select("id", "first"))
    return t.debtors.select("id").join(companies, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("company_id"))


def linked_debtor_exposure(t: Tables) -> DataFrame:
    """Per debtor, the joint open volume of its company's accounts beside their
    largest limit, in cents. The sentinel limit of blocked debtors doesn't count."""
    accounts = linked_debtors(t).checkpoint()
    limit = F.when(F.col("debtor_limit") != BLOCKED_LIMIT_CENTS, F.col("debtor_limit"))
    companies = accounts.join(t.debtors, "id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("approved_total").alias("company_open"), F.max(limit).alias("largest_limit"))
    return split_join(accounts, companies, "company_id", "inner", "id").select(
        "id", "company_id", "accounts", "company_open", "largest_limit",
        F.coalesce(F.col("company_open") >= F.col("largest_limit"), F.lit(False)).alias("over_limit"))


def misbooked_invoices(t: Tables, as_of) -> DataFrame:
    """Invoices typed with the name of another debtor than the one they are booked
    to, and that debtor if only one has the name."""
    named = t.debtors.select("id", plain_name("name").alias("_name")).where("_name IS NOT NULL")
    holders = named.groupBy("_name").agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("_holder"))
    invoices = dedupe_by(t.invoices.select("id", "debtor_id", "debtor_selected_name", AMOUNT, "approved_date", "paid_date"),
                         unique=t.unique_invoices).withColumn("_name", plain_name("debtor_selected_name"))
    own = named.select(F.col("id").alias("debtor_id"), F.col("_name").alias("_own"))
    # Most invoices carry their own debtor's name and go before the second join.
    other = split_join(invoices.where("_name IS NOT NULL"), own, "debtor_id", "left", "id").where("_own IS NULL OR _own <> _name")
    return split_join(other, holders, "_name", "inner", "id").select(
        "id", "debtor_id", "debtor_selected_name", "candidates",
        F.when(F.col("candidates") == 1, F.col("_holder")).alias("suggested_debtor_id"), dollars(AMOUNT).alias("amount"),
        open_at(midnight(as_date(as_of))).alias("is_open"))
