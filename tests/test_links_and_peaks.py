"""Companies found through chains of links, and peaks of balances in windows,
against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from builders import d, debtor, invoice, tables, ts
from creditlens.operators import exposure as ex
from creditlens.operators import limits as lm
from creditlens.operators.companies import linked_debtor_exposure
from creditlens.operators.components import connected_components
from creditlens.operators.intervals import window_peaks
from creditlens.operators.skew import ROWS_PER_SPLIT_CONF


def plain_components(links):
    place = {x: x for pair in links for x in pair if None not in pair and pair[0] != pair[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a in place and b in place and place[a] != place[b]:
                place[a] = place[b] = min(place[a], place[b])
                changed = True
    return place


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    order = list(range(60))
    rng.shuffle(order)
    shuffled = [(f"s{a:02}", f"s{b:02}") for a, b in zip(order, order[1:])]
    star = [("z", f"y{i}") for i in range(300)]
    loose = [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(50)]
    links = chain + shuffled + star + loose + star[:5] + [("a", None), (None, "b"), ("q", "q")]
    spark.conf.set(ROWS_PER_SPLIT_CONF, "20")  # Busy nodes are split.
    try:
        found = connected_components(spark.createDataFrame(links, "left string, right string").repartition(4)).collect()
    finally:
        spark.conf.unset(ROWS_PER_SPLIT_CONF)
    wanted = plain_components(links)
    assert {r.node: r.component for r in found} == wanted and len(found) == len(wanted)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_companies_chain_over_names_and_numbers(spark):
    t = tables(spark, debtors=[
        debtor("d1", 500, 300, name="Acme\t Freight "), debtor("d2", 100, 400, name="ACME freight"), debtor("d3", None, None, name="Other"),
        debtor("d4", 600, 5, status=None, name="Fourth"), debtor("d5", 100, 9, name="Alone"), debtor("d6", 7, 7, name="acmé freight")],
        brokers=[("d2", "m", " 77\t"), ("d3", "m", "77"), ("d3", "m", "88"), ("d4", None, "88"), ("d4", None, "88"), ("gone", "m", "99"),
                 ("d5", "m", "99"), ("d5", "m", ""), ("d6", "m", " "), (None, "m", "77"), ("d6", "m", None)])
    found = {r.id: tuple(r)[1:] for r in linked_debtor_exposure(t).collect()}
    company = ("d1", 4, 705, 600, True)
    assert found == {"d1": company, "d2": company, "d3": company, "d4": company,
                     "d5": ("d5", 1, 9, None, False), "d6": ("d6", 1, 7, 7, True)}


def test_peaks_equal_a_look_at_every_day(spark):
    rng, start = random.Random(8), dt.date(2001, 1, 1)

    def day(i):
        return start + dt.timedelta(days=i)

    runs, amounts = [], {}
    for key in "ab":
        at = 0
        while at < 300:
            length, amount = rng.randrange(1, 50), rng.choice([None, -5, 0, 7, rng.randrange(1000)])
            if rng.random() < 0.7:
                runs.append((key, day(at), day(at + length - 1), amount))
                amounts |= {(key, at + i): amount for i in range(length)}
            at += length
    windows = [(key, f, f + rng.randrange(-1, 90), "x") for key in "abc" for f in range(-20, 330, 9)]
    windows += windows[:3]
    found = window_peaks(spark.createDataFrame(runs, "k string, run_start date, run_end date, open_amount long"), ["k"],
                         spark.createDataFrame([(k, day(a), day(b), x) for k, a, b, x in windows], "k string, first date, last date, x string"),
                         "first", "last").collect()

    def peak(key, a, b):
        seen = [amounts.get((key, i), 0) for i in range(a, b + 1)]
        return max((x for x in seen if x is not None), default=None)

    assert sorted(map(repr, found)) == sorted(
        f"Row(k={k!r}, first={day(a)!r}, last={day(b)!r}, x={x!r}, peak={peak(k, a, b)!r})" for k, a, b, x in windows)


def test_uptake_of_raises_and_cuts(spark):
    t = tables(spark, history=[
        ("1", 1000, ts("2001-01-01 00:00:00")), ("1", 2000, ts("2001-03-10 12:00:00")), ("1", 1500, ts("2001-03-10 12:00:00")),
        ("1", 2000, ts("2001-03-12 12:00:00")), ("1", None, ts("2001-03-20 12:00:00")), ("1", 500, ts("2001-05-01 00:00:00")),
        ("1", 900, ts("2001-05-10 23:00:00")), ("1", 950, ts("2001-05-11 00:00:00")), ("gone", 5, ts("2001-01-01 00:00:00"))],
        invoices=[invoice("i1", "1", 700, "2001-03-10 00:00:00"), invoice("i1", "1", 700, "2001-03-10 00:00:00"),
                  invoice("i2", "1", 500, "2001-04-09 10:00:00", "2001-04-10 00:00:00"), invoice("i3", "1", None, "2001-03-01 00:00:00")])
    found = [tuple(r)[1:] for r in ex.limit_change_uptake(t, d("2001-05-10")).orderBy("changed_at").collect()]
    # The second invoice is open at one midnight only, a day after the window ends.
    assert found == [(ts("2001-03-10 12:00:00"), 10.0, 20.0, 0.0, 7.0, 30, False, None),
                     (ts("2001-05-01 00:00:00"), 20.0, 5.0, 12.0, 7.0, 9, None, False),
                     (ts("2001-05-10 23:00:00"), 5.0, 9.0, 7.0, None, 0, None, None)]


def test_backtest_outcomes_equal_a_plain_loop(spark):
    rng, as_of = random.Random(5), d("2026-06-10")
    ids = [f"d{i}" for i in range(12)]
    invoices = [invoice(f"i{i}", rng.choice(ids), rng.randrange(1, 9) * 400_000, str(d("2026-02-01") + dt.timedelta(days=rng.randrange(129))),
                        rng.choice([None, str(d("2026-06-01"))])) for i in range(90)]
    invoices = [x if x[7] is None or x[7] >= x[6] else (*x[:7], None) for x in invoices]
    history = [(i, rng.choice([None, 100, 900_000, 2_500_000]), ts(f"2026-0{rng.randrange(2, 6)}-10 10:00:00")) for i in ids for _ in range(2)]
    t = tables(spark, debtors=[debtor(i) for i in ids], invoices=invoices, history=history)
    mondays = [d("2026-06-08") - dt.timedelta(days=7 * i) for i in range(13)]
    recommended = {(r, i): rng.choice([10_000, 20_000]) for r in mondays[1:] for i in ids if rng.random() < 0.8}
    backtest = spark.createDataFrame([(r, i, mc, x) for (r, i), x in recommended.items() for mc in "ab"],
                                     "run_date date, id string, mc string, adjusted_broker_limit_2 long")
    found = {r.run_date: tuple(r)[1:] for r in lm.limit_backtest_outcomes(t, as_of, backtest).collect()}
    balance = {(r.id, r.snapshot_date): r.approved_amount for r in ex.open_volume_trailing(t, as_of).collect()}
    live = {(r.original_id, r.snapshot_date): r.debtor_limit for r in ex.limit_history_trailing(t, as_of).collect()}
    for run in mondays:
        days = [run + dt.timedelta(days=i) for i in range(1, 31) if run + dt.timedelta(days=i) <= as_of]
        mine = [(i, x) for (r, i), x in recommended.items() if r == run]
        limits = {i: live.get((i, run)) for i, _ in mine}

        def reached(i, limit):
            return limit is not None and any(balance.get((i, x), 0) >= limit for x in days)

        assert found[run] == (len(days), len(mine), sum(reached(i, x) for i, x in mine), sum(reached(i, limits[i]) for i, _ in mine),
                              sum(x for _, x in mine), sum(x or 0 for x in limits.values()))
    assert len(found) == 13
