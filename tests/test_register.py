"""The party register and the daily run, on rows made up for the tests."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import fingerprint_array
from transfergraph.operators.deliveries import INTRABANK_DAILY
from transfergraph.operators.party_register import REGISTER_RULES, party_register
from transfergraph.plans.daily import run_daily
from transfergraph.sinks.keyvalue import LookupFolder
from transfergraph.sources.channels import read_feed


def pid(number):
    return int(fingerprint_array([f"Intrabank{number}"])[0])


def feed_of(spark, channel, rows):
    """A feed from dicts; columns that a row leaves out are null."""
    names = channel.column_names
    return read_feed(spark, spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], channel.ddl), channel)


def expected_register(sides):
    """Join sides ``(numbers, name, channel, is_source)`` that share a number, one after the other."""
    parties = []
    for side in sides:
        numbers = {n for n in side[0] if n}
        if numbers:
            touched = [p for p in parties if p[0] & numbers]
            parties = [p for p in parties if not p[0] & numbers]
            parties.append((numbers.union(*[p[0] for p in touched]), [side, *[s for p in touched for s in p[1]]]))
    return {
        min(map(pid, numbers)): (
            sorted(numbers),
            sorted({s[1] for s in found if s[1] is not None}),
            sorted({s[2] for s in found}),
            sum(s[3] for s in found),
            sum(not s[3] for s in found),
        )
        for numbers, found in parties
    }


def test_register_joins_numbers_across_feeds(spark):
    rng = random.Random(3)
    number = lambda: rng.choice([None, 0, *range(1, 60)])
    text = lambda n: rng.choice([None, "N/A", " 7"]) if not n else f"0{n}" if rng.random() < 0.3 else str(n)
    sides, feeds = [], []
    # columns of the account, the tax number and the name of both sides
    columns = {
        "Intrabank": [("senderaccountnumber", "sendertaxnumber", "sendername"), ("receiveraccountnumber", "receivertaxnumber", "receivername")],
        "Kasoutgoing": [("senderaccountnumber", "senderidentitynumber", "sendername"), ("receiveraccountnumber", "receiveridentitynumber", "receivername")],
        "Cheque": [("draweraccountno", "drawetaxnumber", "drawername"), ("accountnumber", None, None)],
    }
    for rule in REGISTER_RULES:
        channel, rows = rule.channel, []
        kinds = dict(channel.columns)
        for _ in range(12 if channel.tag in columns else 0):
            row = {"paymentaccountnumber": 1, "senderphone": "5", "receiverphone": "5"}
            for is_source, (account, tax, name) in zip((True, False), columns[channel.tag]):
                a, t, who = number(), number() if tax else None, rng.choice([None, "A", "a "]) if name else None
                row |= {account: a if kinds[account] == "int" else text(a), tax: text(t), name: who}
                sides.append(((a, t), who, channel.tag, is_source))
            rows.append(row)
        feeds.append((feed_of(spark, channel, rows + rows[:2]), rule))
        sides += sides[len(sides) - 2 * len(rows) :][:4] if rows else []
    rows = party_register(feeds).collect()
    got = {r["partyid"]: (r["numbers"], r["names"], r["channels"], r["sent"], r["received"]) for r in rows}
    assert len(rows) == len(got) and got == expected_register(sides)
    assert any(len(p[2]) > 1 for p in got.values())


def test_remittance_names_are_joined(spark):
    rule = next(r for r in REGISTER_RULES if r.channel.tag == "Moneygram")
    row = {"senderaccountnumber": 5, "senderfirstname": "ADA", "senderlastname": "L", "receiverfirstname": "B"}
    found = party_register([(feed_of(spark, rule.channel, [row]), rule)]).collect()
    assert [tuple(r) for r in found] == [(pid(5), [5], ["ADA L"], ["Moneygram"], 1, 0)]


def test_daily_runs_follow_their_deliveries(spark, tmp_path):
    def delivery(number, *transfers):
        return [
            {"moneytransferid": i, "senderaccountnumber": a, "receiveraccountnumber": b, "sendermoneytransfertype": kind,
             "totalamount": "5", "isactive": 1, "transfertime": datetime(2026, 1, number), "deliveryno": number}
            for i, a, b, kind in transfers
        ]

    store = LookupFolder(str(tmp_path / "lookup"))
    run = lambda rows: {
        r["vertexid"]: (r["componentid"], r["triangles"])
        for r in run_daily(spark, feed_of(spark, INTRABANK_DAILY, rows), "test_daily_", store).collect()
    }
    everybody = lambda members, triangles: {pid(m): (min(map(pid, members)), triangles) for m in members}
    first = delivery(1, (1, 11, 12, 1), (2, 12, 13, 1), (3, 13, 11, 1), (4, 13, 14, 1))
    assert run(first) == everybody([11, 12, 13, 14], 1) | {pid(14): (min(map(pid, [11, 12, 13, 14])), 0)}
    # transfer 4 now gives no edge, and transfer 3 goes to another party: the triangle is gone
    second = delivery(2, (4, 13, 14, 2), (3, 15, 16, 1))
    after = everybody([11, 12, 13], 0) | everybody([15, 16], 0)
    assert run(first + second) == after
    versions = spark.table("test_daily_transfer").inputFiles()
    assert run(first + second) == run(second) == after
    assert spark.table("test_daily_transfer").inputFiles() == versions
    assert sorted(r[0] for r in spark.table("test_daily_delivery").collect()) == [1, 2]
    keys = spark.table("test_daily_cc").select(F.col("vertexid").cast("string").alias("key"))
    assert {int(r["key"]): int(r["value"]) for r in store.read(keys).collect()} == {v: c for v, (c, _) in after.items()}
