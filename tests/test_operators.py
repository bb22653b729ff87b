import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickerforge.functions.json_fields import json_kind, parse_object, typed_field
from tickerforge.operators.asof import asof_join
from tickerforge.operators.latest import latest_per_key
from tickerforge.operators.merge import merge_by_key, merge_latest, sync_schema
from tickerforge.operators.numbering import dense_numbers
from tickerforge.operators.quality import not_null_report, unique_report
from tickerforge.plans.holdings import concentration
from tickerforge.specs import JsonField

FIELDS = (JsonField("s", "s", "text"), JsonField("i", "i", "int"), JsonField("f", "f", "float"))


def test_json_fields_fill_defaults_and_keep_exact_integers(spark):
    texts = ['{"s":"á","i":1,"f":1.5}', '{"s":null,"i":null,"f":null}', '{"S":"a"}', '{bad',
             '{"i":2.81534E9,"f":3}', '{"i":9007199254740993}', '{"s":5,"i":"7","f":"1.5"}',
             '{"s":true,"i":[1]}', '{"s":"M\\u00fcnz","i":-7.9}', '[1,2]']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    p = parse_object(F.col("j"), FIELDS)
    got = [tuple(r) for r in df.select(*[typed_field(p, f) for f in FIELDS]).collect()]
    assert got == [
        ("á", 1, 1.5), ("", 0, 0.0), ("", 0, 0.0), ("", 0, 0.0), ("", 2815340000, 3.0),
        ("", 9007199254740993, 0.0), ("5", 7, 0.0), ("true", 0, 0.0), ("Münz", -7, 0.0), ("", 0, 0.0),
    ]


def test_json_fields_without_defaults_keep_nulls(spark):
    df = spark.createDataFrame([('{"s":null}',)], "j string")
    p = parse_object(F.col("j"), FIELDS)
    assert tuple(df.select(*[typed_field(p, f, fill=False) for f in FIELDS]).first()) == (None, None, None)


def test_json_kind(spark):
    df = spark.createDataFrame([('{"a":1,"b":"x","c":null,"d":[1]}',), ("not json",)], "j string")
    got = df.select(*[json_kind(F.col("j"), k).alias(k) for k in "abcde"]).collect()
    assert tuple(got[0]) == ("number", "string", "null", "other", "missing")
    assert tuple(got[1]) == ("missing",) * 5


def test_latest_per_key_matches_brute_force_with_ties_and_null_keys(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        k = rng.choice(["a", "b", "c", None])
        rows.append((k, rng.randint(0, 3), rng.randint(0, 5), f"v{i}"))
    df = spark.createDataFrame(rows, "k string, t int, u int, v string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["t", "u"], null_keys_distinct=True).collect()),
                 key=str)
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or (r[1], r[2], r[3]) > (best[r[0]][1], best[r[0]][2], best[r[0]][3]):
            best[r[0]] = r
    want = sorted(list(best.values()) + [r for r in rows if r[0] is None], key=str)
    assert got == want


def test_merge_by_key_keeps_untouched_and_in_batch_duplicates(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("b", 20), ("b", 21), ("c", 3)], "k string, v int")
    got = sorted(tuple(r) for r in merge_by_key(stored, new, ["k"]).collect())
    assert got == [("a", 1), ("b", 20), ("b", 21), ("c", 3)]


def test_merge_latest_ignores_older_late_rows(spark):
    stored = spark.createDataFrame([("a", 5, "new"), ("b", 1, "old")], "k string, t int, v string")
    new = spark.createDataFrame([("a", 3, "late"), ("b", 2, "newer")], "k string, t int, v string")
    got = sorted(tuple(r) for r in merge_latest(stored, new, ["k"], ["t"]).collect())
    assert got == [("a", 5, "new"), ("b", 2, "newer")]


def test_sync_schema_adds_drops_and_casts(spark):
    stored = spark.createDataFrame([("k1", "a", "b", 7)], "k string, a string, b string, n bigint")
    model = spark.createDataFrame([], "k string, a string, c string, n int").schema
    got = sync_schema(stored, model)
    assert got.columns == ["k", "a", "c", "n"]
    assert tuple(got.first()) == ("k1", "a", "", 7)
    assert dict(got.dtypes)["n"] == "int"


def test_dense_numbers_follow_order_and_are_dense(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), rng.randint(0, 10_000)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "run int, k int")
    got = dense_numbers(spark, df, ["run", "k"], "id", start=101).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(101, 101 + len(rows)))
    by_order = [r.id for r in sorted(got, key=lambda r: (r.run, r.k))]
    assert by_order == sorted(by_order)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(11)
    ref = [("s%d" % rng.randint(0, 2), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), float(i))
           for i in range(60)]
    ref = list({(s, d): (s, d, v) for s, d, v in ref}.values())
    ref += [("s1", None, 99.0), (None, dt.date(2024, 1, 5), 98.0)]
    probe = [("s%d" % rng.randint(0, 3), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(-3, 33)), i)
             for i in range(80)]
    # A hot key and time, NULL keys and NULL times.
    probe += [("s1", dt.date(2024, 1, 20), 100 + i) for i in range(40)]
    probe += [(None, dt.date(2024, 1, 9), 200), ("s1", None, 201), (None, None, 202)]
    r = spark.createDataFrame(ref, "symbol string, ref_date date, v double")
    p = spark.createDataFrame(probe, "symbol string, date date, i int")
    got = sorted((tuple(x) for x in asof_join(p, r, ["symbol"], "date", "ref_date", ["ref_date", "v"]).collect()),
                 key=str)
    want = []
    for s, d, i in probe:
        cands = [x for x in ref if s is not None and d is not None and x[0] == s and x[1] is not None and x[1] <= d]
        best = max(cands, key=lambda x: x[1]) if cands else (None, None, None)
        want.append((s, d, i, best[1], best[2]))
    assert got == sorted(want, key=str)


def test_checks_count_nulls_and_repeats(spark):
    df = spark.createDataFrame([("A", 1), ("A", None), ("A", 3), ("B", 4), (None, 5), (None, None)],
                               "symbol string, x int")
    nn = {r.column_name: r.failures for r in not_null_report({"m": df}, {"m": ["symbol", "x"]}).collect()}
    assert nn == {"symbol": 2, "x": 2}
    u = unique_report({"m": df}, {"m": ["symbol"]}).first()
    assert (u.failures, u.passed) == (1, False)


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.005, 1.0), (1.015, 1.01), (0.545, 0.55)])
def test_half_even_examples(spark, value, expected):
    from tickerforge.functions.numeric import round2_half_even
    assert spark.range(1).select(round2_half_even(F.lit(value))).first()[0] == expected


def test_concentration_matches_brute_force(spark):
    rng = random.Random(5)
    day = dt.date(2024, 3, 31)
    rows = [("HOT", day, f"h{i}", rng.choice([0, 10, 10, 20, 35, 500])) for i in range(400)]
    rows += [("FEW", day, f"h{i}", 7) for i in range(3)]
    rows += [("ZERO", day, f"h{i}", 0) for i in range(12)]
    rows += [("NULLS", day, "h0", None), ("NULLS", day, "h1", 4)]
    df = spark.createDataFrame(rows, "symbol string, date date, holder string, shares bigint").repartition(8)
    got = {r.symbol: (r.holders, r.total_shares, r.top10_shares, r.top10_share)
           for r in concentration(df).collect()}
    want = {}
    for s in {r[0] for r in rows}:
        shares = [r[3] for r in rows if r[0] == s]
        present = [x for x in shares if x is not None]
        total = sum(present) if present else None
        ranked = sorted(shares, key=lambda x: (x is not None, x if x is not None else 0), reverse=True)[:10]
        top = sum(x for x in ranked if x is not None)
        want[s] = (len(shares), total, top, top / total if total else None)
    assert got == want
