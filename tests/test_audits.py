import datetime as dt
import random

from pyspark.sql import functions as F

from tickerforge.plans import audits
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_raw
from tickerforge.specs import BASIC_INFO, PRICE_DATA

T = dt.datetime(2024, 5, 1, 12, 0, 0)


def envelopes(spark, rows):
    return spark.createDataFrame([(rid, data, T + dt.timedelta(minutes=m), None) for rid, data, m in rows],
                                 ENVELOPE_SCHEMA)


def profile(phone, city="Ashdale"):
    return '{"symbol":"X","industry":"Banks","sector":"F","employee_count":5,"city":"%s","phone":"%s"}' % (
        city, phone)


def test_profile_versions_across_days_and_returns(spark):
    rows = [("a", profile("1"), 0), ("b", profile("1"), 10), ("c", profile("2"), 20),
            ("d", profile("2"), 60 * 24), ("e", profile("1"), 60 * 24 + 5), ("f", profile("1"), 60 * 72)]
    got = audits.profile_versions(envelopes(spark, rows)).orderBy("valid_from").collect()
    assert [(r.phone, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("1", T, T + dt.timedelta(minutes=20), False),
        ("2", T + dt.timedelta(minutes=20), T + dt.timedelta(minutes=60 * 24 + 5), False),
        ("1", T + dt.timedelta(minutes=60 * 24 + 5), None, True),
    ]


def test_profile_versions_match_a_walk_over_each_timeline(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        symbol = rnd.choice(["X", "Y", "Z"])
        data = ('{"symbol":"%s","industry":"Banks","sector":"F","employee_count":%d,"phone":"%s"}'
                % (symbol, rnd.choice([5, 6]), rnd.choice(["1", "2"])))
        minute = rnd.choice([rnd.randrange(0, 60 * 72), rnd.randrange(0, 90)])
        rows.append((f"r{i:03d}", data, minute))
        # Exact copies of an envelope, a hot group inside one hour.
        rows.extend([(f"r{i:03d}", data, minute)] * rnd.choice([0, 0, 3]))
    want = []
    for symbol in ["X", "Y", "Z"]:
        timeline = sorted({(T + dt.timedelta(minutes=m), rid, d) for rid, d, m in rows if '"%s"' % symbol in d})
        starts, prev = [], None
        for ts, _, d in timeline:
            if d != prev:
                starts.append((ts, d))
            prev = d
        for k, (ts, d) in enumerate(starts):
            nxt = starts[k + 1][0] if k + 1 < len(starts) else None
            want.append((symbol, d.split('"phone":"')[1][0], ts, nxt))
    got = [(r.symbol, r.phone, r.valid_from, r.valid_to)
           for r in audits.profile_versions(envelopes(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_key_quality_counts_missing_null_and_wrong_types(spark):
    rows = [("a", '{"symbol":"X","employee_count":"12","phone":null}', 0), ("b", "not json", 1),
            ("c", '{"symbol":5,"employee_count":12.5}', 2)]
    got = {r.json_key: (r.envelopes, r.missing, r.nulls, r.wrong_type)
           for r in audits.key_quality(envelopes(spark, rows), BASIC_INFO).collect()}
    assert got["symbol"] == (3, 1, 0, 1)
    assert got["employee_count"] == (3, 1, 0, 1)
    assert got["phone"] == (3, 2, 1, 0)


def test_duplicates_counts_repeats_and_versions(spark):
    rows = [("a", '{"symbol":"X","date":"2024-01-02","close":1.0}', 0),
            ("a", '{"symbol":"X","date":"2024-01-02","close":1.0}', 0),
            ("b", '{"symbol":"X","date":"2024-01-02","close":2.0}', 1),
            ("c", '{"symbol":"Y","date":"2024-01-02","close":2.0}', 1)]
    r = audits.duplicates(envelopes(spark, rows), PRICE_DATA).first()
    assert (r.envelopes, r.repeated_envelopes, r.keys, r.multi_version_keys, r.max_envelopes_per_key) == (4, 1, 2, 1, 3)


def test_arrival_lag_lower_median(spark):
    rows = [(f"r{i}", '{"symbol":"X","date":"2024-04-%02d"}' % d, 0) for i, d in enumerate([30, 29, 28, 27])]
    rows.append(("bad", '{"symbol":"X","date":"2024-04-31"}', 0))
    r = audits.arrival_lags(envelopes(spark, rows)).first()
    assert (r.envelopes, r.median_lag_days, r.max_lag_days) == (4, 2, 4)


def test_sketches_stay_within_bounds(spark, sf):
    raw = read_raw(spark, sf, PRICE_DATA.raw_table)
    b = audits.bronze(raw, PRICE_DATA, keep_envelope=True)
    exact = {r.d: r.n for r in b.groupBy(audits.utc_day(F.col("_airbyte_extracted_at")).alias("d"))
             .agg(F.countDistinct("symbol", "date").alias("n")).collect()}
    for r in audits.distinct_keys_per_day(raw).collect():
        n = exact[r.sync_day]
        assert r.distinct_keys == n if n < 100 else abs(r.distinct_keys - n) <= 0.05 * n


def test_quantiles_respect_rank_error(spark):
    rng = random.Random(1)
    vols = [rng.randint(0, 10**6) for _ in range(5000)] + [7] * 500
    df = spark.createDataFrame([(dt.date(2024, 1, 1 + i % 28), v) for i, v in enumerate(vols)],
                               "date date, volume bigint")
    r = audits.volume_quantiles(df).first()
    s = sorted(vols)
    n = len(s)
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        lo = next(i for i, x in enumerate(s) if x == v) + 1
        hi = max(i for i, x in enumerate(s) if x == v) + 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
