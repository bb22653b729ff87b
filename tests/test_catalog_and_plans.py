import pytest

from tickerforge.plans import audits, gold, holdings, pipeline, prices, ratings
from tickerforge.sources.catalog import publish_layers
from tickerforge.sources.store import TableStore, fresh_folder
from tickerforge.plans.silver import build_silver
from tickerforge.sources.tables import ENVELOPE_SCHEMA, read_batches, table_path
from tickerforge.specs import ENTITIES, PRICE_DATA

LAZY = [prices.daily_returns, prices.rolling_volatility_20d, prices.moving_averages, prices.top_volume_days,
        prices.market_cap_rank_monthly, prices.monthly_summary_by_sector, holdings.holders_value_check,
        holdings.holder_concentration_top10, ratings.rating_price_reaction, ratings.rating_consensus,
        audits.raw_duplicate_audit, audits.profile_change_history, audits.late_arrival_report]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(text):
    """Physical Window nodes print [expressions], [partition keys], [order], leaving out empty groups.

    A window is unpartitioned when the group after the expressions is an ordering (or empty).
    """
    found = []
    for line in text.splitlines():
        if "Window [" not in line:
            continue
        rest, groups, depth, cur = line[line.index("Window [") + 7:], [], 0, ""
        for ch in rest:
            if ch == "[":
                depth += 1
                if depth == 1:
                    cur = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(cur)
                    continue
            if depth >= 1:
                cur += ch
        second = groups[1].strip() if len(groups) > 1 else ""
        if second == "" or (len(groups) == 2 and (" ASC" in second or " DESC" in second)):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", LAZY, ids=lambda j: j.__name__)
def test_plans_have_no_python_udf_and_no_unpartitioned_window(spark, sf, job):
    # A global aggregate may end in one task holding one partial row per map task;
    # a window without a partition key would move every row into one task.
    text = plan_text(job(spark, sf))
    assert "EvalPython" not in text
    assert unpartitioned_windows(text) == []


def test_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(plan_text(bad)) and not unpartitioned_windows(plan_text(good))


def test_gold_reads_only_needed_columns(spark, sf):
    df = gold.summarize_by_bank(build_silver(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(sf, "raw_price_data")), PRICE_DATA))
    text = plan_text(df)
    assert "_airbyte_loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_published_layers_are_queryable(spark, sf):
    store = TableStore(spark, fresh_folder(spark, "catalog"))
    raws = {n: spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(sf, e.raw_table))
            for n, e in ENTITIES.items()}
    pipeline.refresh_from_raw(spark, raws, store)
    names = publish_layers(spark, store, prefix="t_")
    assert "t_gold.monthly_summary_by_bank" in names
    n = spark.sql("SELECT count(*) FROM t_gold.monthly_summary_by_bank").first()[0]
    assert n == store.read("monthly_summary_by_bank").count()


def test_read_batches_is_one_scan(spark, sf):
    p = table_path(sf, "raw_price_data")
    df = read_batches(spark, [p, p], ENVELOPE_SCHEMA)
    assert df.count() == 2 * spark.read.parquet(p).count()
