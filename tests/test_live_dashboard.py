"""The live dashboard after every micro-batch, against the reports over the whole profile table."""

import json

import pytest
from pyspark.sql import functions as F

from fragline.operators import analytics as A
from fragline.plans import jobs
from fragline.schemas import TOPIC_SCHEMA
from fragline.streaming import jobs as S
from fragline.streaming import live_dashboard
from fragline.streaming.live_dashboard import LiveDashboard


def expected_figures(profiles):
    """``{(panel, item): (player, value)}`` from the batch reports."""
    kpis = A.kpi_summary(profiles).first().asDict()
    want = {("kpi", item): (None, value) for item, value in kpis.items()}
    want |= {(r["board"], str(r["rank"])): (r["player"], r["value"]) for r in A.leaderboards(profiles).collect()}
    for r in A.tier_comparison(profiles).collect():
        want |= {(f"tier_{m}", r["tier"]): (None, r[m]) for m in live_dashboard.TIER_METRICS}
    return want


def shown(rows):
    return {(r["panel"], r["item"]): (r["player"], r["value"]) for r in rows.collect()}


@pytest.mark.parametrize("reserve", [3, 500])
def test_the_dashboard_follows_every_batch(spark, small, scratch, monkeypatch, reserve):
    monkeypatch.setattr(live_dashboard, "RESERVE", max(reserve, live_dashboard.PLACES + 1))
    messages = spark.read.parquet(f"{small}/stat_messages.parquet")
    # Made up: the leaders fall back to nothing, later than all other messages.
    leaders = [r["player"] for r in A.leaderboards(jobs.current_profiles(spark, small)).collect() if r["player"]]
    fallen = spark.createDataFrame(
        [(None, f'{{"player":{json.dumps(p)},"kills":1,"deaths":90,"headshots":1,"assists":1,"damage":1}}'.encode(), "match-stats", 0, 10 ** 9 + i, None, 0)
         for i, p in enumerate(leaders)], TOPIC_SCHEMA).withColumn("timestamp", F.lit("2027-01-01").cast("timestamp"))
    source, dashboard, seen = f"{scratch}/source", LiveDashboard(f"{scratch}/dashboard"), []

    def check(table, session, number):
        dashboard.update(table, session, number)
        seen.append(shown(dashboard.read(session)) == expected_figures(table.read(session)))

    for k, part in enumerate([messages.where("offset % 3 = 0"), messages.where("offset % 3 = 1"), fallen, messages.where("offset % 3 = 2")]):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(source)
        S.start_profile_stream(stream, f"{scratch}/profiles", f"{scratch}/checkpoint", store=jobs.store(spark, small), then=check).awaitTermination()
    assert seen == [True] * 4



def test_the_job_shows_the_final_profile_table(spark, odd):
    assert shown(jobs.live_dashboard(spark, odd)) == expected_figures(jobs.current_profiles(spark, odd))
