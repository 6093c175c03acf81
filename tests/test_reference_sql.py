"""Each job that has reference SQL gives the same rows as that SQL run by DuckDB."""

import datetime
import math

import duckdb
import pytest

from fragline.plans import jobs
from fragline.plans.reference_sql import reference_sql

TABLES = ("stat_messages", "stat_lines", "profile_store", "events")

JOB_OF = {
    "total_players": jobs.total_players, "avg_kd": jobs.avg_kd, "avg_headshot": jobs.avg_headshot,
    "top_kd": jobs.top_kd, "positive_kd_count": jobs.positive_kd_count, "kpi_summary": jobs.kpi_summary,
    "positive_kd": jobs.positive_kd, "select_available": jobs.select_available,
    "accuracy_vs_kd": jobs.accuracy_vs_kd, "damage_vs_kd": jobs.damage_vs_kd,
    "top_by_kd": jobs.top_by_kd, "top_by_headshot": jobs.top_by_headshot,
    "top_by_impact": jobs.top_by_impact, "top_by_kills": jobs.top_by_kills,
    "most_recent": jobs.most_recent, "player_table": jobs.player_table,
    "lookup_players": jobs.lookup_players, "players_in_tier": jobs.players_in_tier,
    "duplicate_players": jobs.duplicate_players, "events_player_records": jobs.events_player_records,
    "entry_top_kd_events": jobs.entry_top_kd_events,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, odd, duck, name):
    sql = reference_sql()[name]
    want = _rows(duck.execute(sql).fetchall())
    got = _rows(JOB_OF[name](spark, odd).collect())
    assert got == want
