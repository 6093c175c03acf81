"""Day-by-day figures and standings, recomputed message by message."""

import datetime as dt
import math
from collections import defaultdict
import pyarrow.parquet as pq
import pytest

from fragline.plans import jobs


def stored_profiles(folder):
    rows = pq.read_table(f"{folder}/profile_store.parquet").to_pylist()
    rows = sorted(rows, key=lambda s: (s["updated_at"], s["created_at"]))
    return {s["player"]: s | {"extra": dict(s["extra"] or ())} for s in rows}


def sent_messages(folder):
    rows = pq.read_table(f"{folder}/stat_messages.parquet").to_pylist()
    return sorted(rows, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))


def numbers(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def test_tier_standings(spark, odd):
    profiles = [r for r in jobs.current_profiles(spark, odd).collect() if r["tier"] and r["tier"].strip()]
    tiers = defaultdict(list)
    for r in profiles:
        tiers[r["tier"].strip().lower()].append(r)
    want = []
    for tier, rows in tiers.items():
        for r in rows:
            row = [r["player"], tier, len(rows)]
            for c in ("kd_ratio", "headshot_percentage", "impact_score"):
                ranked = bool(numbers([r[c]]))
                row += [r[c], 1 + sum(x > r[c] for x in numbers(q[c] for q in rows)) if ranked else None]
            want.append(repr(row))
    assert sorted(repr(list(r)) for r in jobs.tier_standings(spark, odd).collect()) == sorted(want)
