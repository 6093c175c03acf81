"""Message audits and CSV publishing, checked against plain Python and pandas."""

import collections
import csv
import io
import json
import math

import pandas as pd
import pyarrow.parquet as pq
from fragline.plans import jobs

HEADER = "player,assists,damage_received,headshots,tier,traded,kills,matches,deaths,damage"


def test_csv_messages_match_pandas_typing(spark, small):
    files = collections.defaultdict(list)
    lines = pq.read_table(f"{small}/stat_lines.parquet").to_pylist()
    for line in sorted(lines, key=lambda l: (l["file_name"], l["line_no"])):
        text = line["line"].removeprefix("\ufeff").removesuffix("\r")
        if text == "" or line["line_no"] == 1 or text.lower() == HEADER:
            continue
        if len(next(csv.reader([text]))) == 10:
            files[line["file_name"]].append((line["line_id"], text))
    want = {}
    for rows in files.values():
        frame = pd.read_csv(io.StringIO(HEADER + "\n" + "\n".join(t for _, t in rows) + "\n"),
                            keep_default_na=False,
                            na_values=["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"],
                            dtype={"player": object, "tier": object})
        for (line_id, _), rec in zip(rows, frame.to_dict("records")):
            want[line_id] = json.loads(json.dumps(rec))
    got = {r.line_id: json.loads(bytes(r.value).decode()) for r in jobs.csv_to_topic(spark, small).collect()}
    assert set(got) == set(want)

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b and type(a) is type(b)

    assert all(same(want[i][c], got[i][c]) for i in want for c in HEADER.split(","))


def test_name_variants(spark):
    from fragline.operators.names import name_variants
    # made-up player names: case, padding, a zero-width space and a decomposed accent
    zero_width, composed, decomposed = "go\u200bld#1", "Ren\u00e9#2", "Rene\u0301#2"
    names = ["Gold#1", "gold#1", " gold#1\t", zero_width, composed, decomposed, "solo#3", None]
    df = spark.createDataFrame([(n,) for n in names], "player string")
    got = {r.canonical: (r.n_spellings, r.spellings) for r in name_variants(df).collect()}
    assert got == {"gold#1": (4, sorted(["Gold#1", "gold#1", " gold#1\t", "go\u200bld#1"])),
                   "rené#2": (2, sorted(["René#2", "René#2"]))}
