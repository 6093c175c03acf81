"""CSV export parsing, the export folder reader and JSON encoding."""

import csv
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fragline.operators import encode as E
from fragline.plans import jobs
from fragline.sources import csv_exports as CSV
from fragline.streaming.jobs import start_csv_publisher
from fragline.streaming.sinks import await_finished

HEADER = "player,assists,damage_received,headshots,tier,traded,kills,matches,deaths,damage"


def _python_parse(lines):
    valid, rejected = {}, {}
    for line in lines:
        text = line["line"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        if text == "" or line["line_no"] == 1 or text.lower() == HEADER:
            continue
        cells = next(csv.reader([text]))
        if len(cells) != 10:
            rejected[line["line_id"]] = len(cells)
        else:
            valid[line["line_id"]] = tuple(c if c != "" else None for c in cells)
    return valid, rejected


def test_validated_and_rejected_lines(spark, odd):
    lines = pq.read_table(f"{odd}/stat_lines.parquet").to_pylist()
    valid, rejected = _python_parse(lines)
    got = {r.line_id: tuple(r)[3:] for r in jobs.csv_ingest_validated(spark, odd).collect()}
    assert got == valid
    assert {r.line_id: r.n_cells for r in jobs.csv_rejected_lines(spark, odd).collect()} == rejected


def test_hand_made_lines(spark):
    # made-up export lines: BOM header, quoted cells, CRLF, blank, repeated header, wrong widths
    lines = ["\ufeffPlayer,Assists,Damage_Received,Headshots,Tier,Traded,Kills,Matches,Deaths,Damage\r",
             'a#1,"2,230",5,3,Gold,1,10,2,4,"1,500"\r', "", HEADER.upper(),
             '"b, the ""second""",1,2,3,,4,5,6,7,8', "c#3,1,2,3", "d#4,1,2,3,Gold,4,5,6,7,8,9"]
    df = spark.createDataFrame([(i + 1, "exports/2026-09-01/x.csv", i + 1, l) for i, l in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    rows = CSV.validated_rows(df).orderBy("line_no").collect()
    assert [(r.player, r.assists, r.tier, r.damage) for r in rows] == [
        ("a#1", "2,230", "Gold", "1,500"), ('b, the "second"', "1", None, "8")]
    assert [(r.line_no, r.n_cells) for r in CSV.rejected_lines(df).orderBy("line_no").collect()] == [(6, 4), (7, 11)]


def test_export_folder_round_trip(spark, small, scratch):
    lines = pq.read_table(f"{small}/stat_lines.parquet").to_pylist()
    by_file = {}
    for line in sorted(lines, key=lambda l: (l["file_name"], l["line_no"])):
        by_file.setdefault(line["file_name"], []).append(line["line"])
    for name, texts in by_file.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(texts) + "\n")
    got = {(r.file_name, r.line_no): r.line for r in CSV.read_export_lines(spark, scratch).collect()}
    assert got == {(l["file_name"], l["line_no"]): l["line"] for l in lines}


def test_missing_folder_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        CSV.read_export_lines(spark, os.path.join(scratch, "absent"))


def test_encode_json_round_trip(spark, odd):
    store = pq.read_table(f"{odd}/profile_store.parquet").to_pylist()
    got = jobs.encode_json(spark, odd).collect()
    assert len(got) == len(store)
    names = ("player", "assists", "damage_received", "headshots", "tier", "traded", "kills",
             "matches", "deaths", "damage", "timestamp")
    want = sorted((tuple(repr(s[n]) for n in names) for s in store))
    decoded = sorted(tuple(repr(json.loads(bytes(r.value).decode("utf-8"))[n]) for n in names) for r in got)
    assert decoded == want


def test_csv_messages_type_columns_per_file(spark):
    # made-up rows of two files: in x.csv kills are plain integers, in y.csv one cell
    # has separators, so that file's kills stay text
    rows = [(1, "x.csv", 2, "a#1", "1", None, "3", "Gold", "1", "10", "2", "4", "NA"),
            (2, "x.csv", 3, "b#2", "2", "5", "3.5", "Gold", "1", "11", "2", "4", "7"),
            (3, "y.csv", 2, "c#3", "1", "5", "3", None, "1", "1,200", "2", "4", "7")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, player string, "
                                     "assists string, damage_received string, headshots string, "
                                     "tier string, traded string, kills string, matches string, "
                                     "deaths string, damage string")
    out = {r.line_id: json.loads(bytes(r.value).decode())
           for r in E.csv_message_values(df, F.lit(1.5)).collect()}
    assert out[1]["kills"] == 10 and isinstance(out[1]["kills"], int)
    assert out[2]["headshots"] == 3.5 and out[1]["headshots"] == 3.0
    assert math.isnan(out[1]["damage_received"]) and math.isnan(out[1]["damage"])
    assert out[3]["kills"] == "1,200" and math.isnan(out[3]["tier"])
    assert out[1]["timestamp"] == 1.5


def test_stamps_with_a_fixed_clock(spark):
    import datetime
    from fragline.operators.stamps import stamp_ingest, stamp_processing
    df = spark.createDataFrame([("a#1",)], "player string")
    when = datetime.datetime(2026, 9, 1, 12, 0, 0, 250000)
    assert stamp_ingest(df, now=when).first().timestamp == when.replace(
        tzinfo=datetime.timezone.utc).timestamp()
    row = stamp_processing(df, now=when).first()
    assert datetime.datetime.fromisoformat(row.processed_at).replace(tzinfo=None) == row.processing_time


def test_processing_stamp_reads_back(spark, small):
    import datetime
    rows = jobs.processing_stamp(spark, small).select("processing_time", "processed_at").distinct().collect()
    assert len(rows) == 1
    parsed = datetime.datetime.fromisoformat(rows[0].processed_at)
    assert parsed.astimezone(datetime.timezone.utc).replace(tzinfo=None) == rows[0].processing_time


@pytest.fixture()
def small_parts(spark):
    """Lets files be read in parts of 300 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write_exports(folder):
    """Made-up export files: long, short, without a last line end, with blank lines and lone returns."""
    header = HEADER.title() + "\r\n"
    texts = {"2026-09-01/long.csv": "\ufeff" + header + "".join(f"p{i},{i},2,3,Gold,4,5,6,7,8\r\n" for i in range(500)),
             "2026-09-02/short.csv": header + "q,1,2,3,Iron,4,5,6,7,8", "2026-09-02/empty.csv": "",
             "2026-09-03/blank.csv": "\n\n" + HEADER + "\n\na\rb,1,2,3,,4,5,6,7,8\n\n" + "é" * 400 + "\n" + "x" * 900 + "\n\n"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return {(name, n): line for name, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}


def test_lines_of_files_in_parts_are_numbered_as_in_whole_files(spark, scratch, small_parts):
    expected = write_exports(scratch)
    rows = CSV.read_export_lines(spark, scratch)
    assert {(r.file_name, r.line_no): r.line for r in rows.collect()} == expected and rows.count() == len(expected)
    parts = CSV._located(spark.read.option("recursiveFileLookup", True).text(scratch, lineSep="\n"))
    lines = [r["count"] for r in parts.where("path LIKE '%long%'").groupBy("part").count().collect()]
    assert len(lines) > 20 and max(lines) < 30


def test_arriving_files_are_published_line_by_line(spark, scratch, small_parts):
    expected = write_exports(f"{scratch}/in")
    for run in range(2):
        if run:
            os.makedirs(f"{scratch}/in/2026-09-04")
            with open(f"{scratch}/in/2026-09-04/late.csv", "w") as file:
                file.write(f"{HEADER}\nz,9,2,3,Gold,4,5,6,7,8\n")
        files = CSV.stream_export_files(spark, f"{scratch}/in/*", max_files_per_trigger=2)
        await_finished(start_csv_publisher(files, f"{scratch}/in", f"{scratch}/topic", f"{scratch}/checkpoint"))
    sent = {(r["file_name"], r["line_no"]): json.loads(r["value"])["player"]
            for r in spark.read.parquet(f"{scratch}/topic").collect()}
    data = {at: line.split(",")[0] for at, line in expected.items() if line.count(",") == 9 and at[1] > 1 and line != HEADER}
    assert sent == data | {("2026-09-04/late.csv", 2): "z"}
