"""Jobs with one row per message or player, against the plain-Python model of the rules."""
import pytest

from fragline.plans import jobs
from fragline.schemas import ENRICHED_COLUMNS
from fragline.sources import csv_exports

STORED = [c for c in ENRICHED_COLUMNS if c != "processing_time"]


def comparable(rows):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sent(spark, odd):
    return spark.read.parquet(f"{odd}/stat_messages.parquet").collect()


def test_topic_text(spark, small):
    rows = spark.read.parquet(f"{small}/stat_messages.parquet").collect()
    want = {(r["topic"], r["partition"], r["offset"]): tuple(
        None if r[c] is None else bytes(r[c]).decode("utf-8", "replace") for c in ("key", "value")) for r in rows}
    got = jobs.topic_read_decode(spark, small).collect()
    assert {tuple(r[:3]): (r["key_text"], r["value_text"]) for r in got} == want and len(got) == len(want)


def test_batch_counts_add_up(spark, odd, sent):
    counts = jobs.batch_counts(spark, odd).collect()
    assert sum(r["n"] for r in counts) == len({(r["topic"], r["partition"], r["offset"]) for r in sent})


def test_snapshot_types_do_not_depend_on_other_headers(spark, tmp_path):
    header = csv_exports.HEADER
    (tmp_path / "a.csv").write_text(f'{header}\nann,1,2,3,Gold,4,5,6,7,8\n{header}\nbob,"1,5",2.5,,NA,4,5,6,7,8\n')
    (tmp_path / "b.csv").write_text(f"{header.title()}\r\ncy,1,2,3,Iron,4,5,6,7,8\r\n")
    got = csv_exports.read_snapshot(spark, str(tmp_path))
    assert [t for _, t in got.dtypes] == ["string", "string", "double", "bigint", "string", *["bigint"] * 5]
    assert {r[0] for r in got.collect()} == {"ann", "bob", "cy"}


def test_lines_of_another_width_are_written_to_a_table(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, job: f"{scratch}/{job}")
    jobs.csv_ingest_validated(spark, small)
    written = spark.read.parquet(f"{scratch}/csv_ingest_validated/rejected")
    assert comparable(written.collect()) == comparable(jobs.csv_rejected_lines(spark, small).select(*written.columns).collect())
