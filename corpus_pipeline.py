"""The corpus pipeline: from raw documents to the shards of a training set.

Each stage takes the session, the documents that the last one left, and the folder of the
side tables, and returns the documents it leaves.  Stages are written and read again, so a
lost executor costs the running stage at most.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fragline.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from fragline.llm.storage import stored
from fragline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, jobs.training_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of scarce languages; the floor keeps every document once at least."""
    return mixing.mixed(docs, jobs.language_samples(docs), jobs.LANGUAGE_TARGETS, floor=1.0)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.with_shards(docs, jobs.SHARD_BYTES)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
