"""The corpus jobs: each takes the session and a folder of tables, and returns one table."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fragline.llm import (decontamination, languages, line_templates, mixing, personal_data, repeated_passages, repetition,
                          sharding, simhash, token_alignment, toxicity)
from fragline.sources.tables import read_table


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how many edits it is away."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash, as 16 hex digits, and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    score = toxicity.toxicity_score(documents, training_labels(spark, folder))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition figures of every document, and whether it is worth keeping."""
    return repetition.quality_rules(read_table(spark, folder, "documents")).drop("longest_repeat")


#: Shares of the tokens of a training mix that each language should have.
LANGUAGE_TARGETS = {"en": 0.60, "de": 0.15, "fr": 0.15, "es": 0.10}
SHARD_BYTES = 16 << 20


def identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, and where each identifier stands."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))

    def text(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMS), F.sha2(text("spans").cast("binary"), 256).alias("base_sha256"),
                        text("found").alias("spans"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses as repeats of earlier ones, and a checksum of the rest."""
    kept = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def language_samples(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("lang").alias("domain"), "text")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which every document enters a mix with the target shares of languages."""
    documents = read_table(spark, folder, "documents")
    return mixing.document_rates(documents, language_samples(documents), LANGUAGE_TARGETS)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    documents = read_table(spark, folder, "documents")
    return sharding.with_shards(documents, SHARD_BYTES).select("doc_id", F.octet_length("text").alias("bytes"), "shard")


def boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template many documents share."""
    return line_templates.without_boilerplate(read_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up on every document."""
    return token_alignment.alignment(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others test the result."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return languages.with_language(documents, documents.where(~apart)).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score", "accepted")
