"""Line dedup: boilerplate lines are found by their template and dropped everywhere.

A line goes down a tree of fixed depth, as a log parser would send it: first by its number
of tokens, then by its leading tokens.  In the leaf, lines that agree in all other tokens
have one template.  What looks like a field does not count on the way: numbers, such as in
dates and times, and beside them capitalised words, such as names.  Without a number a line
is prose, where capitals begin nouns as well.  So ordinary sentences differ however many
words they share.  Lines of a template that many documents have are dropped.
"""

from pyspark.sql import Column, DataFrame, functions as F

from fragline.llm.skew import joined
from fragline.llm.storage import stored

#: Shorter lines, in tokens, have no fields, and in others at most half of the tokens are nothing else.
LEAST_TOKENS = 5
LEADING = 2
NUMBER, NAME = "#", "*"


def template(tokens: Column) -> Column:
    """A hash of the way down the tree that a line of such ``tokens`` takes."""
    size = F.size(tokens)

    def without_fields(token: Column, at: Column) -> Column:
        return F.when((at > 0) & token.rlike(r"^\p{Lu}"), NAME).otherwise(F.regexp_replace(token, "[0-9]+", NUMBER))

    def way(steps: Column) -> Column:
        return F.xxhash64(size, F.slice(steps, 1, LEADING), F.slice(steps, LEADING + 1, size))

    known = F.transform(tokens, without_fields)
    fields = F.size(F.filter(known, lambda t: (t == NAME) | t.contains(NUMBER) & ~t.rlike(r"\p{L}")))
    has_fields = (size >= LEAST_TOKENS) & F.exists(tokens, lambda t: t.rlike("[0-9]"))
    return F.when(has_fields & (2 * fields <= size), way(known)).otherwise(way(tokens))


def parsed(documents: DataFrame) -> DataFrame:
    """``(doc_id, line, template)`` for each distinct line of a document that has a token, by hashes."""
    lines = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("text"))
    lines = lines.select("doc_id", F.xxhash64("text").alias("line"),
                         F.filter(F.split("text", r"\s+"), lambda t: t != "").alias("tokens"))
    return lines.where(F.size("tokens") > 0).select("doc_id", "line", template(F.col("tokens")).alias("template"))


def template_lines(documents: DataFrame, least_documents: int) -> DataFrame:
    """``(doc_id, line)``: the hashes of the lines whose template is in that many documents."""
    lines = stored(parsed(documents), "lines")
    shared = lines.groupBy("template", "doc_id").agg(F.count("*").alias("n")).groupBy("template").agg(
        F.sum("n").alias("n"), F.count("*").alias("documents")).where(F.col("documents") >= least_documents).drop("documents")
    return joined(lines, stored(shared, "templates"), ["template"], lines.count()).select("doc_id", "line")


def without_boilerplate(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)`` for every row of ``documents``.

    A null text has no lines and stays null.  Rows without an id keep all their lines, and
    those that repeat an id are taken for copies of one document.
    """
    gone = template_lines(documents, least_documents).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_set("line").alias("gone")).hint("merge")
    rows = documents.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("of"), "left")
    lines = F.split("text", "\n")
    left = F.when(F.col("gone").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("gone", F.xxhash64(x))))
    return rows.select("doc_id", lines.alias("lines"), left.alias("left")).select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_removed"),
        F.array_join("left", "\n").alias("text"))
