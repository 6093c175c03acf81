"""Toxicity: two Kneser-Ney models of word spelling, one per class, compared per document.

Each model gives the probability of a word's next character after the ``ORDER - 1``
before it.  Insults vary in ending and inflection, so spelling generalises where whole
words would not.  As Kneser and Ney propose, a spelling counts once for each distinct
word before it, so copies of a text weigh no more than the text.  A class keeps counts of
its own only for spellings whose rates differ between the classes by more than chance;
all others use shared counts, taken over all documents, and so cancel out.  A text scores
the difference of the two log-likelihoods per word.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from fragline.llm.storage import stored
from fragline.llm.words import utf8_texts

ORDER = 5
DISCOUNT = 0.75
#: Labelled documents of each class that the two models learn from at most.
MOST_LABELLED = 5_000
#: Likelihood-ratio statistic beyond which two rates differ (chi-squared, p = 1e-5), and
#: the least ratio of the rates.
DIFFERENT, LEAST_RATIO = 19.5, 3.0
#: Entries that a task keeps in memory before it writes or forgets them.
REMEMBERED = 1 << 19
START, END = "\x02", "\x03"
#: Everything in ASCII that is not a letter parts words.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def spelled(batch: pa.Array) -> Iterator[list[bytes]]:
    """The lower-case words of each text, without punctuation and digits."""
    for text in utf8_texts(pc.utf8_lower(batch)):
        yield text.translate(LETTERS).split()


def spellings(word: bytes, order: int) -> list[str]:
    """Each character of ``word``, and its end, with the ``order - 1`` characters before it."""
    padded = START * (order - 1) + word.decode() + END
    return [padded[i:i + order] for i in range(len(padded) - order + 1)]


def shared_counts(documents: DataFrame) -> DataFrame:
    """``(spelling, n)``: in how many words of all documents, once a document, a shorter spelling is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found: Counter[str] = Counter()
            for word, n in words.items():
                for s in spellings(word, ORDER - 1):
                    found[s] += n
            words.clear()
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                   names=["spelling", "n"])

        for batch in batches:
            for text in spelled(batch.column(0)):
                words.update(set(text))
                if len(words) > REMEMBERED:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(run, "spelling string, n long").groupBy("spelling").agg(
        F.sum("n").alias("n"))


def class_counts(labelled: DataFrame) -> DataFrame:
    """``(spelling, toxic, ordinary)`` of ``labelled`` texts: distinct pairs of a word and the one before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = {(toxic, before, word) for toxic, text in zip(batch.column(0).to_pylist(), spelled(batch.column(1)))
                     for before, word in zip([b"", *text], text)}
            columns = list(zip(*pairs)) or [(), (), ()]
            yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()),
                                   pa.array(columns[2], pa.binary())], names=["toxic", "before", "word"])

    pairs = labelled.select("toxic", "text").mapInArrow(run, "toxic int, before binary, word binary").distinct()
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    padded = F.concat(F.lit(START * (ORDER - 1)), F.col("word").cast("string"), F.lit(END))
    each = F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    return words.select("toxic", "ordinary", F.explode(each).alias("spelling")).groupBy("spelling").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def log_ratios(counts: DataFrame, shared: DataFrame) -> DataFrame:
    """``(spelling, ratio)``: log of toxic over ordinary probability, where the classes differ."""
    context = F.substring("spelling", 1, ORDER - 1)
    after = counts.groupBy(context.alias("context")).agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"),
        F.count_if(F.col("toxic") > 0).alias("kinds_toxic"), F.count_if(F.col("ordinary") > 0).alias("kinds_ordinary"))
    rows = counts.withColumn("context", context).join(after, "context").where("all_toxic > 0 AND all_ordinary > 0")
    share = (F.col("toxic") + F.col("ordinary")) / (F.col("all_toxic") + F.col("all_ordinary"))

    def part(n: Column, of: Column, rate: Column) -> Column:
        return F.when(n > 0, n * F.log(n / (of * rate))).otherwise(0.0)

    gain = sum(part(F.col(c), F.col(f"all_{c}"), share)
               + part(F.col(f"all_{c}") - F.col(c), F.col(f"all_{c}"), 1 - share) for c in ("toxic", "ordinary"))
    rows = rows.where(2 * gain > DIFFERENT)
    backoff = F.substring("spelling", 2, ORDER - 1)
    before = shared.groupBy(F.substring("spelling", 1, ORDER - 2).alias("context")).agg(F.sum("n").alias("all_n"))
    lower = shared.join(before, F.substring("spelling", 1, ORDER - 2) == before["context"]).select(
        F.col("spelling").alias("backoff"), (F.col("n") / F.col("all_n")).alias("p"))
    rows = rows.withColumn("backoff", backoff).join(lower, "backoff")

    def probability(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
        return (own + DISCOUNT * F.greatest(F.col(f"kinds_{c}"), F.lit(1)) * F.col("p")) / F.col(f"all_{c}")

    ratio = F.log(probability("toxic") / probability("ordinary"))
    return rows.select("spelling", ratio.alias("ratio")).where(F.abs("ratio") >= math.log(LEAST_RATIO))


def mean_ratio(ratios: dict[str, float]):
    """A column function: the log-likelihood ratio of a text per word, 0 for one without words."""
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, float] = {}
        for batch in texts:
            out = np.zeros(len(batch))
            for i, words in enumerate(spelled(batch)):
                if len(known) > REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = sum(ratios.get(s, 0.0) for s in spellings(word, ORDER))
                out[i] = sum(map(known.__getitem__, words)) / max(1, len(words))
            yield pa.array(out)
    return F.arrow_udf(run, "double")


def best_cut(toxic: np.ndarray, ratio: np.ndarray, weight: np.ndarray) -> float:
    """The ratio that parts the classes with the best F1 measure, midway between two texts.

    A text counts ``weight`` times, for those of its class that it stands for.
    """
    if not toxic.any() or toxic.all():
        return math.inf if not toxic.any() else -math.inf
    order = np.argsort(-ratio)
    ratio, weight, hits = ratio[order], weight[order], np.cumsum((toxic * weight)[order])
    f1 = 2 * hits / (np.cumsum(weight) + hits[-1])
    f1[:-1][ratio[:-1] == ratio[1:]] = 0
    k = int(f1.argmax())
    return float(ratio[k] + ratio[min(k + 1, len(ratio) - 1)]) / 2


def toxicity_score(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> Column:
    """A column over ``text`` from 0 to 1; ``threshold`` and more means toxic.

    ``labels`` is ``(doc_id, toxic)``; rows with a null in either are not used, and of each
    class the ``MOST_LABELLED`` rows first by hash.  With labels of one class only, or none,
    every text scores as not toxic.  Null and empty texts get the score of no evidence.
    """
    some = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    first = [some.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED) for c in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))
    labelled = stored(documents.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"), "labelled")
    found = log_ratios(class_counts(labelled), stored(shared_counts(documents), "spellings"))
    evidence = mean_ratio({r["spelling"]: r["ratio"] for r in found.toLocalIterator()})
    known = labelled.select("toxic", evidence("text").alias("ratio")).toPandas()
    toxic = known["toxic"].to_numpy()
    stands_for = {r["toxic"]: max(1.0, r["count"] / MOST_LABELLED) for r in some.groupBy("toxic").count().collect()}
    cut = best_cut(toxic, known["ratio"].to_numpy(), np.array([stands_for[c] for c in toxic]))
    if math.isinf(cut):
        return F.lit(0.0)
    width = max(abs(cut), 1e-3) / 4
    at_cut = math.log(threshold / (1 - threshold))
    return 1 / (1 + F.exp(-((evidence("text") - cut) / width + at_cut)))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    return documents.where(toxicity_score(documents, labels, threshold) < threshold)
