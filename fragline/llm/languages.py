"""Language ID: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its subwords: all runs of one to four characters
within its words, where the borders of a word count as characters.  Subwords share a table of
fixed size by hash.  A bounded sample of labelled texts trains the table and the softmax
together by stochastic gradient descent.  Part of the sample is kept back.  It sets the
temperature that makes the scores honest, and the score below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Texts that the model learns from, about, and languages, the most common ones.
MOST_TEXTS, MOST_LANGUAGES = 2_000, 200
#: Rows of the embedding table, their width, and the longest subword.
BUCKETS, WIDTH, LONGEST = 1 << 14, 16, 4
EPOCHS, BATCH, RATE = 20, 16, 2.0
#: Characters that are hashed in one go.
AT_ONCE = 1 << 20
#: Share of the accepted predictions that may be wrong, as far as the texts kept back can tell.
MOST_WRONG = 0.01
#: One in so many texts of the sample is kept back.
KEPT_BACK = 5
UNKNOWN = "und"
PREDICTED = ["lang_pred", "score", "accepted"]


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket has a subword of ``text``, which has single blanks between words and around them."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), AT_ONCE):
        piece = text[start:start + AT_ONCE + LONGEST - 1].encode("utf-32-le")
        chars = np.frombuffer(piece, np.uint32).astype(np.uint64)
        blank, codes, inside, found = chars == 32, np.zeros(len(chars), np.uint64), np.ones(len(chars), bool), []
        for n in range(min(LONGEST, len(chars))):
            codes, inside = codes[:len(chars) - n], inside[:len(chars) - n]
            if n > 1:
                # A blank stands first or last, if at all.
                inside = inside & ~blank[n - 1:-1]
            codes = (codes + chars[n:] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
            found.append(codes[:AT_ONCE][inside[:AT_ONCE]])
        counts += np.bincount((np.concatenate(found) >> np.uint64(20)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    return counts


def plain_words(texts: pa.Array) -> Iterator[str]:
    """The words of each text in lower case, with one blank before and after each; a null text has none."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    for text in words:
        yield f" {(text.as_py() or '').strip()} "


@dataclass
class Model:
    """Class weights per bucket: the product of the embedding table and the softmax weights."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def trained(languages: list[str], rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """The model after descent on ``rows``, each the buckets and shares of a text, in random order."""
    rng = np.random.default_rng(0)
    table = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH))
    weights, bias = rng.normal(0, 1 / WIDTH, (WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            some = order[start:start + BATCH]
            hidden = np.stack([shares @ table[buckets] for buckets, shares in (rows[i] for i in some)])
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(some)), labels[some]] -= 1
            back = error @ weights.T
            weights -= rate / len(some) * hidden.T @ error
            bias -= rate / len(some) * error.sum(axis=0)
            for i, gradient in zip(some, back):
                buckets, shares = rows[i]
                table[buckets] -= rate * np.outer(shares, gradient)
    return Model(languages, table @ weights, bias)


def calibrated(model: Model, logits: np.ndarray, labels: np.ndarray) -> Model:
    """``model`` with the temperature and the least score that suit texts it has not seen."""
    if not len(labels):
        return model
    # As in Platt scaling, no label is quite sure, or the scores would be where no text is misjudged.
    known, doubt = (np.arange(len(labels)), labels), 1 / (len(labels) + 2)

    def loss(temperature: float) -> float:
        right = softmax(logits / temperature)[known].clip(1e-12, 1 - 1e-12)
        return -((1 - doubt) * np.log(right) + doubt * np.log(1 - right)).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    scores = softmax(logits / model.temperature)
    order = np.argsort(-scores.max(axis=1))
    wrong = np.cumsum((scores.argmax(axis=1) != labels)[order]) / np.arange(1, len(order) + 1)
    fine = np.flatnonzero(wrong <= MOST_WRONG)
    ranked = scores.max(axis=1)[order]
    # Between the last score that is safe and the next; all that the model can give, if none is wrong.
    if not len(fine):
        model.least_score = 1.0
    elif fine[-1] + 1 < len(order):
        model.least_score = float(ranked[fine[-1]] + ranked[fine[-1] + 1]) / 2
    return model


def fitted(languages: list[str], sample: pa.Table) -> Model:
    """The calibrated model of a sample with ``lang``, ``buckets``, ``shares``, and ``hash``, which orders it."""
    sample = sample.sort_by([("hash", "ascending"), ("lang", "ascending")])
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(sample["buckets"], sample["shares"])]
    number = {lang: n for n, lang in enumerate(languages)}
    labels = np.array([number[lang] for lang in sample["lang"].to_pylist()], np.int64)
    back = np.arange(len(rows)) % KEPT_BACK == KEPT_BACK - 1
    model = trained(languages, [row for row, b in zip(rows, back) if not b], labels[~back])
    logits = np.array([s @ model.weights[b] + model.bias for (b, s), is_back in zip(rows, back) if is_back])
    return calibrated(model, logits.reshape(-1, len(languages)), labels[back])


def learned(labelled: DataFrame) -> Model | None:
    """A model from ``(text, lang)`` rows, or None where no row has a language and a letter.

    Every language gives about as many texts as any other, if it has them, chosen by a hash of
    the text.  Copies count once.
    """
    rows = labelled.where("lang IS NOT NULL").where(has_letter()).select("lang", "text")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return None
    per_million = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], int(1e6 * MOST_TEXTS / len(counts) / r["n"]) + 1)))
    text_hash = F.xxhash64("text")
    drawn = F.pmod(text_hash, F.lit(1_000_000)) < F.try_element_at(per_million, F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for text in plain_words(batch.column("text")):
                counts = subword_counts(text)
                buckets.append(np.flatnonzero(counts))
                shares.append(counts[buckets[-1]] / counts.sum())
            yield pa.record_batch({"lang": batch.column("lang"), "hash": batch.column("hash"),
                                   "buckets": pa.array(buckets, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))})

    sample = rows.where(drawn).distinct().withColumn("hash", text_hash)
    return fitted(sorted(r["lang"] for r in counts), sample.mapInArrow(
        run, "lang string, hash long, buckets array<int>, shares array<float>").toArrow())


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def with_language(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred``, its ``score`` from 0 to 1, and whether it is ``accepted``.

    The languages are learned from ``labelled``, ``(text, lang)`` rows.  Texts that are null or
    have no letter, and all texts if there is nothing to learn from, are ``und`` with score 0.
    Other texts have the likeliest language even if it is rejected.
    """
    model = learned(labelled)
    unknown = dict(zip(PREDICTED, map(F.lit, (UNKNOWN, 0.0, False))))
    if model is None:
        return documents.withColumns(unknown)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            logits = [counts @ model.weights / counts.sum() + model.bias for counts in map(subword_counts, plain_words(batch))]
            scores = softmax(np.reshape(logits, (-1, len(model.languages))) / model.temperature)
            best = scores.max(axis=1, initial=0.0)
            yield pa.StructArray.from_arrays(
                [pa.array([model.languages[k] for k in scores.argmax(axis=1)], pa.string()), pa.array(best),
                 pa.array(best >= model.least_score)], names=PREDICTED)

    found = F.arrow_udf(run, "lang_pred string, score double, accepted boolean")("text")
    rows = documents.withColumn("_found", F.when(has_letter(), found))
    return rows.withColumns({c: F.coalesce(F.col("_found")[c], other) for c, other in unknown.items()}).drop("_found")
