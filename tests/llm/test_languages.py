"""Language prediction on languages made up for the tests, by the syllables of their words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragline.llm import languages

SYLLABLES = {"xa": ["ka", "mo", "ti", "ru"], "xb": ["ösch", "tür", "lich", "keit"], "xc": ["да", "не", "во", "ка"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(made_up_text(rng, lang, rng.randint(3, 40)), lang) for lang in SYLLABLES for _ in range(60)]
    return spark.createDataFrame(rows + [("keine Ahnung", None), (None, "xa"), ("12 34", "xb")], "text string, lang string")


def test_unseen_texts_are_recognised(labelled, documents_of):
    rng = random.Random(4)
    texts = [(lang, made_up_text(rng, lang, rng.randint(3, 40)).upper()) for lang in SYLLABLES for _ in range(40)]
    found = languages.with_language(documents_of([(n, text) for n, (_, text) in enumerate(texts)]), labelled)
    rows = found.collect()
    right = [r["lang_pred"] == texts[r["doc_id"]][0] for r in rows]
    assert np.mean(right) >= 0.99 and len(rows) == len(texts)
    assert all(0.5 < r["score"] < 1 for r, ok in zip(rows, right) if ok) and found.columns[-3:] == languages.PREDICTED


def test_odd_texts_and_too_little_to_learn_from(labelled, odd_documents):
    rows = languages.with_language(odd_documents, labelled).collect()
    assert len(rows) == odd_documents.count()
    assert {r["lang_pred"] for r in rows if not any(c.isalpha() for c in r["text"] or "")} == {"und"}
    assert all(r["lang_pred"] in SYLLABLES and 0 <= r["score"] <= 1 for r in rows if any(c.isalpha() for c in r["text"] or ""))
    for some in (labelled.limit(0), labelled.where("lang IS NULL")):
        nothing = languages.with_language(odd_documents, some)
        assert {(r["lang_pred"], r["score"], r["accepted"]) for r in nothing.collect()} == {("und", 0.0, False)}
    assert languages.with_language(odd_documents.limit(0), labelled).collect() == []
    only = languages.with_language(odd_documents, labelled.where(F.col("lang") == "xa").limit(1)).where("text = 'one'").first()
    assert only["lang_pred"] == "xa"


def test_long_texts_count_alike_in_parts(monkeypatch):
    text = f" {made_up_text(random.Random(5), 'xa', 300).strip('.')} "
    whole = languages.subword_counts(text)
    monkeypatch.setattr(languages, "AT_ONCE", 7)
    assert (languages.subword_counts(text) == whole).all() and whole.sum() > len(text)


def test_doubtful_predictions_are_rejected():
    # Two classes; the texts with a margin below 1 are coin flips.
    rng = np.random.default_rng(1)
    margin = rng.uniform(0, 5, 4000)
    labels = np.where(margin < 1, rng.integers(0, 2, 4000), 0)
    model = languages.calibrated(languages.Model(["a", "b"], np.zeros((1, 2)), np.zeros(2)), np.stack([margin, 0 * margin], 1), labels)
    scores = languages.softmax(np.array([[0.3, 0.0], [4.0, 0.0]]) / model.temperature)[:, 0]
    assert scores[0] < model.least_score < scores[1]
