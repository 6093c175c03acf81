import pytest

#: Texts made up for the tests: none, empty, blank, short, repetitive, unusual characters.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "x " * 400, "same line\n" * 30, " é ß\x1c ü\x85 word",
             "The quick brown fox jumps over the lazy dog", "Tschüß " * 3 + "\n" + "a|b #1 $2 " * 9, "w" * 5000]


@pytest.fixture(scope="session")
def documents_of(spark):
    """Makes a documents table of (doc_id, text) pairs, with columns whose names could clash."""
    def make(rows):
        extra = ", ".join(f"{c} string" for c in ("address", "row", "kind", "shard", "bytes", "fingerprint", "node"))
        return spark.createDataFrame([(i, t, *(["x"] * 7)) for i, t in rows], f"doc_id long, text string, {extra}")
    return make


@pytest.fixture(scope="session")
def odd_documents(documents_of):
    """Odd texts, a repeated row, and two rows without an id."""
    rows = [(10 * k, t) for k, t in enumerate(ODD_TEXTS)]
    return documents_of(rows + [rows[5], (None, "no id here"), (None, None)])
