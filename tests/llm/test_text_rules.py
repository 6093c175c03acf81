"""Personal data, shared passages, fingerprints and quality figures against plain Python."""

import hashlib
import random
import re

import pytest
import xxhash

from fragline.llm import jobs, personal_data, repeated_passages, repetition, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stored_documents(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) > 0
    return rows


def luhn(digits):
    double = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(double) % 10 == 0


def stated_identifiers(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


# Identifiers and texts made up for the test.
IDENTIFIERS = ["a@b.c_d@e.f x@y a@b@c.d", "a@b.c.@x.y. @q.r", "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1 1.2.3", "é 4111 1111 1111 1111é",
               "4111-1111-1111-1111 4111  1111 1111 1111", "call +1 (017) 555-7713 or +12 3", "+1+1 555 000 111 222 )", "",
               "1" * 3000, "a" * 3000 + "@b.c", "4111111111111111 5500005555555559 +4915112345678"]


def test_stated_identifiers(spark, small, documents_of):
    texts = stored_documents(spark, small)
    texts |= {10_000 + k: t for k, t in enumerate(IDENTIFIERS)}
    found = by_id(personal_data.personal_data(documents_of(texts.items())))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        assert [(s["kind"], s["start"], s["end"]) for s in found[doc]["spans"]] == stated_identifiers(text), text[:200]
        assert {*found[doc]["spans"]} <= {*found[doc]["found"]}


def test_identifiers_without_a_stated_form_are_found_by_context(documents_of):
    # Addresses and telephone numbers made up for the test.
    rows = [(k, f"please write to {w}@mail.example soon") for k, w in enumerate("abcdefgh")]
    rows += [(20, "please write to jane@intranet today"), (21, "order number 123456789 came"), (22, None)]
    found = by_id(personal_data.personal_data(documents_of(rows)))
    assert [(s["kind"], s["start"], s["end"]) for s in found[20]["found"]] == [("email", 16, 29)]
    assert found[20]["spans"] == [] and found[21]["found"] == [] and found[22]["found"] == []


def test_identifiers_are_found_along_a_chain_of_contexts(documents_of):
    # Addresses made up for the test: each context shares five of them with the next.
    texts = [f"please write to user{k}@mail.example soon" for k in range(5)]
    texts += [f"please write to user{k}@intranet soon" for k in range(5)]
    texts += [f"link{c} via user{5 * c + k}@intranet soon" for c in range(6) for k in range(10)]
    found = by_id(personal_data.personal_data(documents_of(enumerate(texts))))
    assert all([s["kind"] for s in row["found"]] == ["email"] for row in found.values())


def test_other_numbers_in_a_known_context_are_left_alone(documents_of):
    # Numbers made up for the test: some callers leave a telephone number where the order number goes.
    texts = [f"my order number +49 170 55501{k:02} please" for k in range(5)]
    texts += [f"my order number 7300{k:05} please" for k in range(50)]
    found = by_id(personal_data.personal_data(documents_of(enumerate(texts))))
    assert [len(found[k]["found"]) for k in range(len(texts))] == [1] * 5 + [0] * 50


def test_long_words_of_a_context_count_whole(documents_of):
    # Addresses made up for the test.
    texts = [f"{'a' * 80} via user{k}@mail.example" for k in range(5)] + [f"b{'a' * 80} via me@intranet", f"{'a' * 80} via you@intranet"]
    found = by_id(personal_data.personal_data(documents_of(enumerate(texts))))
    assert [len(found[k]["found"]) for k in range(7)] == [1] * 5 + [0, 1]


def test_identifier_digest(spark, small):
    texts = stored_documents(spark, small)
    for doc, row in by_id(jobs.identifiers(spark, small)).items():
        spans = stated_identifiers(texts[doc])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in personal_data.FORMS] == [sum(s[0] == k for s in spans) for k in personal_data.FORMS]


def without_repeats(texts, size=13):
    first, out = {}, {}
    for doc in sorted(texts):
        words = WORD.findall(texts[doc])
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), doc)
    for doc, text in texts.items():
        words = WORD.findall(text)
        gone = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc for k in range(size)}
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_shared_passages(spark, small, documents_of):
    rng = random.Random(5)
    shared = [rng.choices("abcdefghijklmnop", k=n) for n in (12, 13, 14, 20, 60)]
    texts = stored_documents(spark, small)
    for k in range(200):
        parts = [rng.choices("qrstuvwxyz", k=rng.randint(0, 30)) + rng.choice(shared) for _ in range(rng.randint(0, 4))]
        texts[1000 + k] = " ".join(w for p in parts for w in p)
    found = by_id(repeated_passages.without_repeats(documents_of(texts.items()).repartition(5)))
    assert {d: (r["n_words"], r["n_removed"], r["kept"]) for d, r in found.items()} == without_repeats(texts)


def plain_fingerprint(text, size=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most):
    """Smallest id reachable over links of at most ``most`` differing bits."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= most:
                    group[b], changed = group[a], True
    return group


def test_near_duplicate_groups(spark, small):
    texts = stored_documents(spark, small)
    found = by_id(jobs.near_duplicates(spark, small))
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    assert {d: r["fingerprint"] for d, r in found.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r["component_id"] for d, r in found.items()} == plain_components(prints, 4)


def test_blocks_on_top_keep_all_bits(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(20)]
    df = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "p long")
    for i, j in ((0, 3), (0, 6), (1, 2), (2, 7)):
        for p, (turned,) in zip(prints, df.select(simhash.with_on_top(df["p"], i, j, 8)).collect()):
            turned %= 2**64
            blocks = p.to_bytes(8, "big")
            assert turned.to_bytes(8, "big")[:2] == bytes((blocks[i], blocks[j]))
            assert sorted(turned.to_bytes(8, "big")) == sorted(blocks)


@pytest.mark.parametrize("most", [0, 1, 4, 7])
def test_trie_join_finds_every_link(spark, most):
    rng = random.Random(most)
    prints = {0: 0, 1: 2**64 - 1}
    for k in range(2, 250):
        near = rng.choice(list(prints.values())) if rng.random() < 0.6 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 6)):
            near ^= 1 << rng.randrange(64)
        if near not in prints.values():
            prints[k] = near
    signed = [(k, p - 2**64 if p >> 63 else p) for k, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, fingerprint long"), most)
    from fragline.llm.graph import connected_components
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {k: found.get(k, k) for k in prints} == plain_components(prints, most)


def repeat_figures(text, size=8):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    seen = {w: windows.count(w) for w in set(windows)}
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(size)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality_figures(spark, small):
    texts = {d: t[:20_000] for d, t in stored_documents(spark, small).items()}
    for text in texts.values():
        assert repetition.text_figures(text.encode(), 8)[:5] == repeat_figures(text)


def test_longest_repeats():
    rng = random.Random(3)
    for _ in range(300):
        words = [w.encode() for w in rng.choices("ab", k=rng.randint(0, 25))]
        n = len(words)
        longest = [max([0, *(next(k for k in range(n + 1) if max(i, j) + k == n or words[i + k] != words[j + k])
                             for j in range(n) if j != i)]) for i in range(n)]
        assert repetition.repeat_lengths(words).tolist() == longest


def test_odd_rows(odd_documents):
    """Every operator answers for each row, whatever is missing."""
    n = odd_documents.count()
    quality = odd_documents.transform(repetition.quality_rules).collect()
    assert len(quality) == n and not any(r["kept"] for r in quality if r["n_words"] < 20)
    assert personal_data.personal_data(odd_documents).count() == n
    kept = repeated_passages.without_repeats(odd_documents).collect()
    assert len(kept) == n and sum(r["n_removed"] for r in kept) == 0
    groups = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(groups) == n
    assert {r["component_id"] for r in groups if r["fingerprint"] == 0} == {0}
    one = simhash.one_per_group(odd_documents)
    assert one.columns == odd_documents.columns
    assert one.where("doc_id = 50").count() == 1 and one.where("doc_id IS NULL").count() == 2


def test_empty_table(odd_documents):
    none = odd_documents.where("false")
    for operator in (repetition.quality_rules, personal_data.personal_data, repeated_passages.without_repeats,
                     simhash.near_duplicate_groups, simhash.one_per_group):
        assert operator(none).count() == 0
