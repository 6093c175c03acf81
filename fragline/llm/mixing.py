"""Mixing sources to target weights, where a document may belong to several domains in part.

A naive Bayes classifier learns the domains from labelled documents and gives each text
its posterior for every domain.  Projected gradient descent then finds a rate for each
document, never below a floor, so that the expected tokens per domain meet the targets in
the least-squares sense.  Documents of equal posterior share a rate, so the descent runs
over a small table of posteriors and the driver sees one total per domain and step.
"""

from pyspark.sql import Column, DataFrame, functions as F

from fragline.llm.storage import stored

#: The classifier learns from about so many labelled documents at most, chosen by a
#: hash of their text, and keeps so many words.
MOST_LABELLED, MOST_WORDS = 20_000, 5_000
#: The descent ends within this share of every target, or once a step moves no total by
#: a hundredth of that.
CLOSE = 1e-3
PRIOR = ""
#: The log-probability of a domain that no labelled document has.
NEVER = -1e9


def words_of(text: Column) -> Column:
    """The lower-case words of a text, after the entry ``PRIOR``, which every text has."""
    letters = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.concat(F.array(F.lit(PRIOR)), F.filter(letters, lambda w: w != ""))


def word_weights(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(word, weights)``: for each domain the log-probability that a text has the word.

    ``labelled`` is ``(domain, text)``.  The word ``PRIOR`` stands for the domain itself.
    """
    seen = labelled.select("domain", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    each = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    counts = stored(seen.groupBy("word").agg(F.count("*").alias("n"), *each), "word_counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(MOST_WORDS)
    every, *texts = counts.where(F.col("word") == PRIOR).drop("word").first() or [0] * (len(domains) + 1)

    def weight(k: int) -> Column:
        if texts[k] == 0:
            return F.lit(NEVER)
        return F.log((F.col(f"n{k}") + 0.5) / F.when(F.col("word") == PRIOR, every).otherwise(texts[k] + 1))

    return frequent.select("word", F.array(*map(weight, range(len(domains)))).alias("weights"))


def memberships(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, tokens, posterior)``: words and the share of each domain, in hundredths.

    ``labelled`` is ``(domain, text)``.  Every occurrence of a known word counts as evidence.
    A text without known words gets the shares of the labelled documents.  Rows that repeat
    an id are taken together; rows without one are left out.
    """
    some = labelled.where(F.col("domain").isin(domains))
    share = MOST_LABELLED / max(1, some.count())
    some = some.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    weights = stored(word_weights(some, domains), "weights")
    words = documents.where("doc_id IS NOT NULL").select("doc_id", words_of(F.col("text")).alias("words"))
    evidence = words.select("doc_id", F.explode("words").alias("word"), (F.size("words") - 1).alias("tokens")).join(
        F.broadcast(weights), "word")
    sums = evidence.groupBy("doc_id").agg(
        F.max("tokens").cast("long").alias("tokens"),
        F.array(*(F.sum(F.col("weights")[k]) for k in range(len(domains)))).alias("sums"))
    odds = F.transform("sums", lambda x: F.exp(x - F.array_max("sums")))
    share = F.transform("odds", lambda x: F.round(x / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b), 2))
    return sums.withColumn("odds", odds).select("doc_id", "tokens", share.alias("posterior"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def rate_after(steps: list[list[float]], floor: float) -> Column:
    """The rate of a document after the given descent steps, each projected onto the floor."""
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda r, step: F.greatest(F.lit(floor), r - _dot(F.col("posterior"), step)))


def descent_steps(members: DataFrame, targets: dict[str, float], floor: float) -> list[list[float]]:
    """Steps of a projected gradient descent from rate one to the target weights.

    The tokens of the mix are as many as let no domain shrink.  Each domain's error is
    weighed by its size, which makes a step of full length safe: none takes the mix further
    from its targets.  Where the floor or texts of several domains keep a target out of
    reach, the descent goes on to the nearest mix that there is.
    """
    domains = len(targets)
    totals = [F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in range(domains)]
    cells = stored(members.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "posteriors")
    start = [x or 0.0 for x in cells.withColumn("rate", F.lit(1.0)).agg(*totals).first()]
    weight = [w if n else 0.0 for w, n in zip(targets.values(), start)]
    size = max((n * sum(weight) / w for n, w in zip(start, weight) if w), default=0.0)
    wanted = [size * w / sum(weight) if w else n for n, w in zip(start, weight)]
    steps, last, now = [[0.0] * domains], wanted, start

    def apart(these: list[float], those: list[float], share: float) -> bool:
        return any(abs(x - y) > share * y for x, y in zip(these, those))

    while apart(now, wanted, CLOSE) and (len(steps) == 1 or apart(now, last, CLOSE / 100)):
        steps.append([(x - y) / n if n else 0.0 for x, y, n in zip(now, wanted, start)])
        last, now = now, cells.withColumn("rate", rate_after(steps, floor)).agg(*totals).first()
    return steps


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   floor: float = 0.0) -> DataFrame:
    """``(doc_id, tokens, posterior, rate, copies)`` for every document with an id.

    ``posterior`` follows the order of ``targets``.  A domain that no document belongs to
    cannot be met and is left out of the targets.  ``copies`` is the rate, rounded up or
    down by a hash of the id, so that it is right on average.
    """
    members = stored(memberships(documents, labelled, list(targets)), "memberships")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return members.withColumn("rate", rate_after(descent_steps(members, targets, floor), floor)).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], floor: float = 0.0) -> DataFrame:
    """``documents`` with each row repeated, or left out, as its rate says.

    Rows without an id stay once.
    """
    copies = document_rates(documents, labelled, targets, floor).select(F.col("doc_id").alias("of"), "copies")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(
        copies.hint("shuffle_hash"), F.col("id") == F.col("of"), "left")
    times = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    return rows.select("row", F.explode(times)).select("row.*")
