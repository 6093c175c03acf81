"""Personal data: identifiers of a known form, and others found by the words around them.

Four kinds have a form that a pattern can state.  They seed a bootstrap: the two words
before a seed make a context, and a context that introduces many different seeds of one
kind, and few of others, is trusted.  What looks like an identifier after a trusted context
is one too, and lends trust to the other contexts that it is found in, until no more are
found.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from fragline.llm.storage import stored

#: The kinds, in the order in which they are reported, and their forms.  ``++`` never gives
#: back what it took, and a match starts only where a run of its characters starts (or the
#: last match ended), so that no text takes more than linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Anything with six digits or an at sign, up to the next white space, may be an identifier.
LOOSE = r"(?<![^ \t-\r])(?=[^ \t-\r@]*+@|(?:[^ \t-\r0-9]*+[0-9]){6})[^ \t-\r]++"
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A context is trusted with so many different identifiers of one kind, and such a share of
#: those known.
LEAST_SEEDS, LEAST_TRUST = 5, 0.8


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    n = F.length(_digits(found))
    return (F.when(kind == "ip", found.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"))
            .when(kind == "card", n.between(16, 19) & F.when(n.between(16, 19), _luhn(_digits(found))).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).otherwise(True))


def _occurrences(kind: str, form: str, text: Column) -> Column:
    """``(kind, i, gap, before, found)`` of each match: the length and the end of the text since the last."""
    gaps, found = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))

    def last_two_words(gap: Column) -> Column:  # read from the end, so that only they are looked at
        return F.lower(F.reverse(F.regexp_extract(F.reverse(gap), r"^[ \t-\r]*+([^ \t-\r]++[ \t-\r]++[^ \t-\r]++)", 1)))

    return F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(gaps[i]).alias("gap"),
        last_two_words(gaps[i]).alias("before"), m.alias("found")))


def located(documents: DataFrame) -> DataFrame:
    """A row ``(row, doc_id, kind, start, end, before, found)`` per match of a form.

    A document without any has one row with a null kind.  ``start`` and ``end`` count
    characters; a match of the loose form has the kind ``loose``.
    """
    text = F.coalesce("text", F.lit(""))
    has_digit = text.rlike("[0-9@]")
    every = F.concat(*(_occurrences(k, f, text) for k, f in (FORMS | {"loose": LOOSE}).items()))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.select("row", "doc_id", F.explode_outer(F.when(has_digit, every)).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("i", "gap")


def _shape(found: Column) -> Column:
    """What identifiers of a kind look like: an address by its at sign, others by what stands between letters and digits."""
    marks = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(found, "[A-Za-z0-9 ]", ""), ""))), "")
    return F.when(found.contains("@"), "@").otherwise(F.concat(F.when(found.rlike("[A-Za-z]"), "a").otherwise(""), marks))


def discovered(matches: DataFrame) -> DataFrame:
    """The loose matches that the bootstrap finds to be identifiers, with their kind.

    ``matches`` is as from ``located``, without failed ones.  A loose match that overlaps
    an identifier of a stated form is that identifier, and not looked at again.
    """
    place = Window.partitionBy("row").orderBy("start", "end")
    known = F.col("kind") != "loose"
    reach = F.max(F.when(known, F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(F.when(known, F.col("start"))).over(place.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    free = matches.where("kind IS NOT NULL").withColumn("reach", reach).withColumn("following", following).where(
        known | (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.coalesce("following", F.col("end")) >= F.col("end")))
    free = stored(free.select("row", "doc_id", "kind", "start", "end", "before", "found"), "identifiers")
    pairs = stored(free.where("before <> ''").select("before", "found", "kind").distinct(), "contexts")
    learned = pairs.where("kind <> 'loose'").select("found", "kind").distinct()
    # An order number does not become a telephone number for standing where some of these do.
    shapes = stored(learned.select(F.col("kind").alias("as"), _shape(F.col("found")).alias("shape")).distinct(), "shapes")
    while True:
        known = pairs.select("before", "found").distinct().join(learned.toDF("found", "as"), "found")
        all_known = known.groupBy("before").agg(F.count_distinct("found").alias("all"))
        trusted = known.groupBy("before", "as").agg(F.count_distinct("found").alias("n")).join(
            all_known, "before").where((F.col("n") >= LEAST_SEEDS) & (F.col("n") >= LEAST_TRUST * F.col("all")))
        # Of an identifier's contexts, the one that most identifiers speak for names its kind.
        new = stored(pairs.where("kind = 'loose'").withColumn("shape", _shape(F.col("found"))).join(
            trusted, "before").join(shapes, ["as", "shape"], "left_semi").groupBy("found").agg(
            F.max_by("as", F.struct("n", "as")).alias("kind")).join(learned, "found", "left_anti"), "new")
        if new.isEmpty():
            break
        learned = stored(learned.union(new), "learned")
    return free.where("kind = 'loose'").drop("kind").join(learned, "found").select("row", "doc_id", "kind", "start", "end")


def personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans, found)`` per row of ``documents``.

    ``spans`` are the identifiers of a stated form, ``found`` those and the discovered ones:
    arrays of ``(rank, start, end, kind)`` in the order of ``FORMS``, then of place.  Null
    and empty texts have none.  Repeated rows are reported one by one.
    """
    matches = located(documents)
    matches = stored(matches.withColumn("kind", F.when(_valid(F.col("kind"), F.col("found")), F.col("kind"))), "matches")
    stated = F.coalesce(F.col("kind") != "loose", F.lit(False))
    spans = matches.select("row", "doc_id", F.when(stated, F.col("kind")).alias("kind"), "start", "end", stated.alias("stated")).union(
        discovered(matches).select("row", "doc_id", "kind", "start", "end", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, FORMS)), F.col("kind"))
    entry = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "start", "end", "kind"))
    return spans.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("stated"), entry))).alias("spans"),
        F.sort_array(F.collect_list(entry)).alias("found")).drop("row")
