"""Player names that differ only in form.

The merge keys profiles by the exact player string, so ``Gold#1``,
``gold#1``, `` gold#1\\t``, a name with a zero-width space and a decomposed
Unicode spelling are five players.  ``name_variants`` groups the distinct
names by a canonical form (Unicode NFKC, case-folded, white space and
zero-width characters removed) and lists the groups with more than one
spelling.  Only distinct names reach the normalisation, an Arrow-batched
pandas function (Spark has no built-in Unicode normalisation), so its cost
grows with the number of names, not of messages.

``merge_aliases`` goes further and gives a player one profile however the name was spelled.
"""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragline.operators import versions as V

# zero-width space, non-joiner, joiner, word joiner and byte-order mark
_INVISIBLE = dict.fromkeys(map(ord, "\u200b\u200c\u200d\u2060\ufeff"))


@F.pandas_udf("string")
def canonical_name(names: pd.Series) -> pd.Series:
    def canon(name):
        if name is None:
            return None
        return "".join(unicodedata.normalize("NFKC", name).translate(_INVISIBLE).casefold().split())
    return names.map(canon)


def name_variants(names: DataFrame, column: str = "player") -> DataFrame:
    """Canonical name, number of spellings and the spellings, for names with variants."""
    distinct = names.select(F.col(column).alias("player")).where(F.col("player").isNotNull()).distinct()
    canon = distinct.withColumn("canonical", canonical_name(F.col("player")))
    return (canon.groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.array_sort(F.collect_list("player")).alias("spellings"))
            .where(F.col("n_spellings") > 1))


@F.pandas_udf("string")
def player_key(names: pd.Series) -> pd.Series:
    """What spellings of one player have in common: no invisible characters, compatibility forms,
    case, or white space at either end."""
    def key(name):
        folded = unicodedata.normalize("NFKC", name.translate(_INVISIBLE)).casefold()
        return unicodedata.normalize("NFKC", folded).strip()
    return names.map(key, na_action="ignore")


def merge_aliases(changes: DataFrame) -> DataFrame:
    """One profile per player of ``changes``, whatever spellings of the name they come under.

    Every field is the one written last under any spelling, the name itself included.  The
    changes are one row per spelling and unknown member already, so names are folded once per
    spelling, and no player has more rows to merge than spellings.
    """
    return V.profiles(V.merged(changes.withColumn("player", player_key("player"))))
