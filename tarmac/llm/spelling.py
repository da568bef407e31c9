"""Words that differ by one character, found through their rotations.

Every word gets a mark at its end and is written in all rotations.  Turned so
that the edited character comes last, two spellings agree in all that stands
before it: ``colour`` and ``colonr`` are both ``r$colo`` with one more character,
and ``color``, which lacks it, is ``r$colo`` itself.  So sorting the rotations
brings neighbours together, one from each other by a single character.  A group
holds each character once at most, so it is never larger than the alphabet.
"""

from __future__ import annotations

from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

#: What parts words, once A-Z are in lower case: all but Latin letters, those with accents included.
NO_LETTERS = r"[^a-zÀ-ÿ]+"
END = "$"
#: A rotation as it stands, or without its last character; the last kind also neighbours the word that lacks the character.
WHOLE, REPLACED, REMOVED = 0, 1, 2


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words of all texts that are long and frequent enough."""
    plain = F.translate("text", ascii_uppercase, ascii_lowercase)
    # the outer form, as the plain one would make Spark split every text twice, to filter by the number of words first
    words = docs.select(F.explode_outer(F.split(plain, NO_LETTERS, -1)).alias("word")).filter(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Every word under each of its rotations, whole and without the last character."""
    marked, length = F.concat("word", F.lit(END)), F.char_length("word")
    turned = lambda i, kept: F.concat(F.substring(marked, i + 1, length + 1), F.substring(marked, F.lit(1), kept))
    letter = lambda i: F.substring(F.col("word"), i, F.lit(1))
    # of equal characters in a row only the last one counts as removed, so that a neighbour is met once
    cut = lambda i: F.struct(turned(i, i - 1).alias("key"), F.when(letter(i) == letter(i + 1), REPLACED).otherwise(REMOVED).alias("kind"))
    whole = lambda i: F.struct(turned(i, i).alias("key"), F.lit(WHOLE).alias("kind"))
    every = F.concat(F.transform(F.sequence(F.lit(0), length), whole), F.transform(F.sequence(F.lit(1), length), cut))
    return words.select("word", (-F.col("n")).alias("less"), F.inline_outer(every))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent neighbour ``near`` (``less`` is minus its count) of words that have any.

    ``words`` has distinct ``word`` and ``n``; of equally frequent neighbours, the first in code-point order is named.
    """
    group = Window.partitionBy("key")
    ranked = group.orderBy("less", "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own, kind = F.struct("less", "word"), F.col("kind")
    cut, removed = F.when(kind != WHOLE, own), F.when(kind == REMOVED, own)
    met = _rotations(words).select(
        "word", "kind", own.alias("own"),
        F.count(cut).over(group).alias("n_cut"), F.count(removed).over(group).alias("n_removed"),
        F.first(cut, ignorenulls=True).over(ranked).alias("best"), F.nth_value(cut, 2, ignoreNulls=True).over(ranked).alias("next"),
        F.first(removed, ignorenulls=True).over(ranked).alias("longer"),
        F.first(F.when(kind == WHOLE, own), ignorenulls=True).over(ranked).alias("shorter"),
    )
    replaced = F.when(F.col("best") == F.col("own"), F.col("next")).otherwise(F.col("best"))
    shorter = F.when(kind == REMOVED, F.col("shorter"))
    each = met.select(
        "word",
        F.when(kind == WHOLE, F.col("n_removed")).otherwise(F.col("n_cut") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(kind == WHOLE, F.col("longer")).otherwise(F.least(replaced, shorter)).alias("near"),
    )
    best = each.filter("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return best.select("word", "n_near", "near.less", F.col("near.word").alias("near"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Every frequent word of ``docs`` with the ``form`` that it is probably a misspelling of.

    Words are near if one character inserted, removed or replaced turns one into the other.  A word's form is its most
    frequent near word (``form_n`` times), if that occurs at least ``factor`` times as often; ``root`` is where the
    forms of forms end.  Null and empty texts have no words; repeated rows count each time; columns other than
    ``text`` are not looked at.
    """
    words = stored(word_counts(docs, min_length, min_count), "words")
    near = words.join(neighbours(words), "word", "left")
    kept = F.col("less") <= -factor * F.col("n")
    formed = stored(
        near.select("word", F.when(kept, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(kept, -F.col("less")).alias("form_n")),
        "word_forms",
    )
    links = formed.filter("form is not null").select(F.col("word").alias("of"), F.col("form").alias("to"))
    most = words.agg(F.max("n")).first()[0] or min_count
    roots = formed.withColumn("root", F.coalesce("form", "word"))
    for _ in range(int(log(most / min_count, factor))):  # every step leads to a word that is ``factor`` times as frequent
        roots = roots.join(links, roots["root"] == links["of"], "left").withColumn("root", F.coalesce("to", "root")).drop("of", "to")
    return roots.select("word", "form", "root", "n", "n_near", "form_n")
