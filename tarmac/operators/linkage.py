"""Record linkage: pairs of records that probably describe one person.

Records meet if they share a key, here a first name with one letter left out
together with a birth date or an email address: so spellings that differ by one
letter meet, and nobody is compared with all who share a common name.  How much each agreement
is worth is learnt from the pairs themselves by expectation-maximisation, which
needs only the number of pairs with each pattern of agreements.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = "".join(map(chr, range(0x300, 0x370)))
#: Letters that Unicode writes as a plain letter with marks, and those plain letters.
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c)[1:] and c == c.lower())
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def folded(name: str | Column) -> Column:
    """A name without outer spaces, case and accents."""
    return F.translate(F.lower(F.trim(name)), ACCENTED + MARKS, PLAIN)


def one_letter_apart(a: Column, b: Column) -> Column:
    """2 if both are equal, 1 if one letter is replaced, missing or added, else 0; null agrees with nothing."""
    far = F.levenshtein(a, b, 1)
    return F.coalesce(F.when(far == 0, 2).when(far == 1, 1), F.lit(0))


def spellings(name: Column) -> Column:
    """The name, and the name without each of its letters: what two names that are one letter apart have in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.array_append(shorter, name))


def agreement_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """For each pattern of agreement levels, the probability that its pairs are one person.

    ``patterns`` gives each with its number of pairs.  Matches and others each have their own share of every level of
    every field; both shares, and the share of matches, are re-estimated until they fit the counts.  At the start
    matches are taken to agree in most fields.
    """
    if not patterns:
        return {}
    levels = np.array([p for p, _ in patterns])
    counts = np.array([n for _, n in patterns], float)
    match = levels.astype(bool).mean(axis=1) * 0.98 + 0.01
    for _ in range(rounds):
        odds = []
        for weight in (match * counts, (1 - match) * counts):
            chance = np.log(weight.sum() / counts.sum() + 1e-12)
            for field in levels.T:
                share = np.bincount(field, weight, 3) + 0.1
                chance = chance + np.log(share / share.sum())[field]
            odds.append(chance)
        match = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -500, 500)))
    return {p: float(m) for (p, _), m in zip(patterns, match)}


FIELDS = ("first", "last", "birth", "mail", "nation")


def compared(people: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids that share a key, with the level of agreement of each field.

    ``people`` has ``id``, ``first_name``, ``last_name``, ``birth_date``, ``email`` and ``nationality``.  Each pair is met once for every
    key it shares and kept once.  Spark splits a key that very many share over several tasks.
    """
    rows = people.select(
        "id", folded("first_name").alias("first"), folded("last_name").alias("last"), F.col("birth_date").alias("birth"),
        F.lower("email").alias("mail"), F.col("nationality").alias("nation"),
    )
    keys = rows.select(F.struct("*").alias("row"), "birth", "mail", F.explode(spellings(F.col("first"))).alias("spelling"))
    met = keys.select("row", F.explode(F.array(F.struct(F.col("birth").cast("string").alias("with"), "spelling"),
                                               F.struct(F.col("mail").alias("with"), "spelling"))).alias("key")).filter("key.with is not null")
    hashed = met.select("row", F.xxhash64("key.with", "key.spelling").alias("key"))
    a, b = (hashed.select("key", F.col("row").alias(side)) for side in "ab")
    pairs = a.join(b, "key").filter("a.id < b.id")
    same = lambda c: F.coalesce((F.col(f"a.{c}") == F.col(f"b.{c}")).cast("int"), F.lit(0)).alias(c)
    alike = lambda c: one_letter_apart(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), alike("first"), alike("last"), same("birth"), same("mail"), same("nation")).distinct()
