"""Personal data in texts, and the terms near it that give it away.

Identifiers (mail and network addresses, payment cards, phone numbers) are found
by pattern and check sum.  Other terms may reveal whom an identifier belongs to
just as well.  Following information-theoretic sanitisation, a term t is judged
by how much of an identifier e it discloses: the pointwise mutual information
of both over all documents, as a share of the information content of e.

    disclosure(e, t) = log(N * n(e, t) / (n(e) * n(t))) / log(N / n(e))

It is 1 when t occurs only with e.  Terms at or over a threshold are masked
wherever they stand in the texts that hold e.  A term counts only if it shares
several different texts with the identifier, or stands beside it in several
different contexts, so that copies of one text prove nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import count_of, located, matches, no_spans, replaced, written
from tarmac.llm.tables import stored

#: Identifiers by kind.  Each starts where a run of its characters starts or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

#: What a term is, and the code points on either side of an identifier that are its context.
TERM, REACH = r"\p{L}{3,}+", 40


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n = F.char_length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(IP_PARTS))
        .when(span["kind"] == "card", n.between(16, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", n.between(8, 15))
        .otherwise(True)
    )


def identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii_spans``: the identifiers of ``text``, by kind and then by position."""
    text = F.coalesce("text", F.lit(""))
    held = {
        "email": text.contains("@"),
        "ip": text.contains("."),
        "card": F.lit(True),
        "phone": text.contains("+"),
    }
    none = F.array().cast("array<string>")
    found = docs.withColumns({f"pii_{k}": F.when(held[k], matches(text, p)).otherwise(none) for k, p in KINDS.items()})
    spans = F.concat(*[located(text, p, F.col(f"pii_{k}"), k) for k, p in KINDS.items()])
    some = sum((F.size(f"pii_{k}") for k in KINDS), F.lit(0)) > 0
    return found.withColumn("pii_spans", F.when(some, F.filter(spans, _valid)).otherwise(no_spans())).drop(*[f"pii_{k}" for k in KINDS])


def _terms(text: Column) -> Column:
    """Distinct words of ``text`` in lower case, without those in mail addresses; other identifiers hold no letters."""
    bare = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.transform(F.array_distinct(matches(bare, TERM)), F.lower))


def _with_context(span: Column, text: Column) -> Column:
    begin, end = F.greatest(span["start"] - REACH, F.lit(0)), span["end"] + REACH
    before, after = F.substring(text, begin + 1, span["start"] - begin), F.substring(text, span["end"] + 1, F.lit(REACH))
    # a word may be cut where the context ends, but not where the text does
    whole_before = F.when(begin > 0, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    whole_after = F.when(end < F.char_length(text), F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after)
    return F.struct(
        F.xxhash64(span["kind"], F.lower(span["value"])).alias("entity"),
        F.xxhash64(F.concat(before, F.lit("\n"), after)).alias("context"),
        _terms(F.concat(whole_before, F.lit("\n"), whole_after)).alias("beside"),
    )


def _identified(docs: DataFrame) -> DataFrame:
    """Rows whose text holds identifiers: what stands ``near`` each of them, and the ``terms`` of the whole text."""
    text = F.col("text")
    found = identifiers(docs.select("doc_id", "text")).where(F.size("pii_spans") > 0)
    return stored(
        found.select(
            F.monotonically_increasing_id().alias("row"),
            row_key().alias("row_key"),
            F.transform("pii_spans", lambda s: _with_context(s, text)).alias("near"),
            _terms(text).alias("terms"),
        ),
        "identifiers",
    )


def _alike(held: DataFrame, name: str, count: str) -> DataFrame:
    """Each ``name`` of ``held`` with ``like``, the smallest one that stands in exactly the same rows.

    Two hashes of the rows stand for their set.  As they share a text, no more are alike than a text holds.
    """
    rows = [F.bit_xor(F.xxhash64("row")).alias("rows"), F.bit_xor(F.xxhash64("row", F.lit(count))).alias("rows_again")]
    same = Window.partitionBy(count, "rows", "rows_again")
    return held.groupBy(name, count).agg(*rows).select(name, F.min(name).over(same).alias("like"))


def revealing_terms(docs: DataFrame, threshold: float, contexts: int) -> DataFrame:
    """``row_key`` and ``hidden``, the terms that disclose too much of an identifier in the same text."""
    found = _identified(docs)
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    n = float(max(1, docs.count()))

    def discloses(n_both: Column) -> Column:
        shared = F.log(F.lit(n) * n_both / (F.col("n_entity") * F.col("n_term")))
        return (F.col("n_entity") < n) & (shared / F.log(F.lit(n) / F.col("n_entity")) >= threshold)

    entities = (
        near.groupBy("entity")
        .agg(F.count("*").alias("seen"), F.count_distinct("row").alias("n_entity"))
        .where(F.col("seen") >= contexts)
        .drop("seen")
    )
    held = stored(near.select("row", "entity").distinct().join(entities, "entity"), "repeated_identifiers")
    most = held.agg(F.max("n_entity")).first()[0] or 0
    # both share no more texts than the rarer one has; so common terms are ruled out before any pair is made
    possible = discloses(F.least("n_entity", "n_term"))
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    counted = words.groupBy("term").agg(F.count("*").alias("n_term"))
    rare = stored(counted.where(F.col("n_term") <= n ** (1 - threshold) * most**threshold + 1), "rare_terms")
    words_held = stored(
        found.join(held.select("row").distinct(), "row", "left_semi")
        .select("row", "row_key", F.xxhash64("terms").alias("wording"), F.explode("terms").alias("term"))
        .join(rare, "term"),
        "held_terms",
    )
    # a list of addresses and names would give their product in pairs; those that share all their texts need only one
    terms, owners = stored(_alike(words_held, "term", "n_term"), "terms_alike"), stored(_alike(held, "entity", "n_entity"), "identifiers_alike")
    pairs = stored(
        words_held.join(terms.where("term = like"), "term", "left_semi")
        .join(held.join(owners.where("entity = like"), "entity", "left_semi"), "row")
        .where(possible),
        "term_pairs",
    )
    scored = stored(
        pairs.groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_both"), F.count_distinct("wording").alias("wordings"))
        .where(discloses(F.col("n_both")))
        .select("entity", "term", "wordings"),
        "disclosing_terms",
    )
    beside = (
        near.join(entities, "entity", "left_semi")
        .select("entity", "context", F.explode("beside").alias("word"))
        .groupBy("entity", "word")
        .agg(F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= contexts)
        .join(owners.select("entity", F.col("like").alias("owner")), "entity")
        .join(terms.select(F.col("term").alias("word"), F.col("like").alias("term")), "word")
        .select(F.col("owner").alias("entity"), "term", "word")
        .distinct()
    )
    by_wording = pairs.join(scored.where(F.col("wordings") >= contexts), ["entity", "term"], "left_semi")
    by_context = pairs.join(beside.join(scored, ["entity", "term"], "left_semi"), ["entity", "term"])
    hidden = (
        by_wording.select("row_key", F.col("term").alias("like")).distinct().join(terms, "like").select("row_key", "term")
        .unionByName(by_context.select("row_key", F.col("word").alias("term")))
    )
    # no more than the text has words
    return stored(hidden.groupBy("row_key").agg(F.collect_set("term").alias("hidden")), "hidden_terms")


def _term_spans(text: Column, hidden: Column, spans: Column) -> Column:
    """Every occurrence of the ``hidden`` terms in ``text`` outside the identifiers' ``spans``."""
    forms = F.filter(F.array_distinct(matches(text, TERM)), lambda w: F.array_contains(hidden, F.lower(w)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    found = located(text, pattern, F.regexp_extract_all(text, pattern, F.lit(0)), "term")
    return F.filter(found, lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def _with_spans(docs: DataFrame, threshold: float, contexts: int) -> DataFrame:
    """``row``, ``text``, ``row_key``, ``pii_spans`` and ``term_spans`` of every row of ``docs``."""
    terms = revealing_terms(docs, threshold, contexts)
    # identifiers are found again where the text is: that costs less than moving every text to its spans
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", row_key().alias("row_key")).join(terms, "row_key", "left")
    spans = F.when(F.col("hidden").isNotNull(), _term_spans(F.col("text"), F.col("hidden"), F.col("pii_spans")))
    return identifiers(rows).withColumn("term_spans", F.coalesce(spans, no_spans()))


def private_spans(docs: DataFrame, threshold: float = 0.95, contexts: int = 3) -> DataFrame:
    """``doc_id``, ``row_key``, ``spans`` of identifiers by kind and ``term_spans`` of revealing terms, for every row.

    A null or empty text has no spans.  ``row_key`` tells rows apart that share an
    id but not a text; rows equal in both have equal spans.  Other columns are not looked at.
    """
    found = _with_spans(docs.select("doc_id", "text"), threshold, contexts)
    return found.select(F.col("row.doc_id").alias("doc_id"), "row_key", F.col("pii_spans").alias("spans"), "term_spans")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def sanitised(docs: DataFrame, threshold: float = 0.95, contexts: int = 3) -> DataFrame:
    """``docs`` with every identifier and revealing term of ``text`` replaced by its kind in brackets.

    Texts without any stay as they are, null ones too.
    """
    found = _with_spans(docs, threshold, contexts).withColumn("mask", F.concat("pii_spans", "term_spans"))
    return found.select(*[replaced(F.col("text"), F.col("mask")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def privacy_report(docs: DataFrame) -> DataFrame:
    """One row per document: identifiers counted by kind, a digest of their spans, and all spans."""
    spans = F.col("spans")
    return private_spans(docs).select(
        "doc_id",
        *[count_of(spans, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(spans), 256).alias("base_sha256"),
        written(F.concat("spans", "term_spans")).alias("spans"),
    )
