"""Mixing sources by temperature: weights from token shares, realised as permutations of blocks.

A source with token share p gets a weight in proportion to ``p ** exponent``.
An exponent of 1 keeps the shares, 0 makes all sources equal.  The exponent is
searched so that the mix reaches a target entropy or keeps to a repetition limit.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.tables import stored

#: Cuts of the exponent's interval at each step, all measured in one pass over the sources.
CUTS = 15
STEPS = 6
#: Mean number of documents in a block; fewer in small sources, more in very large ones.
BLOCK_DOCS = 64
FEWEST_BLOCKS, MOST_BLOCKS = 16, 10_000


def token_count(text: Column) -> Column:
    """Words between white space, as a measure of tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _exponent(shares: DataFrame, entropy_share: float | None, max_repeats: float) -> float:
    """The largest flattening (least exponent) that keeps the repetition limit, or the exponent that meets the entropy.

    ``entropy_share`` is the target entropy as a share of the greatest one, that
    of equal sources.  Entropy falls and repetition falls as the exponent grows,
    so the interval that holds the answer can be cut again and again.
    """
    low, high = 0.0, 1.0
    n = shares.count()
    if n < 2:
        return 1.0
    for _ in range(STEPS):
        tries = [low + (high - low) * (k + 1) / (CUTS + 1) for k in range(CUTS)]
        measures = []
        for k, t in enumerate(tries):
            power, pull = F.pow("share", F.lit(t)), F.pow("share", F.lit(t - 1))
            measures += [F.sum(power).alias(f"z{k}"), F.sum(power * F.log("share") * t).alias(f"l{k}"), (F.max(pull) / F.min(pull)).alias(f"r{k}")]
        row = shares.agg(*measures).first()
        for k, t in enumerate(tries):
            if entropy_share is None:
                too_flat = row[f"r{k}"] > max_repeats
            else:
                too_flat = log(row[f"z{k}"]) - row[f"l{k}"] / row[f"z{k}"] > entropy_share * log(n)
            if too_flat:
                low = t
            else:
                high = t
                break
    return high


def source_shares(sizes: DataFrame) -> DataFrame:
    """Tokens, share and number of blocks of each source of ``sizes`` (``mix_source``, ``tokens``)."""
    totals = sizes.groupBy("mix_source").agg(F.sum("tokens").alias("source_tokens"), F.count("*").alias("docs"))
    whole = totals.agg(F.sum("source_tokens")).first()[0] or 0
    blocks = F.greatest(F.least(F.ceil(F.col("docs") / BLOCK_DOCS), F.lit(MOST_BLOCKS)), F.lit(FEWEST_BLOCKS))
    return stored(
        totals.where("source_tokens > 0").select(
            "mix_source", "source_tokens", (F.col("source_tokens") / whole).alias("share"), blocks.alias("blocks")
        ),
        "source_shares",
    )


def _blocked(docs: DataFrame, shares: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``mix_block``, the block of its source that each row falls in."""
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks")
    return docs.join(shares, "mix_source").withColumn("mix_block", block)


def mixing_plan(
    sizes: DataFrame,
    shares: DataFrame,
    max_repeats: float = 1.5,
    entropy_share: float | None = None,
    budget_tokens: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """The passes in which each block of each source enters the mix, with its ``mix_position``.

    Without ``budget_tokens`` the mix is as small as it can be with every
    document in it at least once.  Each source fills its part of the budget with
    whole permutations of its blocks, and then with the first blocks of one more;
    so its part is met to within a block.  Positions run from 0 to 1 within each
    source: sorted by them, the sources alternate by their weights.
    """
    exponent = _exponent(shares, entropy_share, max_repeats)
    pull = F.pow("share", F.lit(exponent - 1))
    ends = shares.agg(F.min(pull).alias("least"), F.sum(F.pow("share", F.lit(exponent))).alias("all"), F.sum("source_tokens").alias("tokens")).first()
    scale = 1 / (ends["least"] or 1) if budget_tokens is None else budget_tokens / ((ends["all"] or 1) * (ends["tokens"] or 1))
    blocks = (
        _blocked(sizes, shares, seed)
        .groupBy("mix_source", "mix_block", "source_tokens", "share")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("repeats", pull * scale)
        .withColumn("whole", F.floor(F.col("repeats") + 1e-9))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), "whole")))
    )
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "mix_block"), "mix_block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    room = (F.col("repeats") - F.col("whole")) * F.col("source_tokens")
    return stored(
        blocks.withColumn("before", before)
        .where((F.col("mix_pass") < F.col("whole")) | (F.col("before") + F.col("tokens") / 2 < room))
        .select(
            "mix_source",
            "mix_block",
            "mix_pass",
            ((F.col("mix_pass") * F.col("source_tokens") + F.col("before")) / (F.col("repeats") * F.col("source_tokens"))).alias("mix_position"),
        ),
        "mixing_plan",
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _source().alias("mix_source"), token_count(F.col("text")).alias("tokens"))


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def mixing_schedule(docs: DataFrame, **options) -> DataFrame:
    """One row for each time that a document enters the mix.

    A null source is a source of its own.  Documents of sources without any
    word have no weight and stay out.  Repeated rows are mixed as rows of their own.
    """
    sizes = stored(_sized(docs), "document_sizes")
    shares = source_shares(sizes)
    plan = mixing_plan(sizes, shares, **options)
    seed = options.get("seed", 1)
    return _blocked(sizes, shares, seed).join(plan, ["mix_source", "mix_block"]).select(
        "doc_id",
        F.col("mix_source").alias("source"),
        F.col("tokens").alias("n_tokens"),
        F.col("mix_pass").alias("pass"),
        F.col("mix_block").alias("block"),
        F.col("mix_position").alias("position"),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix holds it."""
    sizes = stored(_sized(docs), "document_sizes")
    shares = source_shares(sizes)
    plan = mixing_plan(sizes, shares, **options)
    rows = docs.select("doc_id", _source().alias("mix_source"), F.struct("*").alias("row"))  # no name of theirs can clash
    blocks = shares.select("mix_source", "blocks")
    return _blocked(rows, blocks, options.get("seed", 1)).join(plan, ["mix_source", "mix_block"]).select("row.*")
