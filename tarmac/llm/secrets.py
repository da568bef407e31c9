"""Secrets in texts: strong forms on their own, weak ones only beside their other parts.

Assignments of passwords and tokens, access key ids and long hexadecimal strings
are reported wherever they stand.  A random-looking string, a login or an endpoint
alone says little; together they open a door.  So these weak candidates are
joined by position: each one looks for complementary parts within its scope,
an interval of the same text around it, and is reported only if it finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.spans import count_of, located, matches, no_spans, written
from tarmac.llm.tables import stored

VALUE = r"[A-Za-z0-9+/_.=-]"
NAMES = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?""" + VALUE + "++"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: What an assignment assigns: at least six characters at its end.
ASSIGNED = r"""[:=]\x20*["']?""" + VALUE + r"{6,}$"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}

#: Weak candidates: random-looking strings, logins and endpoints.
BLOB = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+"
LOGIN = r"(?i)(?<![a-z])(?:user|username|login|account|client_id)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9_.@-]{2,}+"
ENDPOINT = r"(?i)(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[a-z0-9_.:/@-]{4,}+"
WEAK = {"blob": BLOB, "login": LOGIN, "endpoint": ENDPOINT}

#: Part of a credential that each kind is, and the parts of which a weak kind needs one nearby.
PARTS = {"access": "id", "login": "id", "assign": "secret", "hex": "secret", "blob": "secret", "endpoint": "place"}
NEEDS = {"blob": ["id", "place"], "login": ["secret"], "endpoint": ["secret"]}
#: Most code points between the end of one part and the start of the next in one scope.
SCOPE = 200


def _valid(span: Column) -> Column:
    return (span["kind"] != "assign") | span["value"].rlike(ASSIGNED)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``strong`` and ``weak`` spans, each by start, of every row."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    held = {
        "access": text.contains("AKIA"),
        "login": text.rlike("[:=]"),
        "endpoint": text.contains("://"),
    }
    found = docs.select(
        "doc_id",
        "text",
        *[F.when(held.get(k, F.lit(True)), matches(text, p)).otherwise(none).alias(k) for k, p in (KINDS | {k: WEAK[k] for k in ("login", "endpoint")}).items()],
    )
    # without an id or an endpoint in the text, no random-looking string can be reported
    other = F.size("access") + F.size("login") + F.size("endpoint") > 0
    found = found.withColumn("blob", F.when(other, matches(text, BLOB)).otherwise(none))
    spans = lambda kinds: F.concat(*[located(text, p, F.col(k), k) for k, p in kinds.items()])
    by_start = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(_rank(a) - _rank(b))
    return found.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.array_sort(F.filter(spans(KINDS), _valid), by_start).alias("strong"),
        spans(WEAK).alias("weak"),
    )


def _rank(span: Column) -> Column:
    """Place of a span's kind among all kinds as listed."""
    return F.array_position(F.array(*map(F.lit, KINDS | WEAK)), span["kind"]).cast("int")


def linked(found: DataFrame) -> DataFrame:
    """``row_key`` and ``extra``: the weak spans that have a complementary part within their scope.

    The join by interval is a window over the starts and ends of each text's spans: of all parts that
    start up to ``SCOPE`` after a span's end, the one that reaches furthest must end no more than
    ``SCOPE`` before its start.  So no pair of spans is ever a row.
    """
    part = F.create_map(*[F.lit(x) for kv in PARTS.items() for x in kv])
    spans = (
        found.where(F.size("weak") > 0)
        .dropDuplicates(["row_key"])
        .select("row_key", F.explode(F.concat("strong", "weak")).alias("span"))
        .select("row_key", "span", part[F.col("span.kind")].alias("part"), F.explode(F.array("span.start", "span.end")).alias("at"))
    )
    scope = Window.partitionBy("row_key").orderBy("at").rangeBetween(Window.unboundedPreceding, SCOPE)
    starts = F.col("at") == F.col("span.start")
    reach = {p: F.max(F.when(starts & (F.col("part") == p), F.col("span.end"))).over(scope) for p in ("id", "secret", "place")}
    near = {p: end >= F.col("span.start") - SCOPE for p, end in reach.items()}
    needed = [(F.col("span.kind") == k) & F.greatest(*[near[p] for p in parts], F.lit(False)) for k, parts in NEEDS.items()]
    report = needed[0] | needed[1] | needed[2]
    return spans.withColumn("report", report & ~starts).where("report").groupBy("row_key").agg(F.collect_list("span").alias("extra"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strong`` and ``extra`` spans of every row.

    A null or empty text has none; repeated rows have equal ones.  Columns other
    than ``doc_id`` and ``text`` are not looked at.
    """
    found = stored(candidates(docs.select("doc_id", "text")), "secret_candidates")
    extra = stored(linked(found), "linked_credentials")
    return found.join(extra, "row_key", "left").select("doc_id", "strong", F.coalesce("extra", no_spans()).alias("extra"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per document: strong secrets counted by kind, a digest of their spans, and all spans by start, then kind as listed."""
    by_start = F.array_sort(F.transform(F.concat("strong", "extra"), lambda s: F.struct(s["start"].alias("start"), _rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return secret_spans(docs).select(
        "doc_id",
        *[count_of(F.col("strong"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(by_start).alias("spans"),
    )
