"""Find and mask credentials in texts with a trigram index over the rules.

A regular expression can only match a text that holds certain letter trigrams.
Each rule's pattern is turned into alternatives of such trigrams; a posting
(trigram, text) is made for every trigram that some rule needs, and a text is a
rule's candidate if it has all trigrams of one alternative. Only candidates run
the expression. Rules without a mandatory trigram run on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import literal_table, read_table, set_aside, stored


@dataclass(frozen=True)
class SecretRule:
    """A pattern in the syntax that Java and Python share; ``value`` is a group with a least length."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


ASSIGN = SecretRule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20)
# A run of 24 or more is the same match as a run of any length that has 24 or more.
HEX = SecretRule("hex", r"[0-9a-f]{24,}")
VENDOR_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = (ASSIGN, ACCESS, HEX, *VENDOR_RULES)


def _strings(parts) -> list[list[str]]:
    """Literal strings of a parsed pattern: every match holds one string of each list."""
    found, open_ = [], [""]
    for kind, value in parts:
        options = None
        if kind is op.LITERAL:
            options = [chr(value)]
        elif kind is op.SUBPATTERN:
            inner = _strings(value[3])
            if len(inner) == 1 and _exact(value[3]):
                options = inner[0]
            else:
                found += inner
        elif kind is op.BRANCH and all(_exact(b) for b in value[1]):
            options = [s for b in value[1] for s in _strings(b)[0]]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and _exact(value[2]):
            options = ["", *_strings(value[2])[0]]
        if options is None or len(options) * len(open_) > 64:
            found.append(open_)
            open_ = [""]
        else:
            open_ = [a + b for a in open_ for b in options]
    return [*found, open_]


def _exact(parts) -> bool:
    """Whether the listed strings are whole matches of this part of a pattern."""
    return all(
        kind is op.LITERAL or kind is op.SUBPATTERN and _exact(value[3])
        or kind is op.BRANCH and all(map(_exact, value[1]))
        or kind is op.MAX_REPEAT and value[:2] == (0, 1) and _exact(value[2]) for kind, value in parts)


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a match has all of at least one. Empty: no mandatory trigram."""
    queries = []
    for strings in _strings(_parser.parse(pattern)):
        sets = [sorted({s[i:i + 3].lower() for i in range(len(s) - 2)}) for s in strings]
        if all(sets):
            queries.append(sets)
    return max(queries, key=lambda sets: min(map(len, sets)), default=[])


def candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """For each hash of a text, the kinds of rules that may match it: ``_text_key, _kinds``."""
    needed = [{"kind": r.kind, "option": i, "size": len(tris), "trigram": t}
              for r in rules for i, tris in enumerate(trigram_query(r.pattern)) for t in tris]
    trigrams = sorted({n["trigram"] for n in needed})
    lower = texts.select(F.xxhash64("text").alias("_text_key"), F.lower("text").alias("_lower"))
    held = [F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]
    postings = lower.select("_text_key", F.explode(F.array_compact(F.array(*held))).alias("trigram"))
    query = literal_table(texts.sparkSession, needed, "kind string, option int, size int, trigram string")
    # Copies of a text post under one key, so counts are of distinct trigrams.
    hits = postings.distinct().join(F.broadcast(query), "trigram").groupBy("_text_key", "kind", "option").agg(
        F.count("*").alias("held"), F.first("size").alias("size")).where("held = size")
    return stored(hits.groupBy("_text_key").agg(F.collect_set("kind").alias("_kinds")))


def _spans(rule: SecretRule, order: int, text: Column) -> Column:
    """Where the rule's leftmost non-overlapping matches lie, in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    # The pieces between the matches give their places.
    rows = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("before"),
                        matches.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(state: Column, row: Column) -> Column:
        start = state["end"] + F.length(row["before"])
        end = start + F.length(row["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(row["value"]) >= rule.least, F.array(span)).otherwise(none)
        return F.struct(end.alias("end"), F.concat(state["spans"], kept).alias("spans"))

    walked = F.aggregate(rows, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.rlike(text, pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (start, order, end, kind), to rows with ``text``.

    Spans are sorted by start, then by the order of the rules; ends are
    exclusive. A null or empty text has none. Columns named ``secrets`` are
    replaced, and repeated rows stay.
    """
    docs, own = set_aside(docs, "text")
    found = candidates(docs, rules).withColumnRenamed("_text_key", "_key")
    joined = docs.withColumn("_text_key", F.xxhash64("text")).join(found, F.col("_text_key") == F.col("_key"), "left")
    text, spans = F.coalesce("text", F.lit("")), []
    for i, rule in enumerate(rules):
        here = _spans(rule, i, text)
        if trigram_query(rule.pattern):
            here = F.when(F.array_contains("_kinds", rule.kind), here).otherwise(F.array().cast(
                "array<struct<start:int,order:int,end:int,kind:string>>"))
        spans.append(here)
    return joined.select(*[column for name, column in own.items() if name != "secrets"],
                         F.array_sort(F.concat(*spans)).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", **how) -> DataFrame:
    """Documents with every secret in ``text`` replaced; overlapping secrets share one mask."""

    def add(state: Column, span: Column) -> Column:
        between = F.substring("text", state["end"] + 1, span["start"] - state["end"])
        fresh = F.struct(span["end"].alias("end"), F.concat(state["text"], between, F.lit(mask)).alias("text"))
        longer = F.struct(F.greatest(state["end"], span["end"]).alias("end"), state["text"].alias("text"))
        return F.when((span["start"] >= state["end"]), fresh).otherwise(longer)

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", start, add, lambda s: F.concat(
        s["text"], F.substring("text", s["end"] + 1, F.length("text"))))
    docs, own = set_aside(docs, "text")
    found = find_secrets(docs, **how)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).select(
        *own.values())


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    found = find_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
