"""Finding secrets in texts through a trigram index.

Each rule is a regular expression.  The literal strings that a match must hold give a
Boolean query over trigrams; the posting lists of those trigrams are intersected, and
only the documents left are searched with the expression.  A rule without a mandatory
trigram searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import let, stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match holds one string of each set."""
    needed: list[set[str]] = []

    def walk(items, found: set[str]) -> set[str]:
        """``found`` extended by ``items``; where they end being literal, a new set starts."""
        for op, arg in items:
            exact = options(op, arg)
            if exact is None:
                needed.append(found)
                found = {""}
            else:
                found = {a + b for a in found for b in exact}
        return found

    def options(op, arg) -> set[str] | None:
        """All strings that an item matches, if they are few literals."""
        if op is ops.LITERAL:
            return {chr(arg).lower()}
        if op is ops.SUBPATTERN:
            return join(arg[3])
        if op is ops.BRANCH:
            parts = [join(x) for x in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            part = join(arg[2])
            return None if part is None else part | {""}
        return None

    def join(items) -> set[str] | None:
        found = {""}
        for op, arg in items:
            exact = options(op, arg)
            if exact is None:
                return None
            found = {a + b for a in found for b in exact}
        return found

    needed.append(walk(regex_parser.parse(pattern), {""}))
    return [x for x in needed if all(len(s) >= 3 for s in x)]


def trigram_query(rule: SecretRule) -> list[list[set[str]]]:
    """The rule's trigrams as an AND of ORs of ANDs; empty when none is mandatory."""
    return [[{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)] for strings in mandatory_strings(rule.pattern)]


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` that may occur in it, of rules with mandatory trigrams."""
    terms = [(rule.kind, i, j, gram, len(grams)) for rule in rules for i, choice in enumerate(trigram_query(rule))
             for j, grams in enumerate(choice) for gram in sorted(grams)]
    spark = docs.sparkSession
    if not terms:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    wanted = sorted({t[3] for t in terms})
    postings = docs.select("doc_id", F.explode(let(F.lower("text"), lambda text: F.filter(
        F.array(*map(F.lit, wanted)), lambda gram: F.contains(text, gram)))).alias("gram"))
    table = spark.createDataFrame(terms, "kind string, clause int, choice int, gram string, grams int")
    clauses = spark.createDataFrame([(r.kind, len(q)) for r in rules if (q := trigram_query(r))], "kind string, clauses int")
    # Postings of one choice meet in a document when it holds all its trigrams.
    met = postings.join(F.broadcast(table), "gram").groupBy("doc_id", "kind", "clause", "choice", "grams").agg(
        F.count_distinct("gram").alias("n")).where("n = grams").groupBy("doc_id", "kind").agg(
            F.count_distinct("clause").alias("met"))
    return met.join(F.broadcast(clauses), "kind").where("met = clauses").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's matches in a text: ``start``, ``order``, ``end`` (exclusive) and ``kind``, in code points."""
    pattern = F.lit(rule.pattern)

    def place(found: Column, between: Column) -> Column:
        empty = F.array().cast("array<struct<start:int,end:int>>")

        def step(done: Column, i: Column) -> Column:
            start = F.coalesce(F.get(done, i - 1)["end"], F.lit(0)) + F.length(F.get(between, i))
            return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(F.get(found, i))).alias("end"))))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), empty, step)

    spans = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: let(
        F.split(text, rule.pattern, -1), lambda between: place(found, between)))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    long_enough = let(values, lambda v: F.filter(spans, lambda s, i: F.length(F.get(v, i)) >= rule.min_length)) \
        if rule.min_length else spans
    return F.when(text.rlike(rule.pattern), F.transform(long_enough, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside the array ``spans`` of its secrets.

    Spans are sorted by start, then in the order of the rules.  Null and empty texts have
    none.  ``docs`` needs ``doc_id`` and ``text``.
    """
    listed = stored(candidates(docs, rules), "secret-candidates").withColumnRenamed("doc_id", "listed_id")
    rows = docs.select(F.struct("*").alias("row")).join(listed, F.col("row.doc_id").eqNullSafe(F.col("listed_id")), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = spans_of(F.col("row.text"), rule, order)
        found.append(F.coalesce(F.when(F.array_contains("kinds", rule.kind), spans) if trigram_query(rule) else spans, F.array()
                                .cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return rows.select("row", F.sort_array(F.concat(*found)).alias("spans"))
