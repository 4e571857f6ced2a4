"""Find credentials in whole texts with a trigram inverted index over the documents.

Each rule's regular expression implies a Boolean query over trigrams: a match must
contain all trigrams of at least one alternative. Documents are posted under the
trigrams that some rule asks for, the postings are intersected, and only candidates
run the expression itself. A rule whose matches share no trigram scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.sources.tables import read_table

GAP = "\0"  # in an expanded expression: anything may stand here
MAX_ALTERNATIVES = 64
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``min_value`` is the least length of group 2, if the rule has one."""

    kind: str
    pattern: str
    any_case: bool = False
    min_value: int = 0

    @property
    def regex(self) -> str:
        return "(?i)" * self.any_case + self.pattern


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", any_case=True, min_value=6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
RULES = (
    ASSIGN,
    ACCESS,
    HEX,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"(?:xoxa|xoxb|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _expand(tokens) -> set[str]:
    """The texts that an expression can match, in lower case, with GAP for whatever isn't fixed."""
    texts = {""}
    for kind, value in tokens:
        name = str(kind)
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            own = _expand(value[-1])
        elif name == "BRANCH":
            own = set().union(*map(_expand, value[1]))
        elif name == "MAX_REPEAT":
            least, most, part = value
            once = _expand(part)
            own = once if least else {"", *once}
            if most > 1:
                own = {t + GAP for t in once} if least else {GAP}
        else:
            own = {GAP}
        if len(texts) * len(own) > MAX_ALTERNATIVES:
            own = {GAP}
        texts = {a + b for a in texts for b in own}
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of trigrams of which a match has all of one; None if some match needs no trigram."""
    found = {frozenset(run[i : i + 3] for run in text.split(GAP) for i in range(len(run) - 2)) for text in _expand(regex_parser.parse(pattern))}
    if frozenset() in found:
        return None
    return [a for a in sorted(found, key=sorted) if not any(b < a for b in found)]


def row_key() -> Column:
    """Key of a document's row; rows that agree in it have the same text and so the same secrets."""
    return F.xxhash64("doc_id", "text")


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, key) for every document that contains one of ``trigrams``, in any case."""
    tails: dict[str, list[str]] = {}
    for t in sorted(trigrams):
        tails.setdefault(t[0], []).append(re.escape(t[1:]))
    anywhere = "(?=(" + "|".join(f"{re.escape(first)}(?:{'|'.join(rest)})" for first, rest in tails.items()) + "))"
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(anywhere), 1))
    return docs.select(row_key().alias("_key"), F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(_key, _kinds): the indexed rules whose trigram query each document satisfies."""
    wanted = [(r.kind, i, t, len(a)) for r in rules for i, a in enumerate(trigram_query(r.pattern) or []) for t in a]
    asked = docs.sparkSession.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int")
    return (
        trigram_postings(docs, {t for _, _, t, _ in wanted})
        .join(F.broadcast(asked), "trigram")  # a row for each trigram of each rule
        .groupBy("_key", "kind", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .filter("held = needed")
        .groupBy("_key")
        .agg(F.collect_set("kind").alias("_kinds"))
    )


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of the rule's matches, in code points.

    Matches are added up in blocks, so that a text with very many of them doesn't copy the
    whole array for each.
    """
    span = "struct<start:bigint,order:int,kind:string,end:bigint>"
    found = F.regexp_extract_all(text, F.lit(rule.regex), 0)
    steps = F.arrays_zip(F.slice(F.split(text, rule.regex, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("hit"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        here = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        if rule.min_value:
            here = F.when(F.length(F.regexp_extract(x["hit"], rule.regex, 2)) >= rule.min_value, here).otherwise(F.array().cast(f"array<{span}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], here).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return F.struct(own["at"].alias("at"), F.concat(done["spans"], own["spans"]).alias("spans"))

    none = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))

    def total(own: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(own, i, BLOCK))
        return F.aggregate(blocks, start, add_block)["spans"]

    # As the one element of an array, the steps are found once and not again for each block.
    return F.when(text.rlike(rule.regex), F.transform(F.array(steps), total)[0]).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``secrets``: (start, order, kind, end) of every match, by start and rule.

    Matches of one rule don't overlap. A null text has none.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    text = F.coalesce("text", F.lit(""))
    spans = [
        F.when(F.array_contains("_kinds", r.kind), rule_spans(text, r, i)).otherwise(F.array()) if r.kind in indexed else rule_spans(text, r, i)
        for i, r in enumerate(rules)
    ]
    return (
        docs.withColumn("_key", row_key())
        .join(candidates(docs, rules), "_key", "left")
        .withColumn("secrets", F.array_sort(F.concat(*spans)))
        .drop("_key", "_kinds")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many assigned secrets, access keys and hex keys it holds, and where all its secrets lie."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    common = (ASSIGN.kind, ACCESS.kind, HEX.kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, common), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
