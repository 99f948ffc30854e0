"""Secrets in documents, found through a trigram index.

Most rules can only match where certain three-letter sequences occur. The
documents are indexed by these sequences, postings are intersected per rule,
and only the documents left over are searched with the rule's pattern. A rule
without such a sequence searches every document. All steps are column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from girder.llm.secret_rules import BASE_RULES, RULES, Rule, trigram_query


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, rules): the indexed rules whose trigram query each document meets."""
    spark = docs.sparkSession
    clauses = [(rule.kind, n, sorted(clause)) for rule in rules for n, clause in enumerate(trigram_query(rule.pattern))]
    wanted = sorted({t for *_, clause in clauses for t in clause})
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    postings = folded.select("doc_id", F.explode(F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains("folded", t))).alias("trigram"))
    # The query table has one row per trigram of a rule, whatever the data.
    query = spark.createDataFrame([(kind, n, len(clause), t) for kind, n, clause in clauses for t in clause], "rule string, clause int, needed int, trigram string")
    met = postings.join(F.broadcast(query), "trigram").groupBy("doc_id", "rule", "clause", "needed").agg(F.count_distinct("trigram").alias("n")).where("n = needed")
    return met.groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of a rule's matches, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start: long, rank: int, end: long, kind: string>>")

    def step(state: Column, pair: Column) -> Column:
        begin = state.at + F.char_length(pair.before)
        end = begin + F.char_length(pair.hit)
        judged = pair.hit if rule.group == 0 else F.regexp_extract(pair.hit, rule.pattern, rule.group)
        own = F.array(F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.char_length(judged) >= rule.least, F.concat(state.found, own)).otherwise(state.found).alias("found"))

    pairs = F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda before, hit: F.struct(before.alias("before"), hit.alias("hit")))
    matched = F.filter(pairs, lambda p: p.hit.isNotNull())
    found = F.aggregate(matched, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step, lambda s: s.found)
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``found``, the spans (start, rank, end, kind) of each whole text in code points, by start and then rule.

    One row per input row. A null text counts as empty. Matches of one rule
    never overlap, and one that is too short is passed over as a whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    listed = candidates(texts, rules).withColumnRenamed("doc_id", "candidate_id")
    joined = texts.join(listed, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}

    def spans(order: int, rule: Rule) -> Column:
        found = rule_spans(F.col("text"), rule, order)
        return F.when(F.array_contains("rules", rule.kind), found) if rule.kind in indexed else found

    each = [spans(i, rule) for i, rule in enumerate(rules)]
    return joined.select("doc_id", F.sort_array(F.flatten(F.array_compact(F.array(*each)))).alias("found"))


def is_base(span: Column) -> Column:
    return span.kind.isin(*(rule.kind for rule in BASE_RULES))
