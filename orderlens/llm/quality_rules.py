"""Rule bitmask ledger: every quality rule is evaluated once per document.

The ledger keeps, per document, the measurements and one long whose bit i is
set when rule i fails. Policies are named sets of rules; applying one, or a new
version of it, is a bitwise test over the ledger and reads no text again.
`ablation` counts in one aggregation what each rule of a policy rejects alone.

Texts that are NULL or hold no word measure zero everywhere and fail the
`few_words` rule. Repeated rows are judged one by one. The input's columns are
replaced by the ledger's own, so extra columns can't clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import let, split_words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document fails when `fails` holds for its measurements."""

    name: str
    fails: str


#: Bit i belongs to rule i: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_capitals > word_chars"),
)

POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    wanted = POLICIES[policy]
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in wanted)


def _repeat_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more."""
    def repeated_starts(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted by their hash.
        after = F.concat(F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))), F.array(F.lit(None)))
        same = F.zip_with(ordered, after, lambda a, b: F.struct(a["at"].alias("at"), b["at"].alias("next"),
                                                                F.coalesce(a["w"] == b["w"], F.lit(False)).alias("same")))
        pairs = F.filter(same, lambda x: x["same"])
        return F.array_sort(F.array_distinct(F.concat(F.transform(pairs, lambda x: x["at"]),
                                                      F.transform(pairs, lambda x: x["next"]))))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                           lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"),
                                                    at.alias("last")))["n"]

    def windows(hashes: Column) -> Column:
        two = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        three = F.zip_with(two, F.slice(hashes, 3, F.size(hashes)), lambda x, c: F.xxhash64(x["a"], x["b"], c))
        return F.slice(F.transform(three, lambda w, i: F.struct(w.alias("w"), i.alias("at"))), 1, F.size(hashes) - 2)

    counted = let(F.transform(words, lambda w: F.xxhash64(w)),
                  lambda h: let(F.array_sort(windows(h)), lambda s: covered(repeated_starts(s))))
    return F.when(F.size(words) >= 3, counted).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements that the rules test, one row per row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    squeezed = F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counts = let(split_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                       _repeat_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    chars = let(squeezed, lambda s: F.struct(
        F.length(s).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(s, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(s, "[^A-Z]+", "")).cast("long").alias("n_capitals")))
    return (docs.select("doc_id", counts.alias("c"), of_lines.alias("l"), chars.alias("s"))
            .select("doc_id", "c.n_words", "s.word_chars", "s.n_symbols", "l.n_dup_lines", "c.n_repeat_words",
                    "l.n_lines", "s.n_capitals"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements and `failed`, the bits of the rules that fail."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def passes(policy: str) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rejected documents, and those no other rule rejects."""
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    by_bits = ledger.groupBy(hit.alias("hit")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r.name in POLICIES[policy]])
    return (by_bits.select("hit", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone")))
