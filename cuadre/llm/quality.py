"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule is evaluated once. The ledger
keeps the measurements and one bit per failed rule. A policy is a set of rules,
that is a bit mask, so a new policy version or the effect of leaving a rule out
needs only the ledger and never the texts again.

Defined results: a null text counts as an empty one and fails ``few_words``;
repeated rows each get their own entry; other columns of the input are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.llm.text import free_name, whole

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_exclamations")

# Rule name -> SQL condition over the measures under which a document fails. The
# position is the rule's bit in stored ledgers, so rules are only ever appended.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "shouting": "2 * n_upper_words > n_words",
    "exclamations": "2 * n_exclamations > n_words",
    "repeated_lines": "n_dup_lines > 10 and 20 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Policy version -> rules whose failure rejects a document.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: tuple(RULES),
}


def measure_text(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text."""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        text.count("!"),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``REPEAT_WINDOW`` words which the text holds twice or more."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    # Equal words get equal numbers; windows are then equal when their mixed numbers are.
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(REPEAT_WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + (ids[i : i + n] ^ (ids[i : i + n] >> np.uint64(29)))
    order = np.sort(key)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(key, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    edge[starts] += 1
    edge[starts + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edge)[:-1]))


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], names=list(MEASURES))


def mask(version: int) -> int:
    """The bits of the rules in one policy version."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in POLICIES[version])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures and ``fail_bits``."""
    measured = docs.select(F.col(id_col), measures(whole(F.col(text_col))).alias("m")).select(id_col, "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured.withColumn("fail_bits", total)


def passes(version: int, bits_col: str = "fail_bits"):
    """Condition: the document fails no rule of the policy."""
    return F.col(bits_col).bitwiseAND(F.lit(mask(version)).cast("long")) == 0


def keep_good(docs: DataFrame, version: int = 2, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged and with all their columns."""
    name = free_name(docs, "measures")
    rejects = " or ".join(f"({RULES[r]})" for r in POLICIES[version])
    for m in MEASURES:
        rejects = rejects.replace(m, f"`{name}`.{m}")
    return docs.withColumn(name, measures(whole(F.col(text_col)))).where(f"not ({rejects})").drop(name)


def ablation(entries: DataFrame, version: int = 2) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents that only this rule rejects.

    One pass over the ledger; every number is a sum over bits.
    """
    names, active = list(RULES), F.col("fail_bits").bitwiseAND(F.lit(mask(version)).cast("long"))
    sums = []
    for r in POLICIES[version]:
        bit = F.lit(1 << names.index(r)).cast("long")
        sums.append(F.struct(
            F.lit(r).alias("rule"),
            F.count(F.when(active.bitwiseAND(bit) != 0, 1)).alias("n_failed"),
            F.count(F.when(active == bit, 1)).alias("n_only_this_rule"),
        ))
    return entries.agg(F.array(*sums).alias("r")).select(F.inline("r"))
