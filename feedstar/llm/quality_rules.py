"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied to its bits later.

``build_ledger`` measures each text in one pass and stores the measurements
beside one integer whose bits say which rules the text fails. A policy is a set
of rules; applying one, comparing two versions or asking what a single rule
costs then needs no text, only bit operations on that integer.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 8
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\r\x0b\x0c"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
    "n_exclaims",
]


def _share_over(part: str, whole: str, percent: int) -> Column:
    return 100 * F.col(part) > percent * F.col(whole)


def rules() -> list[tuple[str, Column]]:
    """Rule names with the condition, over the measurements, under which a text fails.

    A rule's place in the list is its bit in stored ledgers, so new rules go to the end.
    """
    return [
        ("few_words", F.col("n_words") < 20),
        ("repeated_passages", _share_over("n_repeat_words", "n_words", 30)),
        ("symbols", _share_over("n_symbols", "n_words", 10)),
        ("repeated_lines", _share_over("n_dup_lines", "n_lines", 50)),
        ("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        ("shouting", F.col("n_upper") > F.col("n_lower")),
        ("exclamations", _share_over("n_exclaims", "n_words", 20)),
    ]


#: Versioned policies: the rules that reject a text.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "repeated_lines"),
    "v2": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "shouting", "exclamations"),
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text, its first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint64, len(words))
    if len(seen) == len(words):
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
    key = np.zeros(len(windows), np.uint64)
    for column in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + windows[:, column] + np.uint64(1)
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    suspects = np.zeros(len(windows), bool)
    suspects[order[1:][same]] = suspects[order[:-1][same]] = True
    suspects = np.flatnonzero(suspects)
    # Equal keys only make a suspect; the windows themselves are compared.
    _, inverse, counts = np.unique(windows[suspects], axis=0, return_inverse=True, return_counts=True)
    starts = suspects[counts[inverse.ravel()] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; all zero for a null or empty one."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, UPPER)),
        len(data) - len(data.translate(None, LOWER)),
        text.count("!"),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")


def build_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, every measurement, and ``failed_rules``, a bit for each rule it fails.

    Words are runs without ASCII white space. A null text counts as empty; it
    has no words and fails ``few_words``. Repeated rows give repeated rows, an
    empty table gives none, and other columns are left out.
    """
    measured = docs.select(F.col(id_column), _measure(F.col(text_column)).alias("_m")).select(id_column, "_m.*")
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, fails) in enumerate(rules())]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("long"))


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = [name for name, _ in rules()]
    return sum(1 << order.index(name) for name in set(names))


def fails_policy(policy: str, ledger_column: str = "failed_rules") -> Column:
    """True where a ledger row fails a rule of the policy."""
    return F.col(ledger_column).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) != 0


def ablate_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: rows it fails, rows that only it rejects, and rows rejected without it.

    The ledger is first reduced to counts per bit pattern, of which there are
    at most two to the power of the number of rules, whatever the corpus size.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(rule_mask((n,))).cast("long").alias("bit")) for n in POLICIES[policy]])
    each = patterns.select("bits", "n", F.explode(names).alias("r")).select("bits", "n", "r.*")
    count_if = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(
        count_if(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count_if(F.col("bits") == F.col("bit")).alias("n_only_this_rule"),
        count_if(F.col("bits").bitwiseAND(F.bitwise_not("bit")) != 0).alias("n_rejected_without"),
    )
