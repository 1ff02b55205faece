"""A ledger of quality rules: each rule is evaluated once per document and kept as a bit.

``measure`` reads every text once. ``ledger`` turns the measurements into
``failed_rules``, an integer whose bit k is set when rule k fails. Everything
after that works on this integer: a policy is a named set of rules, applying
one is a bitwise AND, and ``ablation`` tells from the counts of each
combination of bits what a policy would keep without one of its rules. A new
policy version therefore needs no new pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.words import BLANKS, LINE_BREAKS, Words, byte_class, hash_words, mix, split_words, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")

# Each rule's condition for failing. The position is the rule's bit: append new rules, never reorder.
RULES = {
    "no_words": "n_words = 0",
    "few_words": "n_words < 50",
    "repeated_phrases": "2 * n_repeat_words > n_words",
    "repetitive": "n_repeat_words > 20 AND 2 * n_repeat_words > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "n_letters >= 20 AND 2 * n_capitals > n_letters",
    "long_words": "word_chars > 25 * n_words",
}

# Versioned policies: a document passes when it fails none of the named rules.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "text-1": ("no_words", "repetitive", "repeated_lines", "symbols", "capitals", "long_words"),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITALS = byte_class((ord("A"), ord("Z")))
_LETTERS = _CAPITALS | byte_class((ord("a"), ord("z")))
_FIRST_BYTES = ~byte_class((0x80, 0xBF)) & ~BLANKS


def _again(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each hash: whether its text has it more than once, and whether its text has it earlier."""
    keys = mix(hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] != np.arange(len(keys))


def _measure(words: Words) -> dict[str, np.ndarray]:
    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[words.data], dtype=np.int64)))
        return total[words.text_starts[1:]] - total[words.text_starts[:-1]]

    repeated = np.zeros(len(words.hashes), dtype=bool)
    found, at = windows(words, 3)
    if len(at):
        at = at[_again(found, words.text_of[at])[0]]
        for k in range(3):
            repeated[at + k] = True
    lines = hash_words(words.data, words.text_starts, LINE_BREAKS, lower=False)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    earlier = _again(lines.hashes, lines.text_of)[1] if len(filled) else filled
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": bytes_in(_FIRST_BYTES),
        "n_symbols": bytes_in(_SYMBOLS),
        "n_dup_lines": lines.per_text(filled & earlier),
        "n_repeat_words": words.per_text(repeated),
        "n_lines": lines.per_text(filled),
        "n_letters": bytes_in(_LETTERS),
        "n_capitals": bytes_in(_CAPITALS),
    }


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the columns MEASURES to every row; columns of ``docs`` with these names are replaced.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts words inside three-word windows that the text
    has more than once, ``n_dup_lines`` lines with a word that equal an
    earlier line. Null and empty texts measure 0 throughout.
    """
    kept = docs.drop(*(set(MEASURES) - {text_col}))
    position = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(position), lower=False):
                part = batch.slice(words.first, words.n_texts)
                values = _measure(words)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(values[m], pa.int64()) for m in MEASURES)],
                    [*part.schema.names, *MEASURES])

    schema = T.StructType([*kept.schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return kept.mapInArrow(run, schema)


def rule_bits(names: tuple[str, ...]) -> int:
    """The integer with the bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def ledger(measured: DataFrame) -> DataFrame:
    """Adds ``failed_rules``: bit k is set when rule k of RULES fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: ``n_failed`` documents, and ``n_only``, those that pass once the rule is left out.

    Documents are first counted per combination of failed rules, of which
    there are few; the rest is bitwise arithmetic on these counts.
    """
    mask = rule_bits(POLICIES[policy])
    combinations = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bits((name,))).alias("bit"))
                                for name in POLICIES[policy]])).alias("r")
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return combinations.select("bits", "count", rules).groupBy("r.rule").agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"))
