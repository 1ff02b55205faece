"""A word bigram model with Katz backoff, trained on and applied to blocks of texts.

Counts come from every training text. Good-Turing discounting takes a little
from rare bigrams; what a word's followers lose is given to all words it was
never followed by, in proportion to their own probability, by a backoff weight
that makes the probabilities after each word sum to exactly one. Single words
are discounted alike, and what they lose is the probability of an unknown word.

Texts are gathered into blocks of bounded size, written once as word codes. The
model's tables (counts of words and bigrams, weights of contexts) are divided
by key range; each block gets the entries for its own words and bigrams, as
``key_sums`` describes, and then scores its texts token by token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.key_sums import REQUEST, SPREAD, TOTALS, answers, pack, requests, sum_range, unpack
from shoplens.llm.words import mix, split_words
from shoplens.plans.storage import new_run_folder

START, END = 0, 1  # codes that stand for the beginning and the end of a text
DISCOUNTED = 5  # counts up to this are discounted
BLOCK_TOKENS = 4_000_000  # a block is closed at this size; a longer text is a block of its own
RANGE_TOKENS = 2_000_000  # tokens of the corpus for each range of keys
LEAST_RANGES = 128  # so that a small corpus occupies all executors, too


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers texts into blocks: ids, words per text, the distinct words' hashes and every word's code."""
    number, size, gathered = TaskContext.get().partitionId() << 32, 0, []

    def block() -> pa.RecordBatch:
        ids, held_out, lengths, hashes = zip(*gathered, strict=True)
        lengths, held_out = np.concatenate(lengths), pa.concat_arrays(held_out)
        trained = (lengths + 1)[~held_out.to_numpy(zero_copy_only=False)].sum()
        vocabulary, codes = np.unique(np.concatenate(([START, END], *hashes)).astype(np.uint64), return_inverse=True)
        one = pa.array([0, len(lengths)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), pa.array([size], pa.int64()), pa.array([trained], pa.int64()),
            pa.ListArray.from_arrays(one, pa.concat_arrays(ids)), pa.ListArray.from_arrays(one, held_out),
            *(pa.array([pack(x)], pa.binary()) for x in (lengths, vocabulary, codes[2:].astype(np.int32)))],
            ["block", "n_tokens", "n_trained", "ids", "held_out", "lengths", "vocabulary", "codes"])

    for batch in batches:
        for words in split_words(batch["text"]):
            gathered.append((batch["doc"].slice(words.first, words.n_texts),
                             batch["held_out"].slice(words.first, words.n_texts), np.diff(words.offsets), words.hashes))
            size += len(words.hashes) + words.n_texts
            if size >= BLOCK_TOKENS:
                yield block()
                number, size, gathered = number + 1, 0, []
    if gathered:
        yield block()


@dataclass
class Block:
    """A block's tokens (each text's words and END) as codes, and its distinct bigrams in the order of their keys."""

    number: int
    vocabulary: np.ndarray
    before: np.ndarray
    word: np.ndarray
    text_starts: np.ndarray
    trained: np.ndarray
    pair_keys: np.ndarray
    pair_at: np.ndarray  # a token where each bigram occurs
    pair_of: np.ndarray  # the bigram of each token


def _read_block(row: dict) -> Block:
    lengths, codes = unpack(row["lengths"], np.int64), unpack(row["codes"], np.int32)
    vocabulary = unpack(row["vocabulary"], np.uint64)
    word = np.full(len(codes) + len(lengths), END, dtype=np.int32)
    word[np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)] = codes
    text_starts = np.cumsum(lengths + 1) - lengths - 1
    before = np.roll(word, 1)
    before[text_starts] = START
    keys = mix(mix(vocabulary + np.uint64(1))[before] + vocabulary[word])
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    pair_of = np.empty(len(order), dtype=np.int64)
    pair_of[order] = np.cumsum(new) - 1
    trained = np.repeat(~np.array(row["held_out"], dtype=bool), lengths + 1)
    return Block(row["block"], vocabulary, before, word, text_starts, trained, keys[new], order[new], pair_of)


def good_turing(counts_of_counts: dict[int, int]) -> list[float]:
    """The factor for each count from 1 to DISCOUNTED: its Good-Turing estimate, rescaled so that larger counts keep theirs.

    Where too few counts are known for a factor between 0 and 1, half an occurrence is taken instead.
    """
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, DISCOUNTED + 1):
        estimate = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (estimate - tail) / (1 - tail) if tail < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


@dataclass
class Model:
    """The few numbers that every block needs besides its own entries of the model's tables."""

    n_ranges: int
    n: int  # tokens in training
    v: int  # distinct ones
    word_factors: list[float]
    pair_factors: list[float]
    unknown: float  # the probability of all unknown words together

    def discounted(self, counts: np.ndarray, factors: list[float]) -> np.ndarray:
        table = np.array([0.0, *factors, 1.0])
        return counts * table[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by their counts, whatever comes before them."""
        return np.where(counts > 0, self.discounted(counts, self.word_factors) / max(self.n, 1), self.unknown)


def _ask_counts(n_ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Requests for the counts of every block's words (ranges from 0) and bigrams (ranges from ``n_ranges``)."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _read_block(batch.slice(i, 1).to_pylist()[0])
                words = np.bincount(block.word, block.trained, len(block.vocabulary))
                pairs = np.bincount(block.pair_of, block.trained, len(block.pair_keys))
                yield _batch(requests(block.number, block.vocabulary, words, n_ranges))
                yield _batch(requests(block.number, block.pair_keys, pairs, n_ranges, n_ranges))
    return ask


def _batch(rows: Iterator[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), pa.schema([
        ("range", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("amounts", pa.binary())]))


def _ask_contexts(model: Model) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Requests for what is known of each word's followers: occurrences, those kept, and the followers' own probability."""
    def ask(rows: pa.Table, counts: pa.Table) -> pa.Table:
        block = _read_block(rows.to_pylist()[0])
        words = answers(counts, 0, model.n_ranges)[0][:, 0]
        pairs, owned = answers(counts, model.n_ranges, model.n_ranges)
        mine = np.flatnonzero(owned & (pairs[:, 0] > 0))
        at, pairs = block.pair_at[mine], pairs[mine, 0]
        sums = [np.bincount(block.before[at], amount, len(block.vocabulary)) for amount in (
            pairs, model.discounted(pairs, model.pair_factors), model.probability(words[block.word[at]]))]
        return pa.Table.from_batches([_batch(
            requests(block.number, block.vocabulary, np.stack(sums, axis=1), model.n_ranges, 2 * model.n_ranges))])
    return ask


def _score(model: Model, id_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(rows: pa.Table, tables: pa.Table) -> pa.Table:
        block = _read_block(rows.to_pylist()[0])
        words = answers(tables, 0, model.n_ranges)[0][:, 0]
        pairs = answers(tables, model.n_ranges, model.n_ranges)[0][:, 0]
        total, kept, followers = answers(tables, 2 * model.n_ranges, model.n_ranges)[0].T
        # A word whose followers lose nothing still reserves one occurrence for others.
        total = np.where(total - kept < 1e-9, total + 1, total)
        backoff = np.where(kept > 0, (1 - kept / total) / np.maximum(1 - followers, model.unknown), 1.0)

        of_pair = model.discounted(pairs, model.pair_factors)[block.pair_of]
        backed_off = backoff[block.before] * model.probability(words)[block.word]
        token_score = np.log10(np.where(of_pair > 0, of_pair / total[block.before], backed_off))
        base = np.log10((words + 1) / (model.n + model.v + 1))[block.word]
        n_texts = len(block.text_starts)

        def per_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, block.text_starts))

        return pa.table({
            id_col: rows["ids"].combine_chunks().flatten(), "held_out": rows["held_out"].combine_chunks().flatten(),
            "n_tokens": per_text(np.ones(len(block.word), dtype=np.int64)),
            "n_known": per_text((words > 0)[block.word].astype(np.int64)),
            "train_tokens": pa.array(np.full(n_texts, model.n, dtype=np.int64)),
            "base_score": per_text(base), "score": per_text(token_score)})
    return score


def _fit(counts: DataFrame, n_ranges: int, n: int) -> Model:
    """Discounts from the numbers of words and bigrams with each count; two rows reach the driver."""
    of_pairs = F.col("range") >= n_ranges
    rows = counts.where("spread IS NOT NULL").groupBy(of_pairs.alias("pairs")).agg(
        *(F.sum(F.col("spread")[r]).alias(f"n{r}") for r in range(SPREAD))).collect()
    spread = {row.pairs: {r: row[f"n{r}"] for r in range(SPREAD)} for row in rows}
    words, pairs = spread.get(False, {}), spread.get(True, {})
    factors = good_turing(words)
    lost = sum((1 - factor) * r * words.get(r, 0) for r, factor in enumerate(factors, start=1))
    return Model(n_ranges, n, sum(words.values()) - words.get(0, 0), factors, good_turing(pairs),
                 max(lost / n, 1e-12) if n else 1.0)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Trains on the rows where ``held_out`` is false and scores every row.

    Returns per row its id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (unigrams with one added to each count) and ``score``, the
    model's log10 probability of the text. Words are runs of characters other
    than ASCII white space, with A-Z lower-cased. Null and empty texts consist
    of an end; a null ``held_out`` counts as true. Rows with a null or repeated
    id are scored one by one like all others. Without any training text every
    token has the probability of an unknown word, one. Other columns of
    ``docs`` are not read.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "text-scores")
    source = docs.select(F.col(id_col).alias("doc"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                         F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc"].dataType
    source.mapInArrow(_blocks, T.StructType([
        *(T.StructField(name, T.LongType()) for name in ("block", "n_tokens", "n_trained")),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("held_out", T.ArrayType(T.BooleanType())),
        *(T.StructField(name, T.BinaryType()) for name in ("lengths", "vocabulary", "codes"))])).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sizes = blocks.agg(F.sum("n_tokens").alias("all"), F.sum("n_trained").alias("trained")).first()
    n_ranges = max(LEAST_RANGES, (sizes.all or 0) // RANGE_TOKENS)

    blocks.mapInArrow(_ask_counts(n_ranges), REQUEST).groupBy("range").applyInArrow(
        sum_range, TOTALS).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    model = _fit(counts, n_ranges, sizes.trained or 0)
    contexts = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _ask_contexts(model), REQUEST).groupBy("range").applyInArrow(sum_range, TOTALS)
    return blocks.groupBy("block").cogroup(counts.union(contexts).groupBy("block")).applyInArrow(
        _score(model, id_col), T.StructType([
            T.StructField(id_col, id_type), T.StructField("held_out", T.BooleanType()),
            T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
            T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()),
            T.StructField("score", T.DoubleType())]))
