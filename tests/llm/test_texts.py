"""Operators on texts against plain Python, over invented rows with nulls, blanks, ties, copies and very long words."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import (
    byte_bpe,
    decontamination,
    katz_model,
    kd_shards,
    near_duplicates,
    quality_rules,
    token_counts,
    token_files,
)
from shoplens.plans.storage import new_run_folder

PASSAGE = "one small passage of twelve words that the benchmark item holds exactly here"
TEXTS = [
    None, "", " \n\t ", "Word", "a b", "A  B", "don't stop\n\nnow we'll see", "x" * 3000 + " end", "é ß 日本語 🙂   　 x",
    "<s> <|endoftext|> </s>", f"before {PASSAGE.upper()}, after it", "tag | tag | tag | ### $$$ tag | &&& tag",
    "the same line\n" * 30, " ".join(f"w{k}" for k in range(300)), " ".join(f"w{k}" for k in range(300)),
    " ".join(f"w{k}" for k in range(1, 300)), " ".join(f"w{k}" for k in range(12, 312)), "a b c a b c a b", "LOUD " * 60,
]
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, -1, "kept") for i, text in enumerate(TEXTS)]
    # Two columns share their names with columns that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, id string").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_measures_and_policies(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.ledger(quality_rules.measure(docs)).collect()}
    for i, text in enumerate(TEXTS):
        own = words(text)
        seen = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {k + j for k in range(len(own) - 2) if seen[tuple(own[k: k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert rows[i].n_words == len(own)
        assert rows[i].word_chars == sum(map(len, own))
        assert rows[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert rows[i].n_repeat_words == len(repeated)
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
    ledger = quality_rules.ledger(quality_rules.measure(docs))
    kept = {r.doc_id for r in ledger.where(quality_rules.passes("text-1")).collect()}
    assert {3, 4, 13} <= kept
    assert not kept & {0, 1, 2, 11, 12, 18}
    ablation = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledger, "text-1").collect()}
    assert ablation["no_words"] == (3, 3)
    assert quality_rules.measure(empty).count() == 0


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_near_duplicate_classes(docs, empty, shingle_words):
    def shingles(text):
        own = words((text or "").translate(SMALL))
        return {tuple(own[k: k + shingle_words]) for k in range(max(1, len(own) - shingle_words + 1))} if own else set()

    sets = list(map(shingles, TEXTS))
    label = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicate_classes(docs, shingle_words).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_large_group_is_linked_across_blocks(spark, monkeypatch):
    # Copies of one text, each with a few own words; blocks of eight force the passes over several blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for i in range(60):
        own = list(base)
        for k in rng.choice(200, int(rng.integers(1, 16)), replace=False):
            own[k] = f"x{i}_{k}"
        texts.append(" ".join(own))
    sets = [set(pairwise(t.split())) for t in texts]
    label = list(range(60))
    for _ in range(10):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(df, 2).collect()}
    assert got == dict(enumerate(label))


def test_pairs_exactly_at_a_lower_threshold_are_linked(spark):
    assert near_duplicates.banding(80) == (240, 6)
    for percent in range(1, 101):
        bins, rows = near_duplicates.banding(percent)
        assert (1 - (percent / 100) ** rows) ** (bins // rows) <= near_duplicates.MISS_CHANCE
    # Texts 2k and 2k + 1 share 100 of 200 words.
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(50 * (i % 2), 150 + 50 * (i % 2)))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs, 1, 50).collect()}
    assert got == {i: i - i % 2 for i in range(80)}


def test_one_row_of_each_near_duplicate_class_is_kept(spark):
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(100)) for name in "abcde")
    rows = [(2, a), (2, a), (1, a + " end"), (None, a), (3, b), (3, b), (None, c), (None, c), (4, d), (4, e), (None, b + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, c), (1, a + " end"), (3, b), (4, d), (4, e)]


def test_byte_bpe_round_trip(docs, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert r.token_ids == library.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "")
    digests = byte_bpe.with_digests(byte_bpe.decode(byte_bpe.encode(docs.where("doc_id = 1"), path), path)).first()
    assert (digests.n_tokens, digests.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert byte_bpe.encode(empty, path).count() == 0


def test_token_counts(docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_files(spark, docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    index = token_files.write_token_files(docs, path, new_run_folder(spark, "token-files-test"), end_id=2)
    rows = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.write_token_files(empty, path, new_run_folder(spark, "token-files-test"), 2).count() == 0


def test_damaged_token_file_is_noticed(tmp_path):
    import pyarrow as pa

    path = tmp_path / "ids"
    with open(path, "wb") as stream:
        writer = token_files.TokenFileWriter(stream)
        writer.append(np.arange(200_000, dtype="<u4").tobytes())
        writer.close()
    with pa.OSFile(str(path)) as file:
        reader = token_files.TokenFileReader(file)
        assert np.frombuffer(reader.read(65_530, 10), "<u4").tolist() == list(range(65_530, 65_540))
        reader._checksums = reader._checksums + 1
        with pytest.raises(ValueError, match="damaged"):
            reader.read(0, 1)


def test_benchmark_passages(spark, docs, empty, monkeypatch):
    items = [("b", PASSAGE), ("a", PASSAGE), ("c", None), ("d", "tag tag"), (None, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14"), ("e", "")]
    items = spark.createDataFrame(items, "item_id string, text string")
    results = []
    for block in (1_000_000, 60):  # all items at once, and a few in each of several passes
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_passages(docs, items)
        text = decontamination.without_spans(F.col("text"), F.col("hit_spans"))
        results.append({r.doc_id: r for r in found.withColumn("rest", text).collect()})
    for rows in results:
        assert (rows[10].n_hit, rows[10].found_items) == (13, ["a", "b"])
        assert rows[10].rest == "before \n, after it"
        assert (rows[13].n_hit, rows[13].found_items) == (10, [])
        assert rows[11].found_items == ["d"]
        assert {i for i, r in rows.items() if r.n_hit} == {10, 11, 13, 14, 15}
        assert rows[0].rest is None
        assert rows[6].rest == TEXTS[6]
    assert decontamination.find_passages(docs, items.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.find_passages(empty, items).count() == 0


def test_benchmark_phrases_match_a_plain_search(spark):
    # Made-up texts of few distinct words, so that phrases repeat within and between items and documents.
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(["red", "Blue", "é", "42"], n)) for n in rng.integers(0, 60, 120)]
    names = [None if k % 9 == 4 else f"i{k % 30}" for k in range(40)]
    items = [(name, " - ".join(rng.choice(["red", "blue", "é", "42"], n)))
             for name, n in zip(names, rng.integers(0, 14, 40), strict=True)]

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(SMALL))

    phrases = [(name, tuple(own[k: k + 6])) for name, text in items if (own := cut(text))
               for k in range(max(1, len(own) - 5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), 6)
    for r in found.collect():
        own, hit, names = cut(texts[r.doc_id]), set(), set()
        for name, phrase in phrases:
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k: k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    names |= {name} - {None}
        assert (r.n_words, r.n_hit, r.found_items) == (len(own), len(hit), sorted(names))


def test_katz_probabilities_sum_to_one_and_beat_unigrams(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    scored = katz_model.score_texts(docs, held_out).checkpoint()
    assert scored.count() == docs.count()
    sums = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
    # With a two-word vocabulary: all one-word texts and their continuation by the end, known or unknown words alike.
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, ""), (10, "a"), (11, "b"), (12, None), (13, "zzz")]
    tiny = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in katz_model.score_texts(tiny, F.col("doc_id") >= 10).collect()}
    assert got[12].n_tokens == 1
    assert got[13].n_known == 1
    assert all(r.score <= 0 for r in got.values())
    assert katz_model.score_texts(tiny.where("false"), F.lit(False)).count() == 0


def test_katz_scores_match_a_plain_computation(docs):
    # 0 and 1 stand for a text's beginning and end.
    trained = [[0, *words((t or "").translate(SMALL)), 1] for i, t in enumerate(TEXTS) if i % 4]
    single = Counter(w for tokens in trained for w in tokens[1:])
    pairs = Counter(pair for tokens in trained for pair in pairwise(tokens))
    n = sum(single.values())

    def kept(counts):
        factors = katz_model.good_turing(Counter(counts.values()))
        return {key: c * (factors[c - 1] if c <= len(factors) else 1) for key, c in counts.items()}

    single_kept, pairs_kept = kept(single), kept(pairs)
    unknown = 1 - sum(single_kept.values()) / n

    def probability(before, word):
        after = [w for b, w in pairs if b == before]
        total = sum(pairs[before, w] for w in after)
        held = sum(pairs_kept[before, w] for w in after)
        total += total - held < 1e-9
        if (before, word) in pairs:
            return pairs_kept[before, word] / total
        rest = 1 - sum(single_kept[w] for w in after) / n
        backoff = (1 - held / total) / max(rest, unknown) if after else 1
        return backoff * (single_kept[word] / n if word in single else unknown)

    # Repeated rows and rows without an id are scored like all others.
    rows = docs.union(docs.where("doc_id = 5")).withColumn("doc_id", F.expr("nullif(doc_id, 4)"))
    scored = katz_model.score_texts(rows, F.coalesce(F.col("doc_id"), F.lit(4)) % 4 == 0)
    got = scored.where("doc_id IS NULL OR doc_id <> 5").collect()
    assert len(got) == len(TEXTS) - 1 and scored.where("doc_id = 5").count() == 2
    results = katz_model.score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    assert {r.train_tokens for r in results} == {n}
    for r in results:
        tokens = [0, *words((TEXTS[r.doc_id] or "").translate(SMALL)), 1]
        expected = sum(math.log10(probability(*pair)) for pair in pairwise(tokens))
        assert r.score == pytest.approx(expected, abs=1e-6)
        assert r.n_known == sum(w in single for w in tokens[1:])


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, 1 + i % 7, 3 if i % 3 else i % 11) for i in range(4000)]
    meta = spark.createDataFrame(rows, "doc_id long, size long, source long").checkpoint()
    shards = kd_shards.number_slots(kd_shards.kd_tree_leaves(meta, ["source", "size"], "size", 4), "leaf")
    out = shards.collect()
    sizes, slots = Counter(), {}
    for r in out:
        sizes[r.leaf] += r.size
        slots.setdefault(r.leaf, []).append(r.slot)
    assert len(out) == 4000 and len(sizes) == 4
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    one = meta.where("doc_id = 5")
    assert [0 <= r.leaf < 8 for r in kd_shards.kd_tree_leaves(one, ["source"], "size", 8).collect()] == [True]
    assert kd_shards.kd_tree_leaves(meta.where("false"), ["source"], "size", 8).count() == 0


@pytest.mark.parametrize("share", [0.05, 0.3, 0.8])
def test_one_large_document_leaves_eight_shards(spark, share):
    size = round(3000 * 10 * share / (1 - share))
    rows = [(i, 10, i % 5) for i in range(3000)] + [(3000, size, 2)]
    meta = spark.createDataFrame(rows, "doc_id long, size long, source long").checkpoint()
    sizes = Counter()
    for r in kd_shards.kd_tree_leaves(meta, ["source", "size"], "size", 8).collect():
        sizes[r.leaf] += r.size
    assert set(sizes) == set(range(8))
    others = sorted(sizes.values())[: 7 if share > 1 / 8 else 8]
    assert max(others) <= 1.35 * sum(others) / len(others)
    few = kd_shards.kd_tree_leaves(meta.where("doc_id < 5"), ["source"], "size", 8).collect()
    assert len({r.leaf for r in few}) == 5 and all(0 <= r.leaf < 8 for r in few)
