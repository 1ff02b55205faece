"""Token alignment and word-wise encoding against the tokenizer libraries, over invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import word_ids
from shoplens.llm.token_alignment import align_tokens

PARTS = ["a", "the", " ", "  ", "\n", "\t", " \n", "é", "日本", "　", "\xa0", " ", "'s", "12", "...", "<|endoftext|>",
         "Word", " and", " ", "🙂", "<s>", "\r\n", "\x00", "x" * 40]


def random_texts(n: int) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_words_encode_like_whole_texts(files):
    texts = random_texts(4000)
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        encoders = [word_ids.WordIds(word_ids.byte_level_words(a.read()), 3000), word_ids.WordIds(word_ids.piece_words(b.read()))]
    cut = [next(word_ids.cut_texts(pa.array(column))) for column in (texts, [f" {text}" for text in texts])]
    for encoder, parts, expected in zip(encoders, cut, (
            [library.encode(text, add_special_tokens=False).ids for text in texts], pieces.encode(texts)), strict=True):
        ids, begins = encoder.ids(parts.words)
        found = np.split(ids, begins[parts.offsets][1:-1])
        wrong = [text for text, got, right in zip(texts, found, expected, strict=True) if got.tolist() != right and text]
        assert not wrong

    default = Tokenizer.from_file(files[0])
    with open(files[0], encoding="utf-8") as a:
        found = list(word_ids.ByteLevelTexts(a.read()).encode(pa.array([None, *texts])))
    assert found.pop(0) == b""
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == [
        default.encode(text, add_special_tokens=False).ids for text in texts]


def test_alignment(spark, files):
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    with open(files[0], encoding="utf-8") as file:
        sizes = {i: len(token) for token, i in word_ids.byte_level_tokens(file.read()).items()}
    content = word_ids.piece_bytes(pieces)
    texts = [None, "", "a▁b", *random_texts(200), "the same words again " * 500, "the same words again " * 500]
    plain, counts = [], Counter()
    for text in texts:
        a = library.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        if not text or b"".join(content[i] for i in b) != f" {text}".encode():
            plain.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([sizes[i] for i in a]).tolist(), np.cumsum([len(content[i]) for i in b]).tolist()
        links = [(i, j) for i, e, s in zip(a, a_ends, [0, *a_ends], strict=False) for j, f, t in zip(b, b_ends, [0, *b_ends], strict=False)
                 if s < f and t < e] if len(a) < 500 else None
        if links is None:  # the long text, by its ends
            ends = sorted({*a_ends, *b_ends})
            links = [(a[np.searchsorted(a_ends, e)], b[np.searchsorted(b_ends, e)]) for e in ends]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end)
                     for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(sides))
            start = end
        plain.append((a, b, groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in align_tokens(docs, *files).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(rows[i]) == (i, len(a), len(b), len(groups), len(links), digest,
                                  sum(counts[pair] == most[pair[1]] for pair in links), sum(counts[pair] for pair in links))
    assert align_tokens(docs.where("false"), *files).count() == 0
