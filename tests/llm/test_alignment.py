"""Token alignment on texts made up here, against the tokenizer libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from sandlake.llm import alignment

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(BYTE_FILE)
    own.encode_special_tokens = True
    return own, sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)


def plain_tokens(libraries, text):
    """``(id, start, end)`` of both lists, or nothing if either does not spell the text."""
    own, pieces = libraries
    if not text:
        return [], []
    characters = {chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b else None: b for b in range(256)}
    characters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))}
    a = [(i, bytes(characters[c] for c in own.id_to_token(i))) for i in own.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
        return [], []
    lists = []
    for tokens in (a, b):
        at = 0
        lists.append([(i, at, at := at + len(t)) for i, t in tokens])
    return lists


def plain_alignment(libraries, texts):
    docs, held = [], collections.Counter()
    for text in texts:
        a, b = plain_tokens(libraries, text)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        held.update(set(links))
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[i for i, _, e in x if low < e <= high] for x in (a, b)] for low, high in zip([0, *cuts], cuts)]
        docs.append((a, b, links, groups))
    most = collections.defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    for a, b, links, groups in docs:
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
               sum(held[link] == most[link[0]] for link in links), sum(held[link] for link in links),
               hashlib.sha256(listed.encode()).hexdigest() if listed else "")


def test_alignment_equals_a_plain_comparison(spark, libraries):
    # Odd texts made up for the test: special tokens, byte names, private characters, lone marks and long runs.
    rng = random.Random(4)
    odd = [None, "", " ", "\n\n", "<|endoftext|> <s>a</s> <0x41>", "▁a", "é́ \U0001F600\U0001F9D1‍\U0001F680", "\x00\x1f\x85﻿",
           "ab" * 900, " " * 300, "12345678 $%&", "don't  stop\r\n\tnow", "日本語のテキスト", "same words", "same words",
           "a  ", "b  ", "c \n ", "d\t", "  e", "f ▁", "g  "]
    alphabet = "abcdeé ßñ\n .,'▁日\U0001F600"
    texts = odd + ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_a int, _row string")
    found = alignment.align_tokens(docs.coalesce(2), BYTE_FILE, PIECE_FILE, keep=["doc_id", "N_a"])
    got = {r["doc_id"]: tuple(r[n] for n in NAMES) for r in found.select("doc_id", *NAMES).collect()}
    for i, want in enumerate(plain_alignment(libraries, texts)):
        assert got[i] == want, texts[i]
    assert alignment.align_tokens(docs.where("false"), BYTE_FILE, PIECE_FILE).count() == 0


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        left, right = (rng.random((5, 7)) < 0.4).astype(int), (rng.random((7, 4)) < 0.4).astype(int)
        rows = [alignment.Rows.incidence(np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1]) for m in (left, right)]
        product, dense = rows[0].times(rows[1], 4), np.zeros((5, 4), dtype=int)
        dense[product.row_numbers(), product.columns] = product.values
        assert (dense == left @ right).all()


def test_long_text(libraries):
    own = alignment.Aligner(BYTE_FILE, PIECE_FILE)
    text = "ka lo-mi 7 " * 30_000
    assert next(own.align([text]))[0] == len(libraries[0].encode(" " + text, add_special_tokens=False).ids)
