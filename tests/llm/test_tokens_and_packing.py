from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from listingkit.llm import packing, tokens

ODD = [
    None, "", "   ", "Hello, World! don't", "a\x00b \x1cx \x85z", "İstanbul J̌ ǅ x́ é café CAFÉ", "12 ½٣ x_y 'S", "日本語 text 🙂🙂",
    "up to <|endoftext|> here <|startoftext|>", "word " * 5000, "longword" * 4000, "same text", "same text",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer())


def test_counts_match_the_library(documents, corpus, library):
    for docs in (documents(ODD), corpus("documents")):
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        got = tokens.count_tokens(docs, tokens.default_tokenizer()).collect()
        assert len(got) == len(texts)
        for r in got:
            n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
            assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 2048)


def test_forgetting_words_changes_no_ids(library, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    definition = tokens.read_definition(tokens.default_tokenizer())
    encoder = tokens.TextEncoder(definition, tokens.whole_tokens(definition))
    for text in ODD[3:8]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packed_sequences_hold_every_document_once(documents, library, capacity):
    docs = documents(ODD + [f"text number {i} " * (i % 40) for i in range(200)] + [(None, "no id"), (3, "id again")])
    rows = packing.pack(docs, tokens.default_tokenizer(), capacity).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    wanted = defaultdict(list)
    for d in docs.collect():
        ids = library.encode(d["text"] or "", add_special_tokens=False).ids + [1]
        for i in range(0, len(ids), capacity):
            part = ids[i : i + capacity]
            wanted[d["doc_id"]].append((i // capacity, i, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    got = {k: sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in v) for k, v in pieces.items()}
    assert got == {k: sorted(v) for k, v in wanted.items()}
    total = sum(r["length"] for r in rows)
    assert len(places) <= 1.1 * total / capacity + 1


def test_best_fit_prefers_the_smallest_gap():
    runs = packing.best_fit({60: 1, 50: 1, 40: 1, 30: 1}, 100)
    # 40 fills the gap of 40 beside 60 and not that of 50, where 30 goes
    assert runs == [(60, 0, 1, 0, 0), (50, 0, 1, 1, 0), (40, 0, 1, 0, 60), (30, 0, 1, 1, 50)]


def test_empty_table(documents):
    none = documents(["x"]).limit(0)
    assert packing.pack(none, tokens.default_tokenizer()).count() == 0
    assert tokens.count_tokens(none, tokens.default_tokenizer()).count() == 0
