"""Packing of tokenized documents: round trip, gapless sequences and few of them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sealroll.llm import packing, tokens
from sealroll.llm.packing import OpenSequences, pack, token_pieces, training_sequences
from sealroll.llm.tokens import tokenizer_file

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


def plain_pieces(rows, encoder, size):
    """Pieces of every row, encoded whole."""
    found = []
    for key, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        found += [(key, i // size, i, len(ids[i : i + size]), np.array(ids[i : i + size], "<u4").tobytes()) for i in range(0, len(ids), size)]
    return found


@pytest.mark.parametrize("size", [4096, 50])
def test_sequences_hold_every_piece_once_without_gaps(make_documents, odd_texts, encoder, size):
    pieces = token_pieces(make_documents(odd_texts), tokenizer_file(NAME), max_tokens=size)
    packed = pack(pieces, max_tokens=size)
    rows = [tuple(r) for r in packed.collect()]
    assert sorted(r[:5] for r in rows) == sorted(plain_pieces(odd_texts, encoder, size))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r[5]].append((r[6], r[3], bytes(r[4])))
    for placed in sequences.values():
        ends = np.cumsum([0] + [length for _, length, _ in sorted(placed)])
        assert [offset for offset, _, _ in sorted(placed)] == ends[:-1].tolist()
        assert ends[-1] <= size
    joined = {r.sequence_id: (bytes(r.tokens), r.lengths) for r in training_sequences(packed).collect()}
    assert joined == {s: (b"".join(t for _, _, t in sorted(p)), [n for _, n, _ in sorted(p)]) for s, p in sequences.items()}


def test_words_give_the_tokens_of_the_whole_text(make_documents, odd_texts, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 60)
    texts = ["ΟΔΟΣ ΟΔΟΣ é ́a <|endoftext|> it's 1 000 x  y   z\n a_b", "漢字" * 40, "  ", "A\u00a0 b\x1f c", " 'S x ' s", "a. b... c., d ., é,\nf.\n"]
    rows = odd_texts + list(enumerate(texts, 100))
    got = [tuple(r) for r in token_pieces(make_documents(rows), tokenizer_file(NAME)).collect()]
    assert sorted(got) == sorted(plain_pieces(rows, encoder, 4096))


def test_tokenizers_that_keep_spaces_are_refused(make_documents):
    with pytest.raises(ValueError, match="white space"):
        token_pieces(make_documents([]), tokenizer_file("byte_bpe_50k.json"))


def plain_best_fit(lengths, size, places):
    """Search all open sequences for the one with least room that fits; close the fullest."""
    room, is_open, found = [], [], []
    for n in lengths:
        fit = [(room[i], i) for i in is_open if room[i] >= n]
        if fit:
            least = min(fit)[0]
        else:
            if len(is_open) == places:
                is_open.remove(min(is_open, key=lambda i: room[i]))
            room.append(size)
            is_open.append(len(room) - 1)
            least = size
        i = next(i for i in is_open if room[i] == least)
        found.append(size - least)
        room[i] -= n
        if not room[i]:
            is_open.remove(i)
    return found, len(room)


@pytest.mark.parametrize("places", [1, 3, 50])
def test_best_fit_matches_a_search_of_all_open_sequences(places):
    rng = random.Random(places)
    lengths = [min(64, int(rng.expovariate(0.06)) + 1) for _ in range(2000)]
    sequences = OpenSequences(64, places)
    offsets = [sequences.place(n)[1] for n in lengths]
    assert (offsets, sequences.started) == plain_best_fit(lengths, 64, places)


def test_few_sequences_are_needed():
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(50_000)]
    for order, surplus in ((lengths, 1.005), (sorted(lengths, reverse=True), 1.0)):
        sequences = OpenSequences(4096, 1 << 16)
        for n in order:
            sequences.place(n)
        assert sequences.started <= surplus * sum(lengths) / 4096 + 2


def test_tasks_number_their_sequences_apart(make_documents, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 10)
    pieces = make_documents([(i, "x") for i in range(95)]).selectExpr("doc_id", "0 piece", "3L length", "9 offset", "`a.b`")
    rows = pack(pieces, max_tokens=6).collect()
    assert len(rows) == len({(r.sequence_id, r.offset) for r in rows}) == 95
    assert pack(pieces.limit(0)).collect() == []
    assert token_pieces(make_documents([]), tokenizer_file(NAME)).collect() == []
