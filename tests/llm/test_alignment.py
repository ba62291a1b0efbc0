"""Token alignment against a plain version that encodes whole texts and compares all pairs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sealroll.llm import alignment
from sealroll.llm.alignment import token_alignments, with_link_counts
from sealroll.llm.tokens import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def byte_characters():
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@pytest.fixture(scope="module")
def plain_tokens():
    """Tokens of a whole text by both tokenizers as (id, bytes)."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, FILES[0]))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    octets = byte_characters()

    def encode(text):
        first = [(i, bytes(octets[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            second.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        same = text and all(b"".join(t for _, t in side) == whole for side in (first, second))
        return (first, second) if same else ([], [])

    return encode


def spans(side):
    at = 0
    for i, octets in side:
        yield i, at, at + len(octets)
        at += len(octets)


def plain_alignment(text, encode):
    a, b = (list(spans(s)) for s in encode(text or ""))
    links = Counter((i, j) for i, s, e in a for j, u, v in b if max(s, u) < min(e, v))
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups, start = [], 0
    for end in cuts:
        groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
        start = end
    return len(a), len(b), len(groups), ";".join(groups), links


@pytest.fixture
def mixed_texts(odd_texts):
    texts = ["a  b   c \n  d\n\n x\t y ", " ", "  ", "x ", " x", "漢字 かな 🎉🎉 é́", "a▁b c", "<s> <|endoftext|> <0x41>", "it's 'S   b　 c\x1f d", "\x00 \x01"]
    rows = [(k, t) for k, t in odd_texts if len(t or "") < 3000]
    return rows + list(enumerate(texts, 100))


@pytest.mark.parametrize("frequent", [1 << 20, 150, 0])
def test_alignments_match_all_pairs(make_documents, mixed_texts, plain_tokens, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    found = [(key, *plain_alignment(text, plain_tokens)) for key, text in mixed_texts]
    count = sum((f[-1] for f in found), Counter())
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = []
    for *shown, links in found:
        best = sum(n for p, n in links.items() if count[p] == highest[p[1]])
        want.append((*shown, links.total(), best, sum(n * count[p] for p, n in links.items())))
    aligned = token_alignments(make_documents(mixed_texts), *map(tokenizer_file, FILES))
    got = with_link_counts(aligned)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_table_null_keys_and_long_text(make_documents, plain_tokens):
    files = list(map(tokenizer_file, FILES))
    assert with_link_counts(token_alignments(make_documents([]), *files)).collect() == []
    long = " ".join(f"word{i % 4999}," for i in range(60_000))
    rows = {r.doc_id: r for r in token_alignments(make_documents([(None, "a b"), (1, long)]), *files).collect()}
    assert rows[None].n_groups == 2
    a, b = plain_tokens(long)
    assert (rows[1].n_a, rows[1].n_b) == (len(a), len(b))
