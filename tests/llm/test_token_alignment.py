import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from docketflow.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="needs a tokenizer folder")


def by_hand(rows):
    """The same columns from the tokenisers' own libraries, token by token."""
    level, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    level.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    made = []
    for doc_id, text in rows:
        a = [(i, bytes(to_byte[c] for c in level.id_to_token(i))) for i in level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in model.encode(text or ""):
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at := at + len(token)))
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in own if start < e <= end) for own in spans) for start, end in zip([0, *cuts], cuts)]
        made.append((doc_id, len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    held = Counter(pair for row in made for pair in set(row[4]))
    best = {a: max(n for (i, _), n in held.items() if i == a) for a, _ in held}
    return Counter((d, a, b, g, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), digest) for d, a, b, g, links, digest in made)


def rows():
    rng = random.Random(3)
    # Texts made up for the test, with odd characters and the names of special tokens.
    words = ["word", " the", "\n\n", "  ", "ß", "漢字", "🙂", "it's", "1234", "<|endoftext|>", "<s>", "<0x41>", " ", "\t", "\x00", "é", "́", "!?", "internationally"]
    made = [(i, "".join(rng.choices(words, k=rng.choice([1, 5, 30, 120])))) for i in range(80)]
    return made + [(900, None), (901, ""), (902, "a ▁ b"), (903, "x" * 300), (904, "the the"), (904, "the the"), (None, "the word")]


@pytest.mark.parametrize("frequent", [1 << 18, 20, 0])
def test_equals_tokens_compared_by_hand(make_docs, monkeypatch, frequent):
    monkeypatch.setattr(ta, "CHUNK_BYTES", 300)
    found = ta.align_tokenizers(make_docs(rows()), *FILES, frequent_pairs=frequent)
    assert Counter(tuple(r) for r in found.collect()) == by_hand(rows())


def test_empty_table_and_very_long_texts(make_docs):
    assert ta.align_tokenizers(make_docs([]), *FILES).count() == 0
    long = ta.align_tokenizers(make_docs([(1, "word " * 300_000), (2, " " * 1_500_000), (3, None)]), *FILES).collect()
    assert {r.doc_id: r.n_a > 0 for r in long} == {1: True, 2: True, 3: False}
