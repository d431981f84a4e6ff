import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from docketflow.llm.packing import pack, piece_lengths, token_ids

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: White space that the cutting pattern cannot cross in one go.
LONG_SPACES = [" " * 2_000_000, "a" + "\n" * 1_200_000 + "b", "a" + " \t\r\n" * 300_000 + "b c", "\n" * 150_000 + " d"]
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer folder")


def rows():
    rng = random.Random(5)
    # Texts made up for the test, with odd characters and the tokeniser's own end marker.
    words = ["word", " the", "\n\n", "  ", "ß", "漢字", "🙂", "it's", "1234", "<|endoftext|>", " ", "\t", "\x00", "é", "́", "!?"]
    made = [(i, "".join(rng.choices(words, k=rng.choice([1, 5, 50, 700, 4000])))) for i in range(120)]
    return made + [(900, None), (901, ""), (902, "a" * 20_000), (903, " " * 5000), (904, "x y " * 512), *[(905 + i, t) for i, t in enumerate(LONG_SPACES)]]


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(TOKENIZER)
    definition = open(TOKENIZER, encoding="utf-8").read()
    for _, text in rows():
        assert token_ids(definition, text or "").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_round_trip_and_little_padding(make_docs):
    texts = dict(rows())
    pieces = pack(make_docs(rows()), TOKENIZER).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist()
        assert ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 1024
    used = sum(p.length for p in pieces)
    assert used > 0.97 * 1024 * len(by_sequence)


def test_pieces_add_up():
    for tokens in (1, 15, 16, 17, 1023, 1024, 1025, 5000):
        lengths = piece_lengths(tokens, 1024, 16)
        assert sum(lengths) == tokens and all(n & (n - 1) == 0 or n < 16 for n in lengths)


def test_repeated_rows_and_empty_table(make_docs):
    assert pack(make_docs([]), TOKENIZER).count() == 0
    assert pack(make_docs([(1, "a"), (1, "a"), (None, "a")]), TOKENIZER).count() == 3
    with pytest.raises(ValueError):
        pack(make_docs([]), TOKENIZER, capacity=1000)
