"""Packing against trying every way to cut, and as an exact round trip."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest

from gradebook.llm import packing
from gradebook.llm.packing import best_windows, pack_documents, possible_cuts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def padding(size: int, length: int) -> int:
    return 0 if size & (size - 1) == 0 else length - size


def test_windows_cost_least():
    rng = random.Random(2)
    for _ in range(60):
        cuts = np.cumsum([0] + [rng.randrange(1, 9) for _ in range(rng.randrange(1, 40))])
        price = np.array([rng.choice([0, 1, 5]) for _ in cuts])

        @lru_cache(None)
        def least(j: int) -> int:
            return 0 if j == 0 else int(price[j]) + min(
                least(i) + padding(int(cuts[j] - cuts[i]), 16) for i in range(j) if cuts[j] - cuts[i] <= 16)
        edges = best_windows(cuts, price, 16)
        assert edges[0] == 0 and edges[-1] == cuts[-1]
        paid = sum(padding(b - a, 16) + price[np.searchsorted(cuts, b)] for a, b in zip(edges[:-1], edges[1:], strict=True))
        assert paid == least(len(cuts) - 1)


def test_long_sentences_can_be_cut():
    ends_sentence = np.array([False, True])
    tokens = np.zeros(5000, dtype=int)
    tokens[99] = 1
    cuts, price = possible_cuts(tokens, np.array([5000]), ends_sentence)
    assert np.diff(cuts).max() <= packing.LONG_SENTENCE and price[0] == price[-1] == 0
    assert price[cuts == 100] == packing.SENTENCE_CUT


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_pieces_make_up_the_documents_again(spark):
    from tokenizers import Tokenizer
    rng = random.Random(6)
    # Invented sentences, odd white space and unusual characters, made up for this test.
    words = ["One", "two.", "thrée", "ΟΔΟΣ", "don't", "x\ty", "4,5!", "", "\n", "日本。語", "<|endoftext|>", "\x1c;", " ́e"]
    texts = [None, "", "  ", "tail"] + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 900))) for _ in range(80)]
    texts.append("word " * 300_000)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = pack_documents(docs, TOKENIZER).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist() == want
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(want)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    wasted = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        size = sum(n for _, n in parts)
        assert size <= 2048
        wasted += padding(size, 2048)
    assert wasted < 0.02 * sum(p.length for p in pieces)


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string").coalesce(1)
    found = pack_documents(docs, TOKENIZER).collect()
    assert sum(p.length for p in found) == 9 and sorted(str(p.doc_id) for p in found if p.start == 0) == ["7", "7", "None"]
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_new_words_are_encoded_many_at_once():
    from tokenizers import Tokenizer

    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)
    tokenizer, words = Tokenizer.from_file(TOKENIZER), packing.WordTokens(TOKENIZER)
    words.tokenizer = Counting()
    rng = random.Random(4)
    # Words made up for this test; the last text has a letter that the tokenizer takes apart into a letter and a mark.
    texts = [" ".join("".join(rng.choice("aeioußéжλ日") for _ in range(9)) for _ in range(5000)), "क़ab xyzzy क़"]
    for text, many in zip(texts, (10, 20), strict=True):
        assert np.frombuffer(words.encode([text])[0], dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert words.tokenizer.texts <= many
