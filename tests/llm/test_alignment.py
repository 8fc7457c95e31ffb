"""Token alignment against walking through whole texts byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from gradebook.llm.alignment import alignment_report, byte_level, sentence_pieces, words_of

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not (os.path.isfile(FIRST) and os.path.isfile(SECOND)), reason="needs TOKENIZER_DIR")


def made_up_texts() -> list[str | None]:
    """Words of several scripts between odd white space, special tokens and byte values; made up for this test."""
    rng = random.Random(11)
    parts = ["the", "Straße", "don't", "日本語", "x" * 40, "12,345.6", "<s>", "<|endoftext|>", "\x00", "\x1c!", "🙂", "́a", "of", "it"]
    gaps = [" ", " ", " ", " ", "  ", "\n", " \n", "\n ", "\t  ", "  ", "　", "     "]
    texts = [None, "", " ", "  ", "\n", " a", "a ", "a  ", "a \n", "has ▁ in it", "▁"]
    return texts + ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(1, 60))) for _ in range(300)]


def overlaps(text: str | None) -> tuple[list[tuple[int, int]], list[int], list[int], list[str]]:
    """Linked pairs, both lists of ids, and the groups of one text, encoded whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = byte_level(FIRST), sentence_pieces(SECOND)
    whole = Tokenizer.from_file(FIRST) if not hasattr(overlaps, "a") else overlaps.a
    whole.encode_special_tokens = True
    overlaps.a, overlaps.b = whole, getattr(overlaps, "b", None) or SentencePieceProcessor(model_file=SECOND)
    data = (" " + (text or "")).encode()
    ids = [whole.encode(" " + text, add_special_tokens=False).ids, overlaps.b.encode(text)] if text else [[], []]
    if not text or any(b"".join(side.spelled[i] for i in own) != data for side, own in zip((a, b), ids, strict=True)):
        return [], [], [], []
    owner = [[(n, i) for n, i in enumerate(own) for _ in side.spelled[i]] for side, own in zip((a, b), ids, strict=True)]
    pairs = list(dict.fromkeys(zip(*owner, strict=True)))
    groups, begin = [], 0
    for at in range(1, len(data) + 1):
        if at == len(data) or all(o[at] != o[at - 1] for o in owner):
            groups.append("|".join(",".join(str(i) for _, i in dict.fromkeys(o[begin:at])) for o in owner))
            begin = at
    return [(x[1], y[1]) for x, y in pairs], *ids, groups


@needs_tokenizers
def test_equals_walking_through_whole_texts(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (3, "of it"), (3, "of it"), (None, "the end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = [(t, *overlaps(t)) for _, t in rows]
    counts = Counter(pair for _, links, *_ in found for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(i, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for (i, _), (_, links, a, b, groups) in zip(rows, found, strict=True)]
    got = [tuple(r) for r in alignment_report(docs, FIRST, SECOND).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@needs_tokenizers
def test_an_empty_table(spark):
    assert alignment_report(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).count() == 0


def test_words_make_up_the_text():
    for text in filter(None, made_up_texts()):
        assert "".join(" " + w for w in words_of(text)) == " " + text
    assert words_of("a b\n c  d ") == ["a", "b\n c", " d "]
