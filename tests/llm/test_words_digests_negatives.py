"""Spelling variants, text digests and hard negatives against brute force, on small made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import hard_negatives, spelling, text_digest

CLASHING = "word string, at long, prefix string, text string, n long, doc_id long"


def _spelling_by_hand(counts, ratio):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    forms, found = {}, {}
    for word, n in counts.items():
        close = [(-m, other) for other, m in counts.items() if near(word, other)]
        best = min(close, default=None)
        forms[word] = best[1] if best and -best[0] >= ratio * n else None
        found[word] = n, len(close)
    for word, (n, n_near) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, n_near, counts.get(forms[word])


def test_spellings_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 5))): 5 ** rng.randint(0, 4) for _ in range(70)}
    words |= {"aaaa": 9, "aaaaa": 60, "aaaaaa": 400, "b" * 300: 3, "b" * 299: 20}
    texts = [" ".join([w.upper().replace("É", "é") if i % 2 else w] * n) for i, (w, n) in enumerate(words.items())]
    rows = [("x", i, None, t, None, i) for i, t in enumerate([*texts, None, "", "ÀÀ 1 _"])]
    docs = spark.createDataFrame(rows, CLASHING)
    counts = {w: n for w, n in (words | {"ÀÀ": 1}).items() if n >= 3}
    found = spelling.group_spellings(docs, least_length=2, least_count=3, ratio=5)
    assert sorted(map(tuple, found.collect())) == sorted(_spelling_by_hand(counts, 5))
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_digests_tell_edited_texts_from_others(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(n))

    texts = [prose(rng.randint(40, 900)) for _ in range(40)]
    edited = [t[:len(t) * 2 // 3] + prose(400)[:len(t) - len(t) * 2 // 3] for t in texts]
    rows = list(zip(texts, edited, texts[1:] + texts[:1], strict=True))
    rows += [(texts[0], texts[0], None), (None, "", "é" * 3_000_000), ("a", "b", "a")]
    docs = spark.createDataFrame(rows, "text string, edited string, `next text` string")
    digested = text_digest.fingerprint(docs, {"text": "a", "edited": "b", "next text": "c"})
    found = digested.withColumns({"near": text_digest.likeness("a", "b"), "far": text_digest.likeness("a", "c"),
                                  "none": text_digest.likeness("a", F.lit(None).cast("string"))}).collect()
    assert all(r.near > r.far + 0.1 for r in found[:40])
    assert min(r.near for r in found[:40]) > max(r.far for r in found[:40])
    assert found[40].near == found[41].near == found[42].far == 1 and found[42].near < 1
    assert all(0 <= r.far <= 1 for r in found) and found[0].none is None
    assert found[40].a == found[0].a
    assert text_digest.fingerprint(docs.limit(0), {"text": "a"}).count() == 0


def test_a_digest_does_not_depend_on_how_the_text_is_cut(monkeypatch):
    text = np.random.default_rng(0).integers(97, 110, 5000).astype(np.uint8).tobytes()
    whole = text_digest.digest_bytes(text)
    monkeypatch.setattr(text_digest, "SLICE", 7)
    assert text_digest.digest_bytes(text) == whole


@pytest.mark.parametrize("blocks,chunks", [(8192, 2048), (40, 3)])
def test_hard_negatives_equal_a_full_comparison(spark, blocks, chunks):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.choice([0.0, 0.25, 0.5, 1.0, -0.3], 12).tolist(), int(rng.integers(3)), None) for i in range(160)]
    vectors += [(200, vectors[10][1], 1, "x"), (201, [], 1, None), (202, [0.5] * 4, 2, None)]
    usable = list(vectors)
    vectors += [(300, None, 1, None), (301, [0.1, None], 1, None), (302, [math.nan], 0, None), (303, [math.inf], 0, None),
                (304, [1.0], None, None), vectors[20]]  # no vector, odd components, no label, a repeated row
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int, score string")
    whole = {i: (np.floor(256 * np.float32(v + [0.0] * (12 - len(v))).astype(float)).astype(int), label) for i, v, label, _ in usable}
    want = []
    for anchor in range(0, 201, 20):
        if anchor not in whole:
            continue
        vector, label = whole[anchor]
        scores = sorted((-int(v @ vector), i, other) for i, (v, other) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scores if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            want += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fits[:5])]
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0, block_rows=blocks, chunk_anchors=chunks)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
