"""Collocations against a direct count; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from clicklens.llm import phrases
from clicklens.llm.phrases import collocations

SCHEMA = "text string, lang string, salt string, shard int, rank string, f string"


def _direct(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                seen.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in often.items():
            cuts = [(2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["a", "B", "b", "c", "New", "york", "é", "\U0001f600", "x y", "d", "e"]
    joins = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "-"]
    texts = [None, "", " .\n", "one", "new york city hall", "a " * 3000, "..." * 50]
    texts += ["".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    texts += ["the same text of new york"] * 40
    return [(t, [None, "en", "fr", "en"][i % 4]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_match_a_direct_count(spark, rows, top, monkeypatch):
    # short slices and ranges, so that several of each are merged
    monkeypatch.setattr(phrases, "RANGE_BYTES", 2000)
    docs = spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA).repartition(5)
    found = collocations(docs, min_count=7, top=top)
    assert found.dtypes[1:] == [("rank", "bigint"), ("phrase", "string")] + [(c, "bigint") for c in ("a", "l", "r", "n", "score")]
    assert {tuple(r) for r in found.collect()} == _direct(rows, 7, top)
    assert collocations(docs.limit(0)).count() == 0


def test_phrase_spread_evenly_over_shards_is_found(spark):
    # just frequent enough in total, with a different text each time
    docs = spark.createDataFrame([(f"left right {i}", "en") for i in range(30)], "text string, lang string")
    assert [(r.phrase, r.a) for r in collocations(docs).collect()] == [("left right", 30)]
    assert collocations(docs.where("text <> 'left right 3'")).count() == 0
