"""Phrase mining against a plain count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import phrases


def plain_phrases(docs, most):
    """Count everything, score every cut, drop what a longer phrase covers, rank."""
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, known in counts.items():
        usable = {p: a for p, a in known.items() if len(p) > 1 and a >= 100}
        covered = {p[i:j] for p, a in usable.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and known[p[i:j]] <= a}
        scored = []
        for p, a in usable.items():
            score, k = min((1000 * a * words[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score)
                 for i, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    common = ["the", "of", "a", "é", "Über"]
    rare = ["".join(rng.choice("abcdefg𝄞") for _ in range(rng.randint(2, 6))) for _ in range(40)]
    fixed = [" ".join(rng.sample(rare, rng.randint(2, 7))) for _ in range(12)]
    def text(size):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(common if rng.random() < 0.5 else rare)
                 for _ in range(size)]
        return "".join(x + rng.choice([" ", " ", "  ", "\t", " ", " ", ", ", ".", "\n", "\x00 "]) for x in parts)
    docs = [(rng.choice(["en", "en", "fr", None]), text(rng.choice([0, 1, 30, 200]))) for _ in range(300)]
    return [*docs, ("en", None), ("en", "no no no no no " * 150), ("fr", text(30_000)), ("de", "too few words"), *docs[:5]]


@pytest.mark.parametrize("most", [7, 2000])
def test_phrases_match_a_plain_count(spark, texts, most, monkeypatch):
    monkeypatch.setattr(phrases, "ROW_WORDS", 50)  # texts span several rows
    monkeypatch.setattr(phrases, "COUNTED", 20_000)
    docs = spark.createDataFrame([(*t, "extra") for t in texts], "lang string, text string, words string").repartition(3)
    found = phrases.mine_phrases(docs, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    expected = plain_phrases(texts, most)
    assert len(expected) > 20
    assert sorted(map(tuple, found.collect())) == expected


def test_no_texts_give_no_phrases(spark):
    assert not phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count()
