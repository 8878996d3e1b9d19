"""Phrase collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from voltmap.llm import collocations


def brute_force(rows, least, top):
    """All phrases counted one by one."""
    found, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        n = sizes[lang]
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in chosen.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in chosen.items()):
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], start=1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    """Generated word salad in three languages, with a common passage, odd separators and odd rows."""
    rng = random.Random(3)
    words = ["Zone", "á", "ß", "río", "the", "of", "x y", "\x1c", "A"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(200):
        text = "".join(rng.choices(words, [9] * 9 + [1] * 30)[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "!?"])
                       for _ in range(rng.randrange(60)))
        text += " ".join(f"rare{i}x{j}" for j in range(20)) + "."  # more words than fit small numbers
        rows.append((rng.choice(["en", "en", "es", None]), text + (" of the Zone á ß río w1" if i % 3 else "")))
    return rows + [("en", None), (None, ""), ("fr", " . "), ("en", "a a a a a a a " * 40), rows[1]]


@pytest.mark.parametrize("least, top, group_size, max_chars", [(12, 50, 10**6, 10**6), (5, 2000, 40, 5_000)])
def test_equals_counting_every_phrase(spark, made_up, least, top, group_size, max_chars):
    docs = spark.createDataFrame([(*row, "x", 1) for row in made_up], "lang string, text string, phrase string, n int")
    got = collocations.mine_collocations(docs, least, top, group_size, max_chars)
    expected = brute_force(made_up, least, top)
    assert len(expected) > 50
    assert sorted(map(tuple, got.collect())) == expected


def test_slices_hold_every_suffix_once(made_up, monkeypatch):
    coded = collocations.code_words([text for _, text in made_up], collocations._TABLE)

    def suffixes(size: int) -> Counter:
        monkeypatch.setattr(collocations, "_SLICE", size)
        found = Counter()
        for begin in range(0, len(coded.codes), size):
            part = collocations._Suffixes(coded, np.ones(len(coded.words), bool), begin)
            for row, n in zip(part.words().T.tolist(), part.counts.tolist()):
                found[tuple(int(part.of_code[w - 1]) for w in row if w)] += n
        return found

    assert suffixes(50) == suffixes(1_000_000)


def test_no_documents(spark, no_docs):
    docs = no_docs.selectExpr("*", "source AS lang")
    assert collocations.mine_collocations(docs).count() == 0
