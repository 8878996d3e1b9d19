"""Passages shared with benchmark items against comparing every window in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from voltmap.llm import decontamination

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size):
    words = words_of(text)
    hit, found = set(), set()
    for item_id, item in items:
        mine = words_of(item)
        for i in range(max(1, len(mine) - size + 1) if mine else 0):
            window = mine[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), sorted(hit), sorted(found - {None})


@pytest.fixture(scope="module")
def made_up():
    """Generated items and documents: whole, cut, nearly equal and repeated passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "río", "文字", "ÀB"] + [f"w{i}" for i in range(25)]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, prose(rng.choice([4, 6, 9, 25]))) for i in range(30)]
    items += [(30, "lonely"), (31, "!?"), (32, None), (33, items[0][1].upper()), items[1], (None, prose(12)), (34, "the the")]
    texts = [prose(rng.randrange(80)) for _ in range(60)]
    for item_id, item in items:
        passage = words_of(item)
        cut = rng.randrange(len(passage) + 1)
        texts += [f"{prose(5)} {item} {prose(3)}", " ".join(passage[cut:]), " ".join(passage[:-1] + ["other"] + passage)]
    return items, texts + [None, "", " . ", "lonely", "the the the the", texts[61], "word " * 30_000 + (items[3][1])]


@pytest.mark.parametrize("size, block_size", [(6, 100_000), (3, 60)])
def test_equals_comparing_every_window(spark, made_up, size, block_size):
    items, texts = made_up
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, items string, N_WORDS int")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), size,
                                          block_size, max_chars=2_000)
    assert found.columns == ["doc_id", "text", "n_words", "hits", "items"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        hit = [i for span in r["hits"] for i in range(span["start"], span["stop"])]
        assert (r["n_words"], hit, r["items"]) == brute_force(texts[r.doc_id], items, size), r.doc_id
    assert sum(bool(r["hits"]) for r in rows) > 40


def test_no_documents_or_items(spark, docs, no_docs):
    items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_passages(no_docs, items).count() == 0
    found = decontamination.find_passages(docs, items).select("hits", "items").distinct().collect()
    assert [tuple(r) for r in found] == [([], [])]
