"""Operators that decide which documents stay, against brute force and held-out labels."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from voltmap.llm import line_labels, near_duplicates, resampling, source_mixing
from voltmap.llm.components import connected_components
from voltmap.llm.selection import kth_largest


def test_resampling_keeps_good_text(docs, labels, no_docs):
    judged = resampling.judge(docs, resampling.fit(docs, labels)).collect()
    assert len(judged) == docs.count()
    kept = {r.doc_id for r in judged if r.kept}
    unseen = {i for i in range(90) if i % 3 == 0}  # not labelled
    assert {i for i in unseen if i < 60} <= kept and not {i for i in unseen if i >= 60} & kept
    assert not {92, 93, 94} & kept  # texts without words
    out = resampling.resample(docs, labels)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} == kept
    assert resampling.resample(no_docs, labels).count() == 0
    draws = [{r.doc_id: r.log_weight for r in resampling.judge(docs, resampling.fit(
        docs, labels, resampling.Settings(sample_size=25, seed=seed))).collect() if r.kept} for seed in range(4)]
    assert all(20 <= len(draw) <= 30 for draw in draws) and len(set(map(frozenset, draws))) > 1
    weights = {r.doc_id: r.log_weight for r in judged if r.log_weight is not None}
    assert all(sum(draw.values()) / len(draw) > sum(weights.values()) / len(weights) for draw in draws)
    assert resampling.resample(docs, labels.limit(0)).count() == docs.count() - 4


def test_kth_largest_is_exact(spark):
    values = [random.Random(3).gauss(0, 1e6) for _ in range(5000)] + [7.0] * 900 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 2500, 5900, 9999):
        assert kth_largest(df, "v", k) == ordered[min(k, len(ordered)) - 1]
    assert kth_largest(df.limit(0), "v", 3) is None


def test_line_rules(docs, labels, no_docs):
    field = line_labels.fit(docs, labels)
    found = {r.doc_id: r.v for r in docs.select("doc_id", line_labels.verdict(F.col("text"), field).alias("v")).collect()}
    assert all(found[i].kept == (i < 60) for i in range(90))
    assert found[92].n_words == 0 and found[92].base_failed and found[94].word_chars == 0
    assert found[96].n_words == 20_000 == found[96].n_repeat_words and not found[96].kept
    out = line_labels.keep_content(docs, labels)
    assert out.columns == docs.columns and line_labels.keep_content(no_docs, labels).count() == 0


def test_line_rules_after_bad_examples_are_gone(spark, docs, labels, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs.where("doc_id < 60 OR doc_id < 90 AND doc_id % 3 = 0")  # no labelled junk
    kept = {r.doc_id for r in corpus_pipeline.keep_content(spark, left, str(tmp_path)).collect()}
    assert kept == set(range(60))


def test_repeated_words_against_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        marked = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert line_labels.repeated_words(words) == len(marked), words


def test_viterbi_against_all_paths():
    rng = np.random.default_rng(5)
    for _ in range(50):
        field = line_labels.LineField(rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, 3))
        paths = [[n >> i & 1 for i in range(6)] for n in range(64)]
        score = lambda p: sum(x[i] @ field.states[s] for i, s in enumerate(p)) + sum(
            field.moves[a, b] for a, b in zip(p, p[1:]))
        assert line_labels.viterbi(field, x).tolist() == max(paths, key=score)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, rows, no_docs):
    got = near_duplicates.group_near_duplicates(docs)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got.collect() if r.doc_id is not None}
    assert all(prints[row[0]] == plain_simhash(row[1]) for row in rows if row[0] is not None)
    group = {r.doc_id: r.component_id for r in got.collect()}
    assert group[90] == 0 and group[93] == group[94] == 92
    # Of the rows without an id one has a group of its own, the other is without words.
    assert {r.component_id for r in got.collect() if r.doc_id is None} == {None, 92}
    kept = near_duplicates.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and set(ids) - {None} == set(group.values()) - {None}
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_different_texts_that_share_an_id_all_stay(spark, docs):
    texts = [r.text for r in docs.where("doc_id < 4").orderBy("doc_id").dropDuplicates(["doc_id"]).collect()]
    # The copy of the first text has the id of the second; the last two share one.
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], *rows[2:]})


def test_every_link_within_four_bits_is_found(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints):
        for bits in (1, 2, 3, 4, 5, 6):
            near = base
            for bit in rng.sample(range(64), bits):
                near ^= 1 << bit
            prints.add(near)
    centre = rng.getrandbits(64)  # a dense group of near copies
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(64) for b in range(a)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_duplicates.linked_prints(spark.createDataFrame(signed, "print long")).collect()
    group = {p: p for (p,) in signed}

    def top(p):
        while group[p] != p:
            group[p] = group[group[p]]
            p = group[p]
        return p

    for a, b in links:
        group[top(a)] = top(b)
    values = np.array([p for (p,) in signed])
    for i, p in enumerate(values):
        for q in values[i + 1:][np.bitwise_count((p ^ values[i + 1:]).view(np.uint64)) <= 4]:
            assert top(int(p)) == top(int(q))


def test_components_of_chains_and_stars(spark):
    chain, star = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    names = {r.node: r.component for r in found}
    assert len({names[i] for i in range(41)}) == 1 == len({names[i] for i in range(100, 160)}) and names[0] != names[100]


def test_mix_meets_targets(docs, rows, no_docs):
    assert source_mixing.share_out([100, 100, 100]) == [200.0, 500 / 3, 250 / 3]
    assert source_mixing.share_out([0, 0]) == [0.0, 0.0]
    sizes = {r.doc_id: r["size"] for r in source_mixing.copies_taken(docs).collect() if r.doc_id is not None}
    assert sizes == {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows if row[0] is not None}
    rows = source_mixing.copies_taken(docs.where("size(split(text, ' ')) < 1000")).collect()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine)
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
        assert all(r.copies <= 2 for r in mine)
    out = source_mixing.mix_sources(docs)
    copies = sum(r.copies for r in source_mixing.copies_taken(docs).collect())
    assert out.columns == docs.columns and out.count() == copies and source_mixing.mix_sources(no_docs).count() == 0
