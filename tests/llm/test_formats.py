"""Operators that encode, store or place data: exact round trips and brute force."""

from __future__ import annotations

import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltmap.llm import archive_captures, byte_pairs, queries, shard_table, term_fingerprints, token_files, url_filter
from voltmap.llm.url_filter import Rule


def test_byte_pairs_equal_the_library(docs, rows, no_docs, tokenizers):
    import tiktoken

    ranks = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks),
                              special_tokens={})
    out = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    assert out.columns == [*[c for c in docs.columns if c != "ids"], "ids", "decoded"]
    for row in out.collect():
        assert row.ids == plain.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
    both = byte_pairs.round_trip(docs, ranks)
    assert both.columns == out.columns and both.exceptAll(out).isEmpty() and both.count() == out.count()
    assert byte_pairs.encode(no_docs, ranks).count() == 0


def test_byte_pairs_decode_whole_arrays(tokenizers):
    codec = byte_pairs.codec(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    texts = ["Two words, twice: two words", None, "", "\u00f1and\u00fa  \n\n 12"]
    ids = codec.encode(texts)
    assert codec.decode(ids, batch=3).to_pylist() == [(text or "").encode() for text in texts]
    assert codec.decode(ids[2:]).to_pylist() == [b"", texts[3].encode()]
    for unknown in (-1, 60_000, None):
        with pytest.raises(ValueError, match="vocabulary"):
            codec.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_token_files_round_trip(spark, docs, rows, no_docs, tokenizers):
    from tokenizers import Tokenizer

    file = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(docs, path, file, shard_tokens=3000)
    found = token_files.read_index(spark, path).orderBy("start").collect()
    assert len(found) == len(rows) and [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)
    text = {row[0]: row[1] for row in rows if row[0] is not None}
    for r in found:
        if r.doc_id is not None:
            want = np.array([*library.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
            assert (r.n_tokens, r.ids_crc32) == (len(want), zlib.crc32(want.tobytes()))


def test_token_encoder_on_any_white_space(tokenizers):
    from tokenizers import Tokenizer

    file = f"{tokenizers}/byte_bpe_50k.json"
    library, rng = Tokenizer.from_file(file), random.Random(8)
    library.encode_special_tokens = True
    parts = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "ab", "It's", "42", "é", "文", "...", "<|endoftext|>", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    got = token_files._encoder(file)[0].encode(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_wavelet_matrix_searches():
    ids = np.random.default_rng(7).integers(0, 40, 3000)
    matrix = token_files.WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all() and [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    for token in (0, 17, 39, 50, 64):
        at = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(at) and matrix.count(token, 100, 1025) == ((at >= 100) & (at < 1025)).sum()
        assert [matrix.find(token, n) for n in range(len(at))] == at.tolist() and matrix.find(token, len(at)) is None


def test_archives_assemble_into_captures(spark):
    big = "<p>é WARC/1.1\r\n\r\n</p>" * 100
    pages = spark.createDataFrame([(1, big), (2, big), (3, "small"), (4, "small"), (5, "")], "page_id long, payload string")
    marked = {r.page_id: r.refers_to for r in archive_captures.mark_revisits(pages).collect()}
    assert marked == {1: 2, 2: None, 3: None, 4: None, 5: None}
    record = lambda kind, id_, block, **more: archive_captures.warc_record(
        F.lit(kind), F.concat(F.lit(id_), F.col("page_id").cast("string")), F.lit("http://a.example/\n"), F.lit("2024"), block, more)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n\r\n"), "payload")
    records = pages.select(F.explode(F.array(
        record("response", "r", http),
        record("request", "q", F.lit("GET /"), **{"WARC-Concurrent-To": F.concat(F.lit("r"), F.col("page_id").cast("string"))}),
    )).alias("record"))
    path = tempfile.mkdtemp(prefix="archives-") + "/files"
    archive_captures.write_archives(records, path, records_per_file=3)
    found = archive_captures.assemble_captures(archive_captures.read_archives(spark, path)).collect()
    assert {r.capture_id: bytes(r.response.content).decode() for r in found} == {
        f"r{p.page_id}": p.payload for p in pages.collect()}
    assert all(r.request.record_id == "q" + r.capture_id[1:] and r.metadata is None for r in found)


def test_urls(spark):
    urls = [None, "no scheme", "http://WWW.Example.ORG/es/a?x=1#y", "http://example.org", "ftp://a.com/de/1/2", "://x.net/p"]
    urls += [f"http://a{i}.example.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("com/de/", "block"), Rule("com/fr/", "allow")]
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None) and got[3][:3] == ("example.org", "", None)
    assert got[2] == ("www.example.org", "/es/a", "example.org/es/", "block") and got[5][:2] == ("x.net", "/p")
    # Trained on two thirds of the labelled URLs, the trees judge the others as the rules would.
    parts = pages.where("page_id > 5").select("url", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(
        F.col("url")).alias("path"), F.when(F.col("page_id") % 2 == 1, "block").otherwise("allow").alias("verdict"), "page_id")
    model = url_filter.UrlModel(parts.where("page_id % 3 > 0"))
    rest = parts.where("page_id % 3 = 0")
    right = model.judge(rest.drop("verdict")).join(rest.select("page_id", F.col("verdict").alias("label")), "page_id")
    assert right.where("verdict = label").count() >= 0.9 * rest.count()
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_copies_of_a_url_count_once_in_training(spark):
    urls = [(f"http://a{i}.com/", f"a{i}.com", "/", "block" if i % 2 else "allow") for i in range(20)]
    labelled = spark.createDataFrame(urls * 30, "url string, host string, path string, verdict string")
    assert url_filter.UrlModel(labelled, url_filter.Settings(max_labelled=20, trees=1)).usual == 0.5


def test_shard_table_is_even_and_stable(docs):
    names = [f"n{i}" for i in range(10)]
    table, fewer = shard_table.fill_table(names, 1009), shard_table.fill_table(names[:-1], 1009)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.1 * 1009
    placed = shard_table.place(docs, ["doc_id"], names)
    assert placed.count() == docs.count() and placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_shards_hold_whole_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.shard_placement(spark, str(tmp_path), 5)
    files = placed.inputFiles()
    assert files and all("/shard=shard-000" in f for f in files)
    held = spark.read.parquet(*files).select("doc_id", "text")
    assert held.exceptAll(docs.select("doc_id", "text")).count() == 0 and held.count() == docs.count() == placed.count()
    assert placed.where("slot IS NULL OR shard IS NULL").count() == 0


def test_term_fingerprints(docs, no_docs):
    band = term_fingerprints.Band(low=0.0, high=1.0, rarity=4)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = term_fingerprints.fingerprint_texts(texts, ["row", "doc_id"], term_fingerprints.build_lexicon(docs, band), band)
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert found.count() == docs.count() and prints[92] == prints[93] and prints[0] == prints[90]
    near = found.select(term_fingerprints.likeness(F.col("fingerprint"), F.lit(prints[0]), band).alias("x"), "doc_id").collect()
    assert all(0 <= r.x <= 1 for r in near) and next(r.x for r in near if r.doc_id == 91) > 0.5
    assert term_fingerprints.build_lexicon(no_docs).count() == 0


def test_one_word_edits_of_short_texts_stay_alike(spark):
    # Made-up words; each text has 12 of 3,000, so many have no word of the lexicon.
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(12)] for _ in range(1500)]
    edited = [[*words[:5], f"w{rng.randrange(3000)}", *words[6:]] for words in texts]
    rows = [(i, v, " ".join(words)) for v, side in enumerate((texts, edited)) for i, words in enumerate(side)]
    both = spark.createDataFrame(rows, "doc_id long, version int, text string")
    lexicon = term_fingerprints.build_lexicon(both.where("version = 0"))
    found = term_fingerprints.fingerprint_texts(both, ["doc_id", "version"], lexicon)
    prints = found.groupBy("doc_id").pivot("version", [0, 1]).agg(F.first("fingerprint"))
    other = prints.select((F.col("doc_id") + 1).alias("doc_id"), F.col("0").alias("other"))
    alike = prints.join(other, "doc_id").select(
        term_fingerprints.likeness(F.col("0"), F.col("1")).alias("edited"),
        term_fingerprints.likeness(F.col("0"), F.col("other")).alias("other")).collect()
    assert min(r.edited for r in alike) >= 0.5 and max(r.other for r in alike) < 0.5


def test_half_replaced_texts_stay_alike(spark):
    # Made-up words, some frequent and most rare; each text gets its second half from the next text.
    rng = random.Random(9)
    texts = [[f"w{int(30_000 * rng.random() ** 2)}" for _ in range(rng.choice((40, 100, 400)))] for _ in range(1500)]
    edited = [a[:len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:] + texts[:1])]
    rows = [(i, v, " ".join(words)) for v, side in enumerate((texts, edited)) for i, words in enumerate(side)]
    both = spark.createDataFrame(rows, "doc_id long, version int, text string")
    lexicon = term_fingerprints.build_lexicon(both.where("version = 0"))
    found = term_fingerprints.fingerprint_texts(both, ["doc_id", "version"], lexicon)
    prints = found.groupBy("doc_id").pivot("version", [0, 1]).agg(F.first("fingerprint"))
    other = prints.select((F.col("doc_id") + 2).alias("doc_id"), F.col("0").alias("other"))
    alike = prints.join(other, "doc_id").select(
        term_fingerprints.likeness(F.col("0"), F.col("1")).alias("edited"),
        term_fingerprints.likeness(F.col("0"), F.col("other")).alias("other")).collect()
    assert sum(r.edited == 0 for r in alike) <= 0.1 * len(alike)
    assert sum(r.other for r in alike) < 0.1 * sum(r.edited for r in alike)
