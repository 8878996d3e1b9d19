"""Phrase collocations: word sequences found together more often than their parts suggest.

Phrases of two to five words are counted by sorting suffixes, that is, word positions
with the words that follow them:

1. Words are counted.  A phrase is at most as frequent as its rarest word, so a suffix
   ends before the first infrequent word.
2. Suffixes are routed by language and their two leading words, so that all
   occurrences of a phrase meet in one group.  Leading words that start a large share
   of all suffixes are routed by further words as well, and counted on the way.
3. Each group sorts pointers to its suffixes by multikey three-way quicksort.  The size
   of an equal partition is the count of the phrase that its suffixes start with;
   partitions too small to hold a frequent phrase are abandoned.

Frequent phrases are then scored against their parts by joins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored
from .word_codes import CodedWords, code_words, fold_table, text_groups

LONGEST = 5
#: Phrases never cross these characters; words are separated by spaces and tabs.
PHRASE_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_TABLE = fold_table(b" \t", PHRASE_BREAKS)

#: Words are numbered from 1 in this many bits, so that three numbers fit a sort key.
_BITS = 21
#: Suffixes sorted together; they can't have more different words than numbers.
_SLICE = (1 << _BITS) - LONGEST
#: Size of the filter of frequent words.  It is fixed, so the filter can go to every task.
_FILTER_BITS = 1 << 22
#: Leading words that start more than this share of a task's first suffixes are routed by further words.
_HEAVY_SHARE = 1 / 500
_MAX_HEAVY = 1000


def _gram_keys(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of the suffixes at ``starts``: words one to three, words four and five; 0 is no word."""
    columns = [ids[starts]]
    for k in range(1, LONGEST):
        columns.append(np.where(columns[-1] > 0, ids[starts + k], 0))
    return (columns[0] << 2 * _BITS | columns[1] << _BITS | columns[2]), columns[3] << _BITS | columns[4]


class _Suffixes:
    """Distinct suffixes of coded words with their counts, sorted by word numbers.

    Takes the suffixes that start in the slice at ``begin`` with two or more words of
    ``kept`` in a row.  Word number i has code ``of_code[i - 1]``.
    """

    def __init__(self, coded: CodedWords, kept: np.ndarray, begin: int = 0):
        codes = coded.codes[begin:begin + _SLICE + LONGEST - 1]
        used = np.zeros(len(kept), bool)
        used[codes] = True
        used &= kept
        used[coded.end] = False
        self.of_code = np.flatnonzero(used)
        ids = np.append(np.where(used, np.cumsum(used), 0)[codes], np.zeros(LONGEST, np.int64))
        starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        high, low = _gram_keys(ids, starts[starts < _SLICE])
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(high)])
        self.counts = np.diff(np.append(first, len(high)))
        self.high, self.low = high[first], low[first]

    def words(self) -> np.ndarray:
        """Word numbers, one row for each place in the suffix."""
        mask = (1 << _BITS) - 1
        return np.stack([self.high >> 2 * _BITS, self.high >> _BITS & mask, self.high & mask,
                         self.low >> _BITS, self.low & mask]).astype(np.int32)

    def span(self, numbers: list[int]) -> slice:
        """The suffixes that start with two to four words."""
        a, b, c, d = (*numbers, 0, 0)[:4]
        high = a << 2 * _BITS | b << _BITS | c
        if len(numbers) == 2:
            return slice(*np.searchsorted(self.high, [high, high + (1 << _BITS)]))
        start, stop = np.searchsorted(self.high, [high, high + 1])
        if len(numbers) == 4:
            start, stop = start + np.searchsorted(self.low[start:stop], [d << _BITS, (d + 1) << _BITS])
        return slice(start, stop)

    def heavy(self, share: float) -> Iterator[tuple[list[int], int]]:
        """Word numbers and count of each start of two to four words that holds more than ``share``."""
        least = max(1, share * self.counts.sum())
        words = self.words()
        for length in range(2, LONGEST):
            same = (words[:length, 1:] == words[:length, :-1]).all(axis=0)
            first = np.flatnonzero(np.append(True, ~same)[:words.shape[1]])
            if len(first):
                totals = np.add.reduceat(self.counts, first)
                for at in np.flatnonzero((totals > least) & (words[length - 1, first] > 0)):
                    yield words[:length, first[at]].tolist(), int(totals[at])


def count_words(docs: DataFrame, max_chars: int = 16_000_000) -> DataFrame:
    """Occurrences ``n`` by (lang, phrase, length) of all single words.

    Rows with a length of two to four are leading words that are heavy in some task's
    first texts.  They are no full counts and serve only to spread the work.
    """
    def count(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (lang, texts) in enumerate(text_groups(stream, max_chars)):
            coded = code_words(texts, _TABLE)
            counts = np.bincount(coded.codes, minlength=len(coded.words))
            counts[coded.end] = 0
            phrases, totals, lengths = coded.words, counts, np.ones(len(counts), np.int32)
            if i < 4:  # the first texts, in up to four languages
                suffixes = _Suffixes(coded, np.ones(len(counts), bool))
                if found := list(suffixes.heavy(_HEAVY_SHARE)):
                    phrases = pa.concat_arrays([phrases, pa.array(
                        [" ".join(coded.words[suffixes.of_code[w - 1]].as_py() for w in words) for words, _ in found],
                        phrases.type)])
                    totals = np.append(totals, [n for _, n in found])
                    lengths = np.append(lengths, np.array([len(words) for words, _ in found], np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases)), phrases.cast(pa.string()), pa.array(lengths, pa.int32()),
                 pa.array(totals, pa.int64())], names=["lang", "phrase", "length", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, length int, n long")
    return found.where("n > 0").groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def _word_filter(frequent: DataFrame) -> np.ndarray:
    """One bit for each hash value of a frequent word; words that share a hash value pass as well."""
    bucket = frequent.select((F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % _FILTER_BITS).alias("b"))
    parts = bucket.groupBy(F.floor(F.col("b") / 64).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(b % 64 AS int)))").alias("bits")).collect()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    for part in parts:
        bits[part["at"]] = part["bits"]
    return bits.view(np.uint64)


def _smallest(values: np.ndarray) -> bytes:
    """Counts or word numbers, which are never negative, in as few bytes as they fit."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _blocks(lang: str, coded: CodedWords, suffixes: _Suffixes, hashes: np.ndarray,
            heavy: dict[tuple[str, ...], None], routes: int) -> pa.RecordBatch:
    """One row of suffixes for each route; those with a heavy start are kept apart."""
    rows = []
    depth = np.full(len(suffixes.counts), 2)
    names = sorted({word for words in heavy for word in words})
    codes = pc.index_in(pa.array(names, coded.words.type), coded.words).fill_null(-1).to_numpy()
    number = {name: n for name, code, n in zip(names, codes, np.searchsorted(suffixes.of_code, codes).tolist())
              if n < len(suffixes.of_code) and suffixes.of_code[n] == code}
    for words in heavy:
        if all(word in number for word in words):
            depth[suffixes.span([number[word] + 1 for word in words])] = len(words) + 1
    words = suffixes.words()
    of_word = np.append(np.uint64(0), hashes[suffixes.of_code])
    mixed = np.zeros(len(depth), np.uint64)
    for k in range(LONGEST):
        mixed = np.where(depth > k, (mixed ^ of_word[words[k]]) * np.uint64(0x9E3779B97F4A7C15), mixed)
    target = ((mixed >> np.uint64(32)) % np.uint64(routes)).astype(np.int32)
    target = 2 * target + (depth > 2)
    order = np.argsort(target, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(target[order]) > 0))
    for a, b in zip(edges, [*edges[1:], len(order)]):
        block = words[:, order[a:b]]
        used = np.zeros(len(of_word), bool)
        used[block.ravel()] = True
        used[0] = True
        names = coded.words.take(pa.array(suffixes.of_code[np.flatnonzero(used)[1:] - 1])).to_pylist()
        route, apart = divmod(int(target[order[a]]), 2)
        rows.append((lang, route, bool(apart), names, _smallest((np.cumsum(used) - 1)[block]),
                     _smallest(suffixes.counts[order[a:b]]), b - a))
    kinds = (pa.string(), pa.int32(), pa.bool_(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      names=["lang", "route", "heavy", "words", "codes", "counts", "n"])


def _routed_suffixes(docs: DataFrame, passing: np.ndarray, heavy: dict[str, dict[tuple[str, ...], None]],
                     routes: dict[str, int], max_chars: int) -> DataFrame:
    """Blocks of distinct suffixes and their counts by language and route.

    Each block names its words once.
    """
    def route(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in text_groups(stream, max_chars):
            coded = code_words(texts, _TABLE)
            start = zlib.crc32(f"{lang} ".encode())
            hashes = np.array([zlib.crc32(word.encode(), start) for word in coded.words.to_pylist()], np.uint64)
            bucket = hashes % np.uint64(_FILTER_BITS)
            kept = (passing[bucket >> np.uint64(6)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)
            for begin in range(0, len(coded.codes), _SLICE):
                suffixes = _Suffixes(coded, kept, begin)
                if len(suffixes.counts):
                    yield _blocks(lang, coded, suffixes, hashes, heavy.get(lang, {}), routes.get(lang, 1))

    return docs.select("lang", "text").mapInArrow(
        route, "lang string, route int, heavy boolean, words array<string>, codes binary, counts binary, n int")


def frequent_starts(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Every start of two or more words that ``least`` suffixes share, with their number.

    ``words`` holds one row for each place in the suffix, 0 standing for no word.  This is a
    multikey three-way quicksort over pointers to the suffixes, whose partitions are only
    followed while they can hold a frequent start.
    """
    waiting = [(np.arange(words.shape[1]), ())]
    while waiting:
        pointers, start = waiting.pop()
        if counts[pointers].sum() < least:
            continue
        column = words[len(start)][pointers]
        pivot = column[len(column) // 2]
        waiting.append((pointers[column < pivot], start))
        waiting.append((pointers[column > pivot], start))
        if pivot:
            equal = pointers[column == pivot]
            total = int(counts[equal].sum())
            if total >= least:
                found = (*start, int(pivot))
                if len(found) > 1:
                    yield list(found), total
                if len(found) < len(words):
                    waiting.append((equal, found))


def _numbers(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}")


def _group_counter(least: int, heavy: dict[str, dict[tuple[str, ...], None]]):
    """Counts the phrases of one group; heavy phrases are spread over groups, so theirs are parts."""
    def count(group: pa.Table) -> pa.Table:
        lang = group["lang"][0].as_py()
        coded = pa.concat_arrays([chunk.flatten() for chunk in group["words"].chunks]).dictionary_encode()
        numbers = coded.indices.to_numpy() + 1
        blocks, counts, apart, at = [], [], [], 0
        for row in group.select(["codes", "counts", "n", "heavy"]).to_pylist():
            codes = _numbers(row["codes"], LONGEST * row["n"]).reshape(LONGEST, -1)
            names = int(codes.max())
            blocks.append(np.append(np.int32(0), numbers[at:at + names]).astype(np.int32)[codes])
            counts.append(_numbers(row["counts"], row["n"]).astype(np.int64))
            apart.append(np.full(row["n"], row["heavy"]))
            at += names
        words, totals, apart = np.concatenate(blocks, axis=1), np.concatenate(counts), np.concatenate(apart)
        known = coded.dictionary.to_pylist()
        parts = heavy.get(lang, {})
        found = [([known[w - 1] for w in start], n) for start, n in frequent_starts(words, totals, least)]
        found = [(phrase, n) for phrase, n in found if tuple(phrase) not in parts]
        for length in range(2, LONGEST) if apart.any() else ():
            starts, place = np.unique(words[:length, apart], axis=1, return_inverse=True)
            sums = np.bincount(place.ravel(), totals[apart]).astype(np.int64).tolist()
            phrases = ([known[w - 1] for w in start if w] for start in starts.T.tolist())
            found += [(phrase, n) for phrase, n in zip(phrases, sums) if len(phrase) == length and tuple(phrase) in parts]
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                         "words": pa.array([phrase for phrase, _ in found], pa.list_(pa.string())),
                         "n": pa.array([n for _, n in found], pa.int64())})

    return count


def count_phrases(docs: DataFrame, least: int, words: DataFrame, group_size: int = 4_000_000,
                  max_chars: int = 16_000_000) -> DataFrame:
    """Phrases of two to five words that occur ``least`` times or more: lang, words, n.

    ``words`` is the stored result of :func:`count_words`.
    """
    frequent = words.where((F.col("length") == 1) & (F.col("n") >= least))
    routes = {row["lang"]: 1 + row["n"] // group_size
              for row in frequent.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    heavy: dict[str, dict[tuple[str, ...], None]] = {}
    for row in words.where("length > 1").orderBy(F.desc("n"), "length", "phrase").limit(_MAX_HEAVY).collect():
        heavy.setdefault(row["lang"], {})[tuple(row["phrase"].split(" "))] = None
    heavy = {lang: dict.fromkeys(sorted(found, key=len)) for lang, found in heavy.items()}
    blocks = _routed_suffixes(docs, _word_filter(frequent), heavy, routes, max_chars)
    parts = blocks.groupBy("lang", "route").applyInArrow(
        _group_counter(least, heavy), "lang string, words array<string>, n long")
    return parts.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, group_size: int = 4_000_000,
                      max_chars: int = 16_000_000) -> DataFrame:
    """The ``top`` phrases of each language whose words keep company most.

    ``docs`` has columns ``lang`` (missing: ``und``) and ``text``; others are ignored.  A-Z are
    lower-cased.  For a phrase found ``a`` times, every cut into two parts found l and r times
    gives floor(1000 * a * n / (l * r)), where n is the number of words of the language; the
    lowest score counts, at the earliest such cut.  Phrases that occur only inside one longer
    phrase are left out.  Returns lang, rank, phrase, a, l, r, n and score.

    Missing and empty texts have no words, repeated rows count each time, texts of any
    length are used whole, and an empty table gives no rows.  Ties in score and count are
    broken by the phrase.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(docs, max_chars), "words")
    phrases = stored(count_phrases(docs, least, words, group_size, max_chars), "phrases")
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", "words"))
    single = words.where((F.col("length") == 1) & (F.col("n") >= least))
    counts = phrases.select("lang", "phrase", "n").unionByName(single.select("lang", "phrase", "n"))

    def part(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k",
                       F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("l_part"),
                       F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words"))).alias("r_part"))
    # One row for each language, so this side is small whatever the corpus holds.
    totals = words.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    whole = "cast({} AS decimal(38, 0))".format
    score = F.expr(f"({whole('1000')} * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), len ->
        transform(sequence(1, size(words) - len + 1), at -> concat_ws(' ', slice(words, at, len)))))""")
    inside = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a"))
              .distinct())
    best = lowest.join(inside, ["lang", "phrase", "a"], "left_anti")

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # A language can hold most phrases, so its parts are cut to ``top`` each before they meet.
    ranked = first(first(best.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64))), "lang", "part"), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
