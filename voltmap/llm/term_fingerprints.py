"""Document fingerprints from terms of middling frequency (I-Match), in DataFrame functions only.

Terms that nearly every document has say little, and so do terms that almost none has.
The lexicon keeps terms within a band of document frequency.  Each of several random
subsets of the lexicon gives one part of a fingerprint: the hash of the document's
sorted distinct terms in that subset.  A small edit changes few of the parts.

Subsets of several densities serve texts of all lengths: one with few of a document's
terms survives even when half of its text is replaced.  More subsets share out the whole
lexicon, so that each of its terms counts.  As a short text may have no term of the
lexicon at all, or lose its only one to an edit, a few more parts deal out all of a
document's terms, whatever their frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NOT_A_TERM = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Band:
    """Shares of documents between which a term's frequency lies, and the random subsets.

    At most (mean distinct terms of a document) / ``low`` terms can be in that many
    documents, so the lexicon stays as small however large the corpus is.  A term is in
    each of ``subsets`` subsets (up to 30) with a probability of 1 in 16, 32, 64 and so on up
    to ``rarity``, in turns, and in one of ``shares`` more.  Each of a document's terms, in the
    band or not, is in one of ``plain`` further parts.
    """

    low: float = 0.001
    high: float = 0.003
    subsets: int = 24
    rarity: int = 256
    shares: int = 16
    plain: int = 8
    seed: int = 11

    def rarity_of(self, subset: int) -> int:
        return min(self.rarity, 16 << subset % max(1, self.rarity.bit_length() - 4))

    @property
    def lexical(self) -> int:
        """Parts made from terms of the lexicon; they come first."""
        return self.subsets + self.shares


def _terms(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_A_TERM)


def build_lexicon(docs: DataFrame, band: Band = Band()) -> DataFrame:
    """Columns term (hash) and code of all terms in the band over the whole texts of ``docs``.

    The low bits of a code say which subsets the term is in.  A term of a single document
    is left out: it can't match anything.
    """
    documents = docs.count()
    bits = [F.when(F.pmod(F.xxhash64("term", F.lit(band.seed + k)), F.lit(band.rarity_of(k))) == 0, F.lit(1 << k))
            .otherwise(F.lit(0)) for k in range(band.subsets)]
    member = bits[0]
    for bit in bits[1:]:
        member = member.bitwiseOR(bit)
    found = (docs.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("word")).where("word <> ''")
             .groupBy(F.xxhash64("word").alias("term")).count()
             .where(F.col("count").between(max(2, band.low * documents), max(2, band.high * documents))))
    high_bits = F.shiftleft(F.shiftright("term", 30), 30)
    return found.select("term", high_bits.bitwiseOR(member.cast("long")).alias("code"))


def fingerprint_texts(texts: DataFrame, keys: Sequence[str], lexicon: DataFrame, band: Band = Band()) -> DataFrame:
    """Columns ``keys`` and fingerprint, one row for each row of ``texts`` (text and ``keys``).

    ``keys`` must tell the rows apart.  If ``texts`` is already dealt out by one of them,
    nothing is shuffled.  A fingerprint is ``subsets``, ``shares`` and ``plain`` parts of 8 hex
    digits; a part without terms is all zeros.  For a text without any term, the hash of the whole
    text takes the place of the plain parts, so that equal texts still match.
    """
    split = texts.select(*keys, _terms(F.col("text")).alias("words"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("whole_text_hash"))
    # The extra word brings the plain parts, and keeps texts without lexicon terms in the
    # join; it is in no subset.  No term begins with a space.
    extra = F.concat(F.lit(" "), _plain_parts(F.col("words"), F.col("whole_text_hash"), band))
    rows = split.select(*keys, F.explode(F.concat("words", F.array(extra))).alias("word"))
    is_extra = F.col("word").startswith(" ")
    ends = lexicon.unionAll(lexicon.sparkSession.range(1).select(
        F.xxhash64(F.lit(" ")).alias("term"), F.lit(0).cast("long").alias("code")))
    found = (rows.join(F.broadcast(ends), F.xxhash64(F.when(is_extra, " ").otherwise(F.col("word"))) == F.col("term"))
             .groupBy(*keys).agg(F.array_sort(F.collect_set(F.when(~is_extra, F.col("code")))).alias("codes"),
                                 F.max(F.when(is_extra, F.substring("word", 2, 8 * band.plain))).alias("plain_parts")))
    share = lambda c: F.pmod(F.shiftrightunsigned(c, 30), F.lit(band.shares))
    inside = [F.filter("codes", lambda c: c.bitwiseAND(F.lit(1 << k)) != 0) for k in range(band.subsets)]
    inside += [F.filter("codes", lambda c: share(c) == k) for k in range(band.shares)]
    parts = F.array_join(F.transform(F.array(*inside), _part), "")
    return found.select(*keys, F.concat(parts, "plain_parts").alias("fingerprint"))


def _part(terms: Column) -> Column:
    """8 hex digits for a sorted array of terms; zeros for none."""
    return F.when(F.size(terms) == 0, F.lit("00000000")).otherwise(F.substring(_hex(F.xxhash64(terms)), 9, 8))


def _plain_parts(words: Column, whole: Column, band: Band) -> Column:
    """All distinct ``words`` dealt out by hash, each part hashed; without words, ``whole`` again and again."""
    hashes = F.sort_array(F.transform(F.array_distinct(F.array_remove(words, "")), lambda w: F.xxhash64(w)))

    def parts(all_hashes: Column) -> Column:
        return F.when(F.size(all_hashes) == 0, F.repeat(_hex(whole), (band.plain + 1) // 2)).otherwise(
            F.concat(*[_part(F.filter(all_hashes, lambda h: F.pmod(h, F.lit(band.plain)) == k))
                       for k in range(band.plain)]))

    # Through an array of one element, so that the hashes are computed once and not for each part.
    return F.transform(F.array(hashes), parts)[0]


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def likeness(a: Column, b: Column, band: Band = Band()) -> Column:
    """Share of equal parts among those that either fingerprint has terms for, 0 to 1.

    Taken over the parts from the lexicon and over the plain parts; the larger share counts.
    Of the former at least eight count, as two short texts may have a single term in common.
    """
    empty = F.lit("00000000")

    def share(places: range, least: int = 1) -> Column:
        starts = F.array(*[F.lit(8 * k + 1) for k in places])
        x, y = (F.transform(starts, lambda at: F.substring(side, at, F.lit(8))) for side in (a, b))
        equal = F.filter(F.zip_with(x, y, lambda p, q: F.when((p != empty) | (q != empty), p == q)), F.isnotnull)
        return F.size(F.filter(equal, lambda e: e)) / F.greatest(F.size(equal), F.lit(least))

    return F.when(a == b, F.lit(1.0)).otherwise(
        F.greatest(share(range(band.lexical), 8), share(range(band.lexical, band.lexical + band.plain))))
