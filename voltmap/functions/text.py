"""Text folding as native column expressions (no Python UDF on the hot path).

Place names arrive spelt differently in every source: accents or none, mixed
case, doubled and no-break spaces, ``,`` and ``-`` with or without spaces.
Join keys are built with one of six *profiles*; each trims, folds accents
(``Ñ`` to ``N``) and then applies its own case and punctuation rule.

Accent folding: Spark has no Unicode normaliser, so decomposition is done with
``translate`` over a table generated at import time from :mod:`unicodedata`.  Characters that
become several others are then spelled out, and any combining mark (``\\p{Mn}``) still
present, e.g. in text that arrives already decomposed, is deleted.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Python's ``str.isspace`` treats as white space, as a Java regex class.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

#: Blocks of characters that decompose, but for Korean syllables.
_BLOCKS = ((0xA0, 0xAC00), (0xF900, 0x10000), (0x1D400, 0x1D800), (0x1F100, 0x1F300), (0x2F800, 0x2FA20))


def _decompositions(form: str) -> dict[str, str]:
    """Characters that decompose into others, with those others but for combining marks."""
    plain = {}
    for ch in (chr(code) for start, stop in _BLOCKS for code in range(start, stop)):
        base = "".join(c for c in unicodedata.normalize(form, ch) if not unicodedata.combining(c))
        if base != ch:
            plain[ch] = base
    return plain


def _fold_table(form: str) -> tuple[str, str, str, str]:
    """Strings for ``translate`` (characters that become one other or none), then the
    characters that become several, and what they become, separated by NUL."""
    found = _decompositions(form)
    single = sorted((ch for ch, base in found.items() if len(base) < 2), key=lambda ch: not found[ch])
    several = [ch for ch, base in found.items() if len(base) > 1]
    return "".join(single), "".join(map(found.get, single)), "".join(several), "\0".join(map(found.get, several))


_FOLD = {compat: _fold_table("NFKD" if compat else "NFD") for compat in (False, True)}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: The same white-space characters as a plain string, for ``trim`` with a character set.
WS_CHARS = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c) -> Column:
    """Strip Unicode white space (no-break space included) from both ends.

    Uses ``trim`` with an explicit character set: linear and code-generated,
    unlike an anchored regular expression over long texts.
    """
    return F.trim(col_of(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Replace every run of Unicode white space by one plain space."""
    return F.regexp_replace(col_of(c), f"{WS_CLASS}+", " ")


def fold_accents(c, compat: bool = False) -> Column:
    """Decompose (canonical, or compatibility when ``compat``) and drop the marks."""
    single, plain, several, spelled = _FOLD[compat]
    folded = F.translate(col_of(c), single, plain)
    # Few texts still hold other characters, so only they are taken apart.
    spell = lambda ch: F.coalesce(F.get(F.split(F.lit(spelled), "\\x00"), F.instr(F.lit(several), ch) - 1), ch)
    apart = F.array_join(F.transform(F.regexp_extract_all(folded, F.lit("(?s)."), F.lit(0)), spell), "")
    return F.regexp_replace(F.when(folded.rlike("[^\\x00-\\x7F]"), apart).otherwise(folded), "\\p{Mn}", "")


def norm_upper(c, compat: bool = False) -> Column:
    """Trim, upper-case, fold accents and collapse white space.

    Some characters only decompose into letters of the other case, so the case is set again.
    """
    return trim_ws(collapse_ws(F.upper(fold_accents(F.upper(trim_ws(c)), compat))))


def norm_tight_hyphen(c) -> Column:
    """``norm_upper`` with no spaces around ``-`` (district names)."""
    return F.regexp_replace(norm_upper(c), " ?- ?", "-")


def norm_spaced_hyphen(c) -> Column:
    """``norm_upper`` with each ``,`` or ``-`` and its spaces turned into `` - ``."""
    spaced = F.regexp_replace(F.regexp_replace(norm_upper(c), ", ?", " - "), " *- *", " - ")
    return trim_ws(F.regexp_replace(spaced, " +", " "))


def norm_no_punct(c) -> Column:
    """Upper case, accents folded, ``,`` and ``-`` deleted, white space collapsed."""
    base = F.upper(fold_accents(trim_ws(F.upper(col_of(c)))))
    return trim_ws(collapse_ws(F.regexp_replace(base, "[,-]", "")))


def norm_ascii_lower(c) -> Column:
    """Lower case, trimmed, compatibility-decomposed, non-ASCII dropped; inner spaces kept."""
    return F.regexp_replace(fold_accents(trim_ws(F.lower(col_of(c))), compat=True),
                            "[^\\x00-\\x7F]", "")


#: The six name profiles, by name.
PROFILES = {
    "upper_compat": lambda c: norm_upper(c, compat=True),
    "upper": norm_upper,
    "tight_hyphen": norm_tight_hyphen,
    "spaced_hyphen": norm_spaced_hyphen,
    "no_punct": norm_no_punct,
    "ascii_lower": norm_ascii_lower,
}


def normalize_name(c, profile: str) -> Column:
    """Join key of ``c`` under ``profile`` (one of :data:`PROFILES`); NULL stays NULL."""
    return PROFILES[profile](c)


def match_key(c) -> Column:
    """Loose key used to match zone spellings across sources.

    ``upper`` folding, then ``,`` and ``-`` deleted and white space collapsed again.
    """
    return trim_ws(F.regexp_replace(F.regexp_replace(norm_upper(c), "[,-]", ""), " +", " "))


def conform_column_name(name: str) -> str:
    """Header text as an identifier: its plain lower-case words joined by ``_``.

    ``%`` reads as ``pct``, accents are dropped, and ``col_`` goes before a leading digit.
    Headers are a handful of names per table, so this runs on the driver.
    """
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    identifier = "_".join(re.findall("[a-z0-9]+", plain.replace("%", "pct")))
    return f"col_{identifier}" if identifier[:1].isdigit() else identifier


def contains_ci(c, *needles: str) -> Column:
    """True when ``c`` contains any of ``needles``, case ignored; NULL is false.

    Compares upper-cased text with upper-cased needles (a plain substring
    search, no regular expression).
    """
    up = F.upper(col_of(c))
    hit = None
    for n in needles:
        cond = up.contains(n.upper())
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))
