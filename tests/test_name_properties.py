"""Laws of the name profiles on generated spellings."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltmap.functions.text import PROFILES, normalize_name
from voltmap.plans.geography import name_keys

# Letters with and without accents, spaces of several kinds and the punctuation in names.
ALPHABET = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
            "áéíóúüñçàèìòùâêîôûÁÉÍÓÚÜÑÇÀÈÌÒÙÂÊÎÔÛ" "  \t,-.'")
ALLOWED = {"upper_compat": r"[A-Z ,\-.']*", "upper": r"[A-Z ,\-.']*", "tight_hyphen": r"[A-Z ,\-.']*",
           "spaced_hyphen": r"[A-Z \-.']*", "no_punct": r"[A-Z .']*", "ascii_lower": r"[a-z \t,\-.']*"}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=200, max_size=200))
def test_profiles_on_generated_names(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = df.select("n", *[normalize_name("n", p).alias(p) for p in PROFILES],
                     *[normalize_name(F.upper("n"), p).alias(f"{p}_loud") for p in PROFILES])
    for row in keys.collect():
        for p, allowed in ALLOWED.items():
            assert re.fullmatch(allowed, row[p]), (p, row["n"], row[p])
            assert row[p] == row[f"{p}_loud"], (p, row["n"])  # case never matters
            if p != "ascii_lower":
                assert row[p] == row[p].strip() and "  " not in row[p]
        spaced = re.sub("[,-]", " - ", row["upper"])
        assert row["spaced_hyphen"] == " ".join(spaced.split())
        assert " -" not in row["tight_hyphen"] and "- " not in row["tight_hyphen"]


def test_every_character_is_decomposed_and_stable(spark):
    blocks = [range(0x20, 0xAC00), range(0xF900, 0xFFFE), range(0x1D400, 0x1D800), range(0x1F100, 0x1F300)]
    names = [f"a{chr(code)}b" for block in blocks for code in block]
    df = spark.createDataFrame([(n,) for n in names], "nombre string").selectExpr("nombre", "nombre AS nomdis", "'1' AS cod_bar")
    for name, plain in df.select("nombre", normalize_name("nombre", "ascii_lower")).collect():
        expected = unicodedata.normalize("NFKD", name.lower()).encode("ascii", "ignore").decode()
        assert plain == expected, (name, plain)
    keys = name_keys(df)
    for p in PROFILES:
        key = f"{p}_barrio"
        again = name_keys(keys.selectExpr(f"{key} AS nombre", f"{key} AS nomdis", "'1' AS cod_bar")).select(key)
        assert again.exceptAll(keys.select(key)).isEmpty(), p
