"""Language shares of made-up texts: whole ones, mixed ones and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from surco.llm.languages import fit_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "ko", "tik", "mau"], "bb": ["sch", "ein", "ung", "wo"], "cc": ["ção", "lhe", "ndo", "ui"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, lang, 60), lang, "") for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    return fit_languages(spark.createDataFrame([*rows, (1, None, "aa", ""), (2, "text", None, ""), (3, "", "bb", "")], SCHEMA))


def test_new_texts_get_their_language(spark, model):
    rng = random.Random(5)
    rows = [(i, made_up(rng, lang, rng.randint(3, 80)), lang, "") for i, lang in enumerate(["aa", "bb", "cc"] * 50)]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {r[0]: r[2] for r in rows}


def test_shares_of_mixed_texts(spark, model):
    rng = random.Random(6)
    text = f"{made_up(rng, 'aa', 60)} {made_up(rng, 'cc', 30)}"
    row = identify_languages(spark.createDataFrame([(1, text, None, "")], SCHEMA), model).first()
    assert (row.lang_pred, [s.lang for s in row.languages]) == ("aa", ["aa", "cc"])
    assert row.score == pytest.approx(2 / 3, abs=0.05) and sum(s.share for s in row.languages) == pytest.approx(1)


def test_odd_rows_and_tables(spark, model):
    rows = [(1, None), (1, ""), (1, "12 .. 3"), (None, "KA kokoma"), (2, "ñ"), (3, "ein" * 50_000)]
    docs = spark.createDataFrame([(*r, None, "") for r in rows], SCHEMA)
    found = sorted(((r.doc_id or 0, r.lang_pred, r.score) for r in identify_languages(docs, model).collect()))
    assert found[:4] == [(0, "aa", 1.0), *[(1, "und", 0.0)] * 3] and found[4][1] in SYLLABLES and found[5] == (3, "bb", 1.0)
    nothing = fit_languages(docs.where(F.lit(False)))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.where(F.lit(False)), model).count() == 0
