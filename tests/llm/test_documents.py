"""The corpus operators on small made-up documents: against plain versions of each, and on odd rows."""

import hashlib
import inspect
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from surco.llm import (
    decontamination,
    elias_fano,
    encoding,
    fingerprints,
    mixing,
    ngram_model,
    notices,
    quality,
    set_join,
    token_counts,
    token_files,
    toxicity,
)
from surco.llm.words import text_slices
from surco.sources.store import fresh_store_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_key string, runs int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def made_up_texts():
    """Made-up texts: copies, near copies, nothing at all, a single word, a long word and a long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = text(120)
    near = [" ".join(w if i != k else "Changed" for i, w in enumerate(base.split(" "))) for k in range(3, 40, 9)]
    return [base, base, base.upper(), *near, *(text(rng.randint(1, 300)) for _ in range(25)), None, "", " \n\t", "one", "One two",
            "x" * 3000 + " end", text(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", 0, "m", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", "en", "s1", 0, "m", 1)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(spark, docs, width, percent):
    rows = [r for r in docs.select("doc_id", "text").collect()]
    sets = []
    for r in rows:
        w = words(r.text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    expected = Counter((r.doc_id, len(s), least.get(g)) for r, s, g in zip(rows, sets, group))
    found = set_join.similar_documents(docs, fresh_store_root(spark, "test"), width, percent)
    assert Counter(map(tuple, found.collect())) == expected


def test_runs_of_the_same_sets_are_compared_once(spark):
    # Made-up texts: all share a long passage, and each has as many words of its own.
    shared = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(n, f"{shared} " + " ".join(f"own{n}x{i // 2}" for i in range(200))) for n in range(6)], "doc_id long, text string")
    folder = fresh_store_root(spark, "test")
    found = set_join.similar_documents(docs, folder, 2, 30).collect()
    assert {r.component_id for r in found} == {0}
    assert spark.read.parquet(f"{folder}/entries").count() == 6


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("word", "other"))
    rows = [(None, text), (None, text + " end"), (4, text), (3, text + " more"), (3, other), (7, None), (None, other + " a"), (None, "b " + other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(3, text + " more"), (3, other), (7, None)} and len(kept) == 3


def test_mix_keeps_targets_and_limits(spark, docs):
    found = mixing.words_taken(*mixing.mix_sources(docs, fresh_store_root(spark, "test"), block_words=8)).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r.doc_id, len(words(r.text))) for r in docs.collect())
    assert all(r.taken <= 2 * r["size"] for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    for source, target in {r.source: r.target for r in found}.items():
        assert sum(r.taken for r in found if r.source == source) == pytest.approx(target, rel=0.05)


def test_permutation_is_one():
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    for n in (1, 2, 7, 100):
        out = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(1), 3).alias("p")).collect()
        assert sorted(r.p for r in out) == list(range(n))


def test_mixed_documents_hold_the_words_taken(spark, docs):
    mix = mixing.mixed_documents(docs, fresh_store_root(spark, "test"), block_words=8)
    assert mix.columns == docs.columns
    known = {r.doc_id: Counter(words(r.text)) for r in docs.collect()}
    for r in mix.collect():
        assert r.text and not Counter(words(r.text)) - known[r.doc_id]


def test_benchmark_passages_are_found_with_words_replaced(spark, docs):
    passage = [f"word{i}" for i in range(30)]
    changed = [w if i % 7 else "other" for i, w in enumerate(passage)]
    rows = [(900, "Before. " + " ".join(passage).upper() + " after", "en", "s", 0, "", 0),
            (901, "Before " + ", ".join(changed), "en", "s", 0, "", 0), (902, " ".join(passage[:6]), "en", "s", 0, "", 0)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short"), (None, "x " * 20)], "item_id long, text string")
    both = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    found = decontamination.benchmark_overlaps(both, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 1)}
    assert {r.doc_id: (r.first_word, r.n_equal) for r in found} == {900: (1, 30), 901: (2, 24)}
    assert decontamination.without_benchmark(both, benchmark).count() == both.count() - 2


def test_passages_with_every_fourth_word_replaced():
    passage = [f"word{i}" for i in range(40)]
    known = decontamination.passages(pa.table({"item_id": [1], "text": [" ".join(passage)]}))
    changed = " ".join("other" if i % 4 == 3 else w for i, w in enumerate(passage))
    assert decontamination.overlaps(pa.array([changed]), known, 8) == [(0, 1, 0, 39, 30)]


def test_seeds_fit_between_replaced_words_wherever_they_are():
    seeds = [int(s, 2) << at for s in decontamination.SEEDS for at in range(16 - len(s))]
    for kept in range(1 << 15):
        equal = np.array([kept >> at & 1 for at in range(14, -1, -1)], np.bool_)
        if equal.sum() >= 8:
            first, end = decontamination.longest_match(equal)
            assert equal[first:end].sum() < 8 or any(kept & s == s for s in seeds)


def test_fingerprints_tell_parts_shared(spark, docs):
    found = fingerprints.fingerprint_pairs(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    texts = [t or "" for t in made_up_texts()]
    for i, r in enumerate(found):
        text, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (r.doc_id, r.n_chars, r.edited_sha256) == (i, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    long = [r for r in found if r.n_chars > 800 and r.doc_id > 8]
    assert np.mean([r.near_edited for r in long]) > 0.3 > 0.15 > np.mean([r.near_next for r in long])


def test_window_entropies():
    data = np.frombuffer(made_up_texts()[0].encode() + b"a" * 100, np.uint8)
    plain = []
    for i in range(len(data) - 63):
        p = np.unique(data[i : i + 64], return_counts=True)[1] / 64
        plain.append(-(p * np.log2(p)).sum() / 6 * 1000)
    assert np.abs(fingerprints.window_entropies(data) - plain).max() <= 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_plain_sums(spark, docs, order):
    folder = ngram_model.fit_model(docs.where("doc_id % 5 <> 1").select("text"), fresh_store_root(spark, "test"), order)
    found = ngram_model.score_documents(docs, folder).collect()
    texts = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    training = [[*words(r.text), None] for r in docs.where("doc_id % 5 <> 1").collect()]
    single = Counter(w for t in training for w in t)
    start = ("<start>",) * (order - 1)
    runs = lambda t: zip(*([*start, *t][i:] for i in range(order)))
    counts = {order: Counter(r for t in training for r in runs(t))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(r[1:] for r in counts[size + 1])
    totals, kinds, d = Counter(), Counter(), {}
    for size, known in counts.items():
        d[size] = ngram_model.discounts([list(known.values()).count(k) for k in (1, 2, 3, 4)])
        for r, n in known.items():
            totals[r[:-1]] += n
            kinds[r[:-1], min(n, 3)] += 1

    def probability(*run):
        size, before = len(run), run[:-1]
        if not totals[before]:
            return probability(*run[1:])
        shorter = probability(*run[1:]) if before else 1 / (len(single) + 1)
        n = counts[size][run]
        return (n - d[size][min(n, 3)] + sum(d[size][k] * kinds[before, k] for k in (1, 2, 3)) * shorter) / totals[before]

    known = next(r for r in counts[order] if "<start>" not in r)[:-1]
    for before in (start, known):
        assert sum(probability(*before, w) for w in single) + probability(*before, "unseen!") == pytest.approx(1)
    for r in found:
        t = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in single for w in t), sum(single.values()))
        assert r.score == pytest.approx(sum(math.log10(probability(*run)) for run in runs(t)), rel=1e-3)
        base = (sum(single.values()) + 0.5 * (len(single) + 1))
        assert r.base_score == pytest.approx(sum(math.log10((single[w] + 0.5) / base) for w in t))


def test_toxicity_of_misspelt_words():
    """Made-up words: texts with a word of one family have the label; the test has spellings that training lacks."""
    rng = random.Random(1)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(80)]
    text = lambda rude: " ".join(rng.sample(plain, 30) + [f"zorgle{c}" for c in rng.sample(rude, min(1, len(rude)))])
    labels = np.array([i % 3 == 0 for i in range(300)]).astype(int)
    model = toxicity.fit_toxicity(pa.array([text("abc" if y else "") for y in labels]), labels)
    scores = toxicity.toxicity(pa.array([text("xyz" if y else "") for y in labels] + [None, ""]), model)
    assert ((scores[:300] >= 0.3) == labels).mean() > 0.97 and scores[300] == scores[301]
    assert toxicity.toxicity(pa.array(["x"]), toxicity.fit_toxicity(pa.array(["a"]), np.array([0])))[0] < 0.5


def test_quality_grades_are_learnt_in_order(spark, docs):
    """Made-up texts get worse with every second word replaced by marks."""
    rng = random.Random(2)
    grades = np.array([i % 3 for i in range(300)])
    text = lambda g: " ".join("$$#" if rng.random() < (2 - g) * 0.3 else rng.choice(["and", "the", "house", "tree"]) for _ in range(60))
    model = quality.fit_quality(pa.array(list(map(text, grades))), grades)
    assert (np.diff(model.thresholds) > 0).all()
    expected, tail = quality.grade(pa.array(list(map(text, grades))), model, 1)
    assert (np.rint(expected) == grades).mean() > 0.95 and ((tail > 0.5) == (grades >= 1)).mean() > 0.95
    rated = quality.grade_documents(docs, model)
    assert rated.columns == [*docs.columns, "expected_grade", "tail_probability"] and rated.count() == docs.count()
    assert rated.where("text is null or text = ''").where("tail_probability > 0").count() == 0


def test_tokens_are_those_of_the_library(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary())
    known = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r))
    ids = [(i, t, tokenizer.encode(t, add_special_tokens=False).ids) for i, t in known]
    counts = token_counts.count_tokens(docs, vocabulary(), batch_bytes=2000).collect()
    assert Counter(map(tuple, counts)) == Counter((i, len(t.encode()), len(x)) for i, t, x in ids)
    files = token_files.write_token_files(docs, fresh_store_root(spark, "test"), vocabulary(), 1)
    expected, start = [], 0
    for i, _, x in ids:
        expected.append((i, start, len(x) + 1, zlib.crc32(np.array([*x, 1], "<u4").tobytes())))
        start += len(x) + 1
    assert sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda r: r[1]) == expected


def test_elias_fano_round_trip():
    for values in ([], [0], [5, 5, 5], list(range(0, 90_000, 7)), [0, 2**40]):
        code = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
        assert code.values().tolist() == values and [code.select(i) for i in range(len(values))] == values


def test_notices_with_errors(spark):
    text = "Hello. ALL rights; reserved! Licenced under the Apache License, Version 2.0"
    row = notices.scan_notices(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_base, row[0].first_word, row[0].base_labels, row[0].labels) == (1, 1, "reserved", "apache-2.0,reserved")
    assert (row[1].n_words, row[1].first_word, row[1].labels, row[1].score) == (0, None, "", 0)


@pytest.mark.parametrize("line, label", [
    ("Released under the MIT license.", "mit"), ("Licensed under the MIT License", "mit"), ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under the GNU General Public License", "gpl"), ("Released under the GNU GPL", "gpl"), ("Released under the LGPL", "lgpl"),
    ("Licensed under the BSD license", "bsd"), ("Licensed under the Mozilla Public License", "mpl"), ("Released under the MPL 2.0", "mpl"),
    ("All rights reserved", "reserved")])
def test_short_notices_with_one_typo(line, label):
    """The misspelt lines are made up for the test."""
    forms = notices.compiled(tuple(notices.NOTICES.items()), 12)
    labels = lambda text: notices.scan_text(f"Some words. {text} More words", notices.PHRASES, forms)[5]
    assert labels(line) == label
    for at in (2, 11, 15):
        assert labels(line[:at] + "x" + line[at + 1 :]) == label
        assert labels(line[:at] + line[at + 1 :]) == label


def test_other_licenses_have_no_label():
    """License names one letter away from known ones are made up or belong to other licenses."""
    forms = notices.compiled(tuple(notices.NOTICES.items()), 12)
    for line in ("Licensed under the IPL", "Used under it license", "Released under the NPL", "under the PSD license"):
        assert notices.scan_text(f"Some words. {line}. More words", notices.PHRASES, forms)[5] == ""


def test_places_of_phrases_match_plain_search(spark, docs):
    rng = random.Random(8)
    parts = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "CC-BY", "ñ", "x1", "a cc by b"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + [None, "cc by " * 100_000]
    found = notices.scan_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(LOWER))
        places = {i: label for phrase, label in notices.PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted(set(places.values()))) and set(places.values()) <= set(r.labels.split(",")) | {""}


def test_columns_of_any_name_come_through(spark):
    """Made-up documents whose columns are named like the operators' own."""
    rows = [(i, f"word{i} " * 50, "en", "s", 1, f"k{i}", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, mix_key string, row_key long")
    assert sorted(map(tuple, corpus_pipeline.distinct_documents(spark, docs, "").collect())) == rows
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").collect()
    assert mixed and all((r.mix_key, r.row_key) == (f"k{r.doc_id}", r.doc_id) for r in mixed)


def test_empty_tables(spark, empty):
    folder = lambda: fresh_store_root(spark, "test")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert set_join.similar_documents(empty, folder()).count() == 0
    assert mixing.words_taken(*mixing.mix_sources(empty, folder())).count() == 0
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert fingerprints.fingerprint_pairs(empty).count() == 0
    assert ngram_model.score_documents(empty, ngram_model.fit_model(empty.select("text"), folder())).count() == 0
    assert notices.scan_notices(empty).count() == token_counts.count_tokens(empty, vocabulary()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, folder(), vocabulary(), 1)).count() == 0


def test_runs_of_words_need_little_memory_at_a_time():
    # Made-up texts of 8 MB in all.
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(2000)) for i in range(1, 701)])
    tracemalloc.start()
    for _, part in text_slices(texts, set_join.SLICE_BYTES):
        for _ in set_join.run_sets(part, 5):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 7 << 20 and peak < 32 << 20


def test_texts_are_encoded_with_little_memory():
    # Made-up texts of 8 MB in all.
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(2000)) for i in range(1, 701)])
    encoder = encoding.TextEncoder(encoding.read_definition(vocabulary()))
    size = inspect.signature(token_files.write_token_files).parameters["batch_bytes"].default
    tracemalloc.start()
    for _, part in text_slices(texts, size):
        encoder.encode(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 7 << 20 and peak < 96 << 20
