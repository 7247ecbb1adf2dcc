"""The trained models and the token counter, on small made-up texts."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tavola.llm import language_id, quality, toxicity
from tavola.llm.token_counts import token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "eit"]}


def made_up_texts(count, seed=1):
    """Invented texts in two invented languages: (doc_id, text, lang, source)."""
    pick = random.Random(seed)
    for number in range(count):
        lang = pick.choice(sorted(SYLLABLES))
        words = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(pick.randint(20, 60))]
        yield number, " ".join(words), lang, "s"


ODD = [(9001, None, None, None), (9002, "", "aa", "s"), (9003, "123 --- 456", None, "s"), (9004, "ka" * 30_000, "aa", "s")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [*made_up_texts(400), *ODD, ODD[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("clash"))


def test_languages_are_told_apart(documents):
    rows = language_id.document_languages(documents).collect()
    got = {r.doc_id: r for r in rows}
    truth = {number: lang for number, _, lang, _ in made_up_texts(400)}
    held_out = [n for n in truth if got[n].held_out]
    assert len(held_out) > 40
    assert np.mean([got[n].lang_pred == truth[n] for n in held_out]) > 0.95
    assert [got[n].lang_pred for n in (9001, 9002, 9003)] == ["und"] * 3
    assert got[9004].lang_pred == "aa"
    assert len(rows) == documents.count()
    assert all(0 <= r.score <= 1 for r in rows)


def test_recurrent_gradients_match_differences():
    random_state = np.random.default_rng(3)
    data = random_state.integers(1, 5, (6, 3)).astype(np.uint8)
    inputs = random_state.normal(0, 0.5, (256, 4))
    recurrent = random_state.normal(0, 0.5, (4, 2))
    weight = random_state.normal(0, 1, (6, 2, 3)).astype(np.float32)

    def loss(recurrent):
        return float((language_id._run(data, inputs, recurrent)[0][1:] * weight).sum())

    run = language_id._run(data, inputs, recurrent)
    _, grad = language_id._back(data, run, recurrent.astype(np.float32), weight)
    for place in np.ndindex(recurrent.shape):
        moved = recurrent.copy()
        moved[place] += 1e-2
        back = recurrent.copy()
        back[place] -= 1e-2
        assert (loss(moved) - loss(back)) / 2e-2 == pytest.approx(grad[place], abs=2e-2)


def labelled(spark, documents, column, mark):
    """Give a third of the texts a mark word, and the label 1."""
    marked = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    text = F.when(marked & (F.length("text") > 0), F.concat("text", F.lit(f" {mark} "), "text")).otherwise(F.col("text"))
    return documents.withColumn("text", text), documents.select("doc_id", marked.cast("int").alias(column)).distinct()


@pytest.mark.parametrize(("score", "column"), [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_classifiers_find_marked_texts(spark, documents, score, column):
    texts, labels = labelled(spark, documents, column, "grumblewort grumblewort !!")
    rows = score(texts, labels).join(labels, "doc_id").where("doc_id < 9000 and held_out").collect()
    assert np.mean([r.predicted == r[column] for r in rows]) > 0.9
    odd = score(texts, labels).where("doc_id > 9000").collect()
    assert len(odd) == 5
    assert all(0 <= r.score <= 1 for r in odd)


def test_classifiers_without_any_row(spark, documents):
    none, labels = documents.where("false"), documents.where("false").selectExpr("doc_id", "1 AS toxic", "1 AS quality")
    assert toxicity.document_toxicity(none, labels).count() == 0
    assert quality.document_quality(none, labels).count() == 0
    assert language_id.document_languages(none).count() == 0


def test_token_counts_match_the_library(spark):
    pick = random.Random(5)
    pool = [*"  \n\t'''srevlltmdABCxyz0129.,!?-", "é", "ß", "　", "\x85", "😀", "中", "<|endoftext|>", " the", " don't"]
    texts = ["".join(pick.choices(pool, k=pick.randint(0, 40))) for _ in range(2000)] + [None, "", "word " * 20_000, "x" * 5000]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in token_counts(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER).collect()}
    library = Tokenizer.from_file(TOKENIZER)
    for number, text in rows:
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[number].n_tokens, got[number].n_bytes) == (expected, len((text or "").encode())), repr(text)
        assert got[number].over_limit == (expected > 1024)


def test_token_counts_refuse_an_unordered_vocabulary(spark, tmp_path):
    model = json.loads(open(TOKENIZER, encoding="utf-8").read())
    model["model"]["merges"].reverse()
    path = tmp_path / "reversed.json"
    path.write_text(json.dumps(model), encoding="utf-8")
    with pytest.raises(ValueError, match="order of its merges"):
        token_counts(spark.createDataFrame([], "doc_id long, text string"), str(path))


def test_zero_points_come_from_all_labelled_texts(spark):
    """Made-up texts, more and longer ones than a model is trained on; the label follows one word."""
    texts = [("vile " if n % 3 == 0 else "kind ") + "word " * (n % 7) for n in range(300)] + ["vile " + "word " * 3000] * 30
    labels = [int(t.startswith("vile")) for t in texts]
    model = toxicity.train(texts[:40], np.array(labels[:40], np.float32), ["en"] * 40)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    point = toxicity.zero_points(documents, marks, model)[0]
    odds = np.array([r.odds for r in toxicity.measured_texts(documents, model).orderBy("doc_id").collect()])
    truth = np.array(labels) > 0
    assert ((odds > point) != truth).sum() <= min(((odds > cut) != truth).sum() for cut in odds)
