"""The stages from raw documents to a training mix, each on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "eit"]}
ITEM = "which of these twelve invented words stands in the middle of this line"


def sentence(pick, lang, count=60):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(2, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder with one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts):
    """Rows of (doc_id, text, lang), and a column whose name the stages use themselves."""
    rows = [(n, text, lang, "s", len(text or ""), "clash") for n, text, lang in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string")


def test_texts_without_a_language_go_and_mixed_ones_stay(spark, folder):
    pick = random.Random(1)
    texts = [(n, sentence(pick, lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(500, f"{sentence(pick, 'aa')} {sentence(pick, 'bb')}", "aa"), (501, sentence(pick, "bb"), None), (502, None, "aa"), (503, "", "aa"), (504, "12 - 3", "aa")]
    docs = documents(spark, [*texts, *odd, (None, sentence(pick, "aa"), "aa"), texts[0]])
    kept = stages.known_languages(spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    got = kept.collect()
    assert sorted((r.doc_id for r in got if r.doc_id is not None)) == [0, *range(120), 500, 501]
    assert len(got) == 124
    assert next(r.lang for r in got if r.doc_id == 501) == "bb"


def test_the_named_language_replaces_a_wrong_label(spark, folder):
    pick = random.Random(3)
    texts = [(n, sentence(pick, lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    docs = documents(spark, [*texts, (500, sentence(pick, "bb"), "aa")])
    assert stages.known_languages(spark, docs, folder).where("doc_id = 500").first().lang == "bb"


def test_texts_stay_when_no_language_is_labelled(spark, folder):
    docs = documents(spark, [(1, "some text", None), (2, "12 - 3", None), (3, None, None)])
    assert [(r.doc_id, r.lang) for r in stages.known_languages(spark, docs, folder).collect()] == [(1, None)]


def test_one_document_of_each_group_stays(spark, folder):
    pick = random.Random(2)
    first, other, third = (sentence(pick, "aa", 100) for _ in range(3))
    changed = f"{first} and one"
    docs = documents(spark, [(3, first, "aa"), (1, changed, "aa"), (2, other, "aa"), (2, other, "aa"), (2, third, "aa"), (7, None, None), (8, "", None)])
    kept = stages.one_of_each_group(spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    got = sorted((r.doc_id, r.text or "") for r in kept.collect())
    assert got == sorted([(1, changed), (2, other), (2, third), (7, ""), (8, "")])


def test_documents_with_benchmark_text_go(spark, folder):
    docs = documents(spark, [(1, f"so: {ITEM}", "aa"), (1, "a clean text", "aa"), (2, "clean", "aa"), (2, "clean", "aa"), (3, None, None), (None, "clean too", "aa")])
    got = stages.without_benchmark_text(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == [(0, "clean too"), (1, "a clean text"), (2, "clean"), (2, "clean"), (3, "")]


def test_short_benchmark_items_need_a_large_share_of_the_document(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, "paris")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, "we went to paris in the spring", "aa"), (2, "Paris!", "aa"), (3, f"{ITEM} {'and more ' * 50}", "aa")])
    assert [r.doc_id for r in stages.without_benchmark_text(spark, docs, str(tmp_path)).collect()] == [1]


def test_personal_data_is_masked(spark, folder):
    """The address is made up for the test."""
    docs = documents(spark, [(1, "to jo@mail.example.com", "aa"), (1, "to no one", "aa"), (2, None, None), (3, "x jo@mail.example.com", "aa"), (3, "x jo@mail.example.com", "aa")])
    got = stages.without_personal_data(spark, docs, folder).collect()
    assert sorted((r.doc_id, r.text or "", r.n_chars or 0, r.spans) for r in got) == [
        (1, "to [EMAIL]", 10, "clash"), (1, "to no one", 9, "clash"), (2, "", 0, "clash"), (3, "x [EMAIL]", 9, "clash"), (3, "x [EMAIL]", 9, "clash"),
    ]


def test_stages_take_empty_tables(spark, folder):
    docs = documents(spark, [])
    for _, stage in stages.STAGES:
        assert stage(spark, docs, folder).count() == 0
