import random

import numpy as np

from coinlens.llm import language as module
from coinlens.llm.language import document_languages, language, learn, vectors
from tests.llm.texts import SCHEMA, odd_documents, save

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["ция", "про", "ост"]}


def prose(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark, tmp_path):
    draw = random.Random(6)
    rows = [(i, prose(draw, lang), lang, "web", 0) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    folder = save(spark.createDataFrame(rows, SCHEMA), tmp_path, "documents")
    found = {r["doc_id"]: r for r in document_languages(spark, folder).collect()}
    held_out = [row for row in rows if found[row[0]]["held_out"]]
    right = sum(found[i]["lang_pred"] == lang for i, _, lang, _, _ in held_out)
    assert len(held_out) > 20 and right >= 0.95 * len(held_out)


def test_signs_that_are_no_letters_tell_nothing():
    assert not vectors(["½ ² ①".encode(), b"", b"3.5"]).any()


def test_no_rows(spark, tmp_path):
    assert document_languages(spark, save(odd_documents(spark).limit(0), tmp_path, "documents")).count() == 0


def test_vectors_depend_on_letters_and_their_order_only():
    one, same, turned, none = vectors([b"Abc, abc!", b"ABC   abc", b"cba cba", b"12 -"])
    assert np.allclose(one, same) and one @ turned < 0.5 and not none.any()


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "SAMPLE", 20)
    draw = random.Random(8)
    texts = [prose(draw, "aa") for _ in range(10)]
    rows = [(text, "aa") for text in texts + texts[:1] * 5000]
    names, profiles = learn(spark.createDataFrame(rows, "text string, lang string"))
    every = vectors([text.encode() for text in texts]).sum(0)
    assert names == ["aa"] and np.allclose(profiles[0], every / np.linalg.norm(every), atol=1e-5)


def test_odd_rows(spark, tmp_path):
    found = document_languages(spark, save(odd_documents(spark), tmp_path, "documents"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == 13
    assert {rows[i]["lang_pred"] for i in (1, 2, 3, 7)} == {"und"}
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_nothing_learned(spark):
    names, profiles = learn(spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string"))
    row = spark.range(1).selectExpr("'words' as text").select(language("text", names, profiles)).first()
    assert names == [] and tuple(row[0]) == ("und", 0.0)
