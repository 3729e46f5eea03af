import random
import re

import pytest

from coinlens.llm import decontaminate
from coinlens.llm.decontaminate import clean, contamination, document_contamination
from tests.llm.texts import documents, odd_documents, save

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [200_000, 7])
def test_passages_match_a_plain_search(spark, monkeypatch, block):
    """Few different words make partial and overlapping matches frequent."""
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices("aBcd", k=k))) for i, k in
             enumerate([1, 3, 4, 5, 7, 9, 10, 11, 12, 14, 20, 20, 30])]
    items += [(20, items[8][1]), (21, ""), (22, None), (None, "null item of ten words one two three four")]
    texts = [None, "", "a", "x y"]
    for _ in range(40):
        parts = [" ".join(draw.choices(["a", "b", "C", "d", "x"], k=draw.randrange(30)))]
        for _, passage in draw.sample(items[:-3], 2):
            cut = (passage or "").split()
            at = draw.randrange(3)
            parts += [", ".join(cut[at:]), " ".join(draw.choices("axyz", k=draw.randrange(4)))]
        texts.append("! ".join(parts))
    found = contamination(documents(spark, texts),
                          spark.createDataFrame(items, "item_id long, text string"))
    known = [(i, t) for i, t in items if i is not None]
    assert [tuple(r)[1:4] for r in found.orderBy("doc_id").collect()] == [
        plain_search(t, known) for t in texts]


def test_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    save(docs, tmp_path, "documents")
    items = spark.createDataFrame([(1, "the same row"), (1, "the same row")], "item_id long, text string")
    found = document_contamination(spark, save(items, tmp_path, "benchmark"))
    assert found.count() == 13
    assert [(r["doc_id"], r["n_hit"]) for r in found.where("contaminated").collect()] == [(8, 3)] * 2
    kept = clean(docs, items)
    assert kept.columns == docs.columns and kept.count() == 11


def test_no_rows(spark, tmp_path):
    docs = odd_documents(spark)
    save(docs, tmp_path, "documents")
    items = spark.createDataFrame([], "item_id long, text string")
    assert document_contamination(spark, save(items, tmp_path, "benchmark")).where(
        "contaminated").count() == 0
    assert contamination(docs.limit(0), items).count() == 0
