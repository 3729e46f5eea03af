import random

import corpus_pipeline
from tests.llm.texts import SCHEMA, odd_documents, save


def test_each_decision_takes_effect(spark, tmp_path):
    draw = random.Random(8)

    def prose():
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(200))

    passage = prose()
    good, leaked = [prose() for _ in range(8)], f"{prose()} {' '.join(passage.split()[:30])}"
    # The password is made up for the test.
    texts = [*good, good[0], good[1].upper(), leaked, f"{prose()} password=notarealsecret", "short"]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    save(spark.createDataFrame(rows, SCHEMA), tmp_path, "documents")
    save(spark.createDataFrame([(1, passage)], "item_id long, text string"), tmp_path, "benchmark")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(8), 11}
    assert "notarealsecret" not in found[11]
    assert all(found[i] == texts[i] for i in range(8))


def test_odd_and_no_rows(spark, tmp_path):
    items = spark.createDataFrame([(1, "the same row")], "item_id long, text string")
    folder = save(items, tmp_path, "benchmark")
    for docs in (odd_documents(spark).selectExpr("*", "1 as n_words", "2 as row", "'x' as found"),
                 odd_documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
            assert kept.count() <= 3 * docs.count()
