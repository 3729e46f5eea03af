import pytest

from coinlens.llm.mixing import document_mix, draws, mix, targets
from tests.llm.texts import documents, odd_documents, save


def plain_targets(sizes):
    """Shares by weight, resharing what sources beyond three times their size leave over."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while True:
        share = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        over = {n for n in free if share[n] > 3 * sizes[n]}
        if not over:
            return target | share
        target |= {n: 3 * sizes[n] for n in over}
        left -= sum(3 * sizes[n] for n in over)
        free -= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "c": 10, "d": 90, None: 5, "é": 0, "Z": 40},
    {"only": 7}, {"a": 0, "b": 50}, {None: 3, "": 9},
])
def test_targets(spark, sizes):
    found = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(plain_targets(sizes))


def test_words_taken_come_near_the_targets(spark, tmp_path):
    rows = documents(spark, ["one two three four"] * 4000, source="a").union(
        documents(spark, ["one two"] * 1000, source="b"))
    folder = save(rows.withColumn("doc_id", rows.doc_id + (rows.source == "b").cast("int") * 4000),
                  tmp_path, "documents")
    found = document_mix(spark, folder)
    sums = found.groupBy("source_size", "target").sum("taken").collect()
    for row in sums:
        assert row["sum(taken)"] == pytest.approx(row["target"], rel=0.1)
    assert found.where("taken > 3 * size").count() == 0
    assert sorted(found.collect()) == sorted(document_mix(spark, folder).collect())


def test_mix_repeats_rows_and_keeps_their_columns(spark):
    rows = documents(spark, ["a b c"] * 5, source="small").union(
        documents(spark, ["a " * 100], source="big"))
    found = mix(rows)
    assert found.columns == rows.columns
    assert found.where("source = 'small'").count() == 15


def test_repeated_rows_draw_by_themselves(spark):
    same = documents(spark, ["one two three four"]).selectExpr("*", "explode(sequence(1, 1000)) as n").drop("n")
    docs = same.union(documents(spark, ["x " * 4000], source="zoo"))
    found = draws(docs).where("size = 4")
    assert found.selectExpr("sum(size * copies) / max(target)").first()[0] == pytest.approx(1, rel=0.1)
    assert mix(docs).where("source = 'web'").count() == found.selectExpr("sum(copies)").first()[0]


def test_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    assert document_mix(spark, save(docs, tmp_path, "documents")).count() == 13
    assert mix(docs).select(docs.columns).subtract(docs).count() == 0


def test_no_rows(spark, tmp_path):
    docs = odd_documents(spark).limit(0)
    assert document_mix(spark, save(docs, tmp_path, "documents")).count() == 0
    assert mix(docs).count() == 0
