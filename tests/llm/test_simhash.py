import random

import pytest
import xxhash
from pyspark.sql import functions as F

from coinlens.llm import components as components_module, simhash
from coinlens.llm.components import components
from coinlens.llm.simhash import document_near_duplicates, fingerprint, links, near_duplicates, one_of_each
from coinlens.llm.staging import staged
from tests.llm.texts import documents, odd_documents, save


def plain_fingerprint(text):
    words = (text or "").lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(prints, max_bits):
    """Smallest reachable id, by merging labels until nothing changes."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_a_plain_count(spark):
    texts = ["one two three four five", "a b", "A b", "x", "", None, "ja nein " * 40, "é ü ö ß"]
    found = documents(spark, texts).select(fingerprint("text").alias("fp")).collect()
    assert [r["fp"] for r in found] == [signed(plain_fingerprint(t)) for t in texts]


@pytest.mark.parametrize("max_bits", [1, 2, 3, 6])
def test_links_find_every_close_pair(spark, max_bits):
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(15)}
    for base in list(prints):
        for flips in range(1, 9):
            prints.add(base ^ sum(1 << b for b in draw.sample(range(64), flips)))
    prints = dict(enumerate(sorted(prints)))
    entries = spark.createDataFrame([(i, signed(fp)) for i, fp in prints.items()], "id long, fp long")
    found = {tuple(sorted(r)) for r in links(entries, max_bits).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b
                     and (prints[a] ^ prints[b]).bit_count() <= max_bits}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = components(spark.createDataFrame(chain + star + [(5, 5), (300, 2)], "a long, b long"))
    expected = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)} | {300: 2}
    assert {r["id"]: r["component"] for r in found.collect()} == expected


def test_classes_match_a_plain_search(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(12):
        words = [str(draw.randrange(1000)) for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = "new"
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    found = near_duplicates(documents(spark, texts))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == plain_classes(prints, 3)


def test_the_driver_holds_no_side_of_a_join(spark, monkeypatch):
    plans = []

    def planned(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, job)

    for module in (simhash, components_module):
        monkeypatch.setattr(module, "staged", planned)
    # Made-up fingerprints in a chain, each one bit from the next.
    monkeypatch.setattr(simhash, "fingerprint", lambda column, width: F.col(column).cast("long"))
    docs = spark.range(40).select(F.col("id").alias("doc_id"),
                                  F.expr("shiftleft(1L, int(id)) - 1").cast("string").alias("text"))
    kept = one_of_each(docs, max_bits=1)
    planned(kept, "test-simhash")
    assert [r["doc_id"] for r in kept.collect()] == [0]
    assert len(plans) > 8 and not any("Broadcast" in plan for plan in plans)
    assert max(plan.count("HashAggregate") for plan in plans[:-1]) <= 8


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: 5 and 9 are linked only by way of a row without an id.
    rows = [(5, 0b0), (None, 0b111), (9, 0b111111), (9, 0b111111), (None, 1 << 40 | 1 << 50),
            (None, 1 << 40), (3, -1)]
    monkeypatch.setattr(simhash, "fingerprint", lambda column, width: F.col(column).cast("long"))
    docs = spark.createDataFrame([(i, str(fp)) for i, fp in rows], "doc_id long, text string")
    found = near_duplicates(docs)
    assert {(r["fingerprint"], r["component_id"]) for r in found.collect()} == {
        (0, 5), (0b111, 5), (0b111111, 5), (1 << 40 | 1 << 50, 5), (1 << 40, 5), (-1, 3)}
    assert sorted(r["doc_id"] for r in one_of_each(docs).collect()) == [3, 5]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 1, 2, 3), (2, "a b c", 1, 2, 3)],
                                 "doc_id long, text string, _id int, hash int, row int")
    assert one_of_each(docs).collect() == docs.limit(1).collect()


def test_one_row_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and kept.subtract(docs).count() == 0
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8, 9, 10]


def test_odd_rows(spark, tmp_path):
    found = document_near_duplicates(spark, save(odd_documents(spark), tmp_path, "documents"))
    rows = found.collect()
    assert len(rows) == 13
    classes = {r["doc_id"]: r["component_id"] for r in rows}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[5] == 4
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (1, 2, 3)} == {"0" * 16}


def test_no_rows(spark, tmp_path):
    folder = save(odd_documents(spark).limit(0), tmp_path, "documents")
    assert document_near_duplicates(spark, folder).count() == 0
