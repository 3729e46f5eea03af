import random

import pytest

from coinlens.llm.repeats import document_repeats, shared_passages
from tests.llm.texts import documents, odd_documents, save


def plain_search(texts, least=50):
    """Words of each text that lie in a stretch of ``least`` words another text has too."""
    words = [(t or "").split() for t in texts]
    stretches = [{} for _ in words]
    for i, own in enumerate(words):
        for at in range(len(own) - least + 1):
            stretches[i].setdefault(tuple(own[at:at + least]), []).append(at)
    shared = {}
    for i, own in enumerate(stretches):
        for stretch, places in own.items():
            if any(stretch in other for j, other in enumerate(stretches) if j != i):
                for at in places:
                    shared.setdefault(i, set()).update(range(at, at + least))
    return shared


def found_words(found):
    covered = {}
    for row in found.collect():
        assert row["end"] - row["start"] >= 50 and row["doc_id"] != row["other_doc_id"]
        covered.setdefault(row["doc_id"], set()).update(range(row["start"], row["end"]))
    return covered


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_passages_match_a_plain_search(spark, partitions):
    draw = random.Random(9)

    def prose(n):
        return [str(draw.randrange(10_000)) for _ in range(n)]

    passages = [prose(n) for n in (49, 50, 51, 60, 75, 120, 400)]
    texts = [None, "", " ".join(passages[1])]
    for i in range(60):
        parts = prose(draw.randrange(40)) + passages[i % 7] + prose(draw.randrange(40))
        texts.append(" ".join(parts + (passages[(i + 3) % 7] if i % 4 == 0 else [])))
    texts += texts[10:14]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = found_words(shared_passages(documents(spark, texts)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == plain_search(texts)


def test_one_passage_in_many_documents(spark):
    draw = random.Random(10)
    passage = " ".join(str(draw.randrange(1000)) for _ in range(80))
    texts = [f"{i} {passage} {i}" for i in range(400)] + ["so " * 500]
    found = shared_passages(documents(spark, texts))
    assert found_words(found) == {i: set(range(1, 81)) for i in range(400)}
    assert found.count() < 5 * 400


def assert_equal_words(found, texts):
    for row in found.collect():
        own, other = texts[row["doc_id"]].split(), texts[row["other_doc_id"]].split()
        length = row["end"] - row["start"]
        assert own[row["start"]:row["end"]] == other[row["other_start"]:row["other_start"] + length]


def test_repeated_lines_are_found_to_their_end(spark):
    draw = random.Random(11)

    def prose(n):
        return [str(draw.randrange(10_000)) for _ in range(n)]

    texts = []
    for period in (1, 7, 10, 24, 40):
        line = prose(period)
        texts += [" ".join(prose(30) + (line * 300)[:n] + prose(30)) for n in (300, 300, 120, 55, 49)]
    found = shared_passages(documents(spark, texts))
    assert found_words(found) == plain_search(texts)
    assert_equal_words(found, texts)


def test_common_phrase_does_not_hide_a_longer_passage(spark):
    draw = random.Random(12)

    def prose(n):
        return [str(draw.randrange(10_000)) for _ in range(n)]

    phrase, texts = prose(40), []
    for i in range(300):
        if i % 30 == 0:
            before, after = prose(i // 30 + 1), prose(10)
        # Two documents in thirty share some words around the phrase as well.
        around = (before, after) if i % 30 in (0, 17) else (prose(9), prose(9))
        texts.append(" ".join(prose(20) + around[0] + phrase + around[1] + prose(20)))
    found = shared_passages(documents(spark, texts))
    assert len(plain_search(texts)) == 20
    assert found_words(found) == plain_search(texts)
    assert_equal_words(found, texts)


def test_odd_rows(spark, tmp_path):
    found = document_repeats(spark, save(odd_documents(spark), tmp_path, "documents"))
    assert found_words(found) == {4: set(range(60_000)), 5: set(range(60_000))}


def test_no_rows(spark, tmp_path):
    folder = save(odd_documents(spark).limit(0), tmp_path, "documents")
    assert document_repeats(spark, folder).count() == 0
