import random
import re

from coinlens.llm.quality import accepted, document_quality, judge, limits, measure_documents
from tests.llm.texts import documents, odd_documents, save

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measure(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again,
            len(repeated))


def test_counts_match_a_plain_search(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["a ", "b ", "é\n", "a b é ", "\n", "\t", "#|", "\x1c", " "], k=k))
             for k in range(120)] + [None, ""]
    found = measure_documents(documents(spark, texts)).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r) for r in found.collect()] == [plain_measure(t) for t in texts]


def judged_rows(rows):
    measured = measure_documents(rows)
    return judge(measured, limits(measured))


def prose(draw, words=80):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(words))


def test_limits_follow_the_source(spark):
    """Tables full of bars are normal in one source and odd in the other."""
    draw = random.Random(2)
    texts = {"prose": [prose(draw) for _ in range(300)],
             "tables": [prose(draw).replace(" ", " | ") for _ in range(300)]}
    odd = prose(draw).replace(" ", " | ")
    rows = documents(spark, texts["prose"] + [odd], source="prose").union(
        documents(spark, texts["tables"], source="tables"))
    judged = judged_rows(rows)
    assert judged.where("source = 'tables' and not kept").count() == 0
    assert [r["doc_id"] for r in judged.where("source = 'prose' and not kept").collect()] == [300]


def test_odd_documents_of_small_groups_are_rejected(spark):
    draw = random.Random(3)
    rows = documents(spark, [prose(draw) for _ in range(300)]).union(
        documents(spark, [prose(draw), prose(draw).replace(" ", " # ")], source="small"))
    judged = judged_rows(rows).where("source = 'small'").orderBy("doc_id")
    assert [r["kept"] for r in judged.collect()] == [True, False]


def test_rare_languages_are_judged_by_their_own_texts(spark):
    draw = random.Random(4)
    long_words = [" ".join("".join(draw.choices("abcdefgh", k=25)) for _ in range(80)) for _ in range(3)]
    rows = documents(spark, [prose(draw) for _ in range(300)]).union(
        documents(spark, long_words, lang="rare"))
    assert judged_rows(rows).where("lang = 'rare' and kept").count() == 3


def test_accepted_rows_keep_their_columns(spark):
    draw = random.Random(7)
    rows = documents(spark, [prose(draw), "too short"]).selectExpr("*", "7 as n_words", "1 as kept")
    kept = accepted(rows)
    assert kept.columns == rows.columns and kept.collect() == rows.where("doc_id = 0").collect()


def test_odd_rows(spark, tmp_path):
    found = document_quality(spark, save(odd_documents(spark), tmp_path, "documents"))
    assert found.count() == 13
    assert found.where("kept is null or base_failed is null").count() == 0
    assert found.where("n_words < 50 and kept").count() == 0


def test_no_rows(spark, tmp_path):
    folder = save(odd_documents(spark).limit(0), tmp_path, "documents")
    assert document_quality(spark, folder).count() == 0
