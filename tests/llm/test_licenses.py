import re

import pytest

from coinlens.llm.licenses import NAMES, document_licenses, evaluate, licenses
from tests.llm.texts import documents, odd_documents, save

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    places = [(i, label) for phrase, label in NAMES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


@pytest.mark.parametrize("expression, names, permissive", [
    (b"MIT", {"mit"}, True),
    (b"GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, False),
    (b"MIT OR GPL-3.0-only AND BSD-3-Clause", {"mit", "gpl", "bsd"}, True),
    (b"(MIT OR GPL-3.0-only) AND LGPL-2.1-only", {"mit", "gpl", "lgpl"}, False),
    (b"MIT AND (Apache-2.0 OR", {"mit", "apache"}, True),
    (b"Apache-2.0 */ GPL", {"apache"}, True),
    (b"Apache-2.0 text follows", {"apache"}, True),
    (b"Apache-2.0\nand GPL-3.0-only", {"apache"}, True),
    (b"CC-BY-NC-4.0", {"cc-by"}, False),
    (b"MIT and more text", {"mit"}, True),
    (b"GPL-2.0+ with pleasure", {"gpl"}, False),
    (b"LicenseRef-Own-Terms OR Zlib", {"licenseref-own-terms", "zlib"}, True),
])
def test_expressions(expression, names, permissive):
    assert evaluate(expression) == (names, permissive)


@pytest.mark.parametrize("nothing", [b"", b"AND MIT", b")", b"(", b"*/", b"see file", b"(see MIT)", b"mitigation"])
def test_no_expression(nothing):
    assert evaluate(nothing) is None


def test_names_match_a_plain_search(spark):
    texts = ["MIT License, mit license; the MIT-License!", "under CC BY-NC and the Apache\nLicense",
             "gnu general public license" * 2, "GNU General Public License MIT license", "mit licenses",
             "é mit license é", None, ""]
    found = documents(spark, texts).select("doc_id", licenses("text").alias("f")).orderBy("doc_id")
    assert [tuple(r["f"])[:5] for r in found.collect()] == [plain_search(t) for t in texts]


def test_tags_and_notices_add_labels(spark):
    texts = ["// SPDX-License-Identifier: MIT OR GPL-2.0-only\nMozilla Public License", "nothing"]
    first, second = documents(spark, texts).select(licenses("text").alias("f")).select("f.*").collect()
    assert (first["labels"], first["base_labels"], first["score"]) == ("gpl,mit,mpl", "", 1.0)
    assert first["permissive"] and second["labels"] == "" and second["score"] == 0


def test_odd_rows(spark, tmp_path):
    found = document_licenses(spark, save(odd_documents(spark), tmp_path, "documents"))
    assert found.count() == 13
    assert found.where("n_words = 60000 and n_base = 0").count() == 2


def test_no_rows(spark, tmp_path):
    folder = save(odd_documents(spark).limit(0), tmp_path, "documents")
    assert document_licenses(spark, folder).count() == 0
