import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlens.llm import packing
from coinlens.llm.packing import packed, packed_documents, sequences
from tests.llm.texts import documents, odd_documents, save


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, pieces, path, length):
    """Every id lies in one piece, and every sequence is filled without gaps or padding."""
    tokenizer = Tokenizer.from_file(path)
    want = sorted(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
                  for r in docs.collect())
    found, filled = defaultdict(dict), defaultdict(dict)
    for p in pieces.collect():
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        found[p["doc_id"], p["doc_tokens"]][p["start"]] = ids
        filled[p["sequence_id"]][p["offset"]] = len(ids)
    joined = [sum((part for _, part in sorted(parts.items())), []) for parts in found.values()]
    assert sorted(joined) == want
    for parts in filled.values():
        end = 0
        for offset, size in sorted(parts.items()):
            assert offset == end
            end += size
        assert end <= length and end.bit_count() == 1
    return filled


@pytest.mark.parametrize("most_open", [4096, 5])
def test_every_token_lies_in_one_place(spark, path, monkeypatch, most_open):
    chance = random.Random(1)
    texts = [" ".join(chance.choice(["Wörter", "isn't", "a", "2024,", "ok"])
                      for _ in range(int(chance.paretovariate(0.7)) % 900)) for _ in range(300)]
    docs = documents(spark, texts).coalesce(1)
    monkeypatch.setattr(packing, "MOST_OPEN", most_open)
    pieces = packed(docs, path, 256)
    filled = check(docs, pieces, path, 256)
    assert sum(sum(p.values()) < 256 for p in filled.values()) <= 8
    whole = sequences(pieces)
    assert whole.where("octet_length(ids) != 4 * length").count() == 0
    assert whole.count() == len(filled)


def test_most_documents_stay_whole(spark, path):
    docs = documents(spark, [f"word {'a ' * (i * 37 % 101)}" for i in range(3000)]).coalesce(1)
    pieces = packed(docs, path, 128)
    assert pieces.count() < 1.05 * 3000


def test_a_word_has_the_ids_it_has_in_a_text(path):
    tokenizer = Tokenizer.from_file(path)
    text = ("Ångström's Ångström ΟΔΟΣ İstanbul ﬁne naïve space x y we'll 'tis 12٣4 "
            "a<|endoftext|>b <|END|> 日本語。 é́ ́ 🙂🙂 \x00\x1c -- d'd'd'm \x85 end")
    words = packing._words(tokenizer.to_str())
    ids = b"".join(words[w] for w in text.encode().split())
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(
        text, add_special_tokens=False).ids


def test_odd_rows(spark, path, tmp_path):
    docs = odd_documents(spark)
    found = packed_documents(spark, save(docs, tmp_path, "documents"))
    assert found.where("doc_tokens = 1").count() == 4
    ids = found.where("doc_id = 8").select("ids_crc32", "doc_tokens").distinct()
    assert ids.count() == 1
    sums = found.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"))
    assert sums.where("n % doc_tokens != 0").count() == 0


def test_no_rows(spark, path):
    assert packed(odd_documents(spark).limit(0), path).count() == 0
