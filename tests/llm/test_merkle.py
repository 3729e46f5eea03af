import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coinlens.llm.merkle import folded, manifest, proof_hash, row_hash
from tests.llm.texts import SCHEMA, odd_documents


def plain_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """The root of a list of hashes, and for each of them its siblings from the leaf up."""
    paths = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    paths[leaf] += [leaves[other] for other in run if other != node]
        below = [sum((below[node] for node in run), []) for run in runs]
        leaves = [plain_hash(*[leaves[node] for node in run]) for run in runs]
    return leaves[0], paths


def plain_manifest(rows):
    """Sorted (leaf, subroot, root, hash of the proof)."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0], plain_leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(leaves := [x[-1] for x in sorted(sources[n])], *plain_tree(leaves)) for n in names]
    root, upper = plain_tree([tree[1] for tree in trees])
    return sorted((leaf, subroot, root, plain_hash(*path, *above))
                  for (leaves, subroot, paths), above in zip(trees, upper)
                  for leaf, path in zip(leaves, paths))


def found_manifest(docs):
    leaves = docs.select("doc_id", "source", row_hash(*map(F.col, docs.columns)).alias("leaf"))
    return manifest(leaves)


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 1, 28], [730, 81, 5, 4, 1], [10] * 10])
def test_matches_a_plain_tree(spark, sizes):
    rows = [(100 * i - 7 * s, f"text {i}", "en", "é" * s + "Z", i)
            for s, size in enumerate(sizes) for i in range(size)]
    found = found_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(found.select("leaf", "subroot", "root", proof_hash()).collect()) == \
        plain_manifest(rows)
    assert found.where(folded("leaf") != F.col("root")).count() == 0


def test_only_changed_rows_fail(spark):
    rows = [(i, f"text {i}", None, None, i) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    now = F.replace("text", F.lit("4"), F.lit("5"))
    leaves = docs.select("doc_id", "source", row_hash(F.col("doc_id"), F.col("text")).alias("leaf"),
                         row_hash(F.col("doc_id"), now).alias("now"))
    failed = manifest(leaves).where(folded("now") != F.col("root"))
    assert {r["doc_id"] for r in failed.collect()} == {i for i in range(50) if "4" in str(i)}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = found_manifest(docs)
    assert sorted(found.select("leaf", "subroot", "root", proof_hash()).collect()) == \
        plain_manifest([tuple(r) for r in docs.collect()])


def test_further_columns_stay(spark):
    docs = spark.createDataFrame([(1, None, "x", 2, 3, 4)],
                                 "doc_id long, source string, leaf string, tree int, place int, hash int")
    assert manifest(docs).drop("subroot", "root", "path").collect() == docs.collect()


def test_no_rows(spark):
    assert found_manifest(odd_documents(spark).limit(0)).count() == 0
