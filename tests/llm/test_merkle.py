"""Manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from placestats.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(leaves):
    """The root over ``leaves`` and each leaf's siblings, left to right and upwards."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            path += level[i // 2 * 2: i] + level[i + 1: i // 2 * 2 + 2]
        level = [sha("".join(level[i: i + 2])) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0] if level else None, paths


def expected(rows):
    """{(group, key, digest): (group's root, root, digest of siblings)}"""
    groups = {}
    for group, key, digest in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((group, key, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: brute_force([r[2] for r in groups[g]]) for g in order}
    root, tops = brute_force([trees[g][0] for g in order])
    return sorted(((*row, trees[g][0], root, sha("".join(path + top))) for g, top in zip(order, tops)
                   for row, path in zip(groups[g], trees[g][1])), key=str)


def proofs(spark, scratch, rows, step=10):
    table = spark.createDataFrame(rows, "lang string, id long, digest string").repartition(5)
    merkle.write_manifest(table, f"{scratch}/manifest", "lang", "id", step=step)
    return merkle.read_proofs(spark, f"{scratch}/manifest", step)


@pytest.mark.parametrize("step", [2, 10])
def test_manifest_matches_plain_tree(spark, scratch, step):
    sizes = {None: 3, "": 1, "b": 37, "B": 64, "é": 2, "z": 1}
    rows = [(lang, i * 7 % 41, sha(f"{lang}{i}")) for lang, n in sizes.items() for i in range(n)]
    rows += [("b", None, sha("no key")), rows[9], rows[9]]
    found = proofs(spark, scratch, rows, step).withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).withColumn(
        "siblings", merkle.proof_digest(F.col("path"))).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted(((r.lang, r.id, r.digest, r.group_root, r.root, r.siblings) for r in found), key=str) == expected(rows)


def test_altered_rows_do_not_fold_to_the_root(spark, scratch):
    found = proofs(spark, scratch, [("a", i, sha(str(i))) for i in range(9)])
    altered = found.select((merkle.fold(F.sha2(F.col("digest"), 256), F.col("path")) == F.col("root")).alias("same"))
    assert [r.same for r in altered.collect()] == [False] * 9


def test_small_manifests(spark, scratch):
    assert proofs(spark, scratch / "none", []).count() == 0
    row = proofs(spark, scratch / "one", [("a", 1, sha("x"))]).first()
    assert (row.path, row.group_root, row.root) == ([], sha("x"), sha("x"))


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "", "é\n")], "a long, b string, c string, d string")
    assert row.select(merkle.row_digest(*map(F.col, "abcd"))).first()[0] == sha("2:12-0:3:é\n")


def test_columns_named_like_those_of_a_proof(spark, scratch):
    # Made-up columns: those of the manifest's own tables stay, those of a proof are replaced.
    given = spark.createDataFrame([("x" * i, i, sha(str(i)), "t", 7, 8) for i in (1, 1, 2)],
                                  "path string, root long, hash string, tree string, position int, row int")
    merkle.write_manifest(given.withColumn("key", F.col("root")), f"{scratch}/m", "tree", "key", digest="hash")
    found = merkle.read_proofs(spark, f"{scratch}/m").collect()
    assert sorted((r.hash, r.tree, r.position, r.row) for r in found) == sorted((sha(str(i)), "t", 7, 8) for i in (1, 1, 2))
    assert len({r.root for r in found}) == 1 and all(len(r.path) == 2 for r in found)
