"""The manifest against trees hashed level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from weekcohort.llm import jobs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, now string, node string, tree int, at int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over ``nodes``, and what stands before and after each one's ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def test_proofs_of_every_row(spark):
    draw, rows = random.Random(3), []
    # sizes around the powers of three and the size of a stored group
    for source, size in {None: 5, "": 81, "B": 2, "a": 1, "b": 82, "é": 243, "z": 300}.items():
        for _ in range(size):
            text = draw.choice([None, "", "one\ntwo", "é🙂\n", "three"])
            now = text and draw.choice([text, text.replace("\n", "")])
            rows.append((draw.randrange(200), source, draw.choice([None, "en"]), None if text is None else len(text), text, now, "n", 1, 2))
    rows += [(None, "a", None, None, None, None, None, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), leaf(*row[:4], row[5])))
    tops, wanted = [], []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(sources[source])
        top, paths = grown([entry[2] for entry in leaves])
        tops.append(top)
        wanted.append((leaves, paths))
    root, above = grown(tops)
    expected = []
    for top, (leaves, paths), upper in zip(tops, wanted, above):
        for (known, doc_id, own, now), path in zip(leaves, paths):
            folded = now
            for before, after in path + upper:
                folded = sha(before, folded, after)
            proof = sha(*[part for level in path + upper for part in level])
            expected.append((doc_id if known else None, own, top, root, proof, folded, folded == root))
    found = [tuple(row) for row in jobs.manifest_check(docs, "now").collect()]

    def without_order_of_copies(results: list[tuple]) -> list[tuple]:
        return sorted((str(r[0]), r[1], r[2], r[3], r[4]) for r in results)

    assert without_order_of_copies(found) == without_order_of_copies(expected)
    assert sorted(r[6] for r in found) == sorted(r[6] for r in expected)
    assert {r[5] for r in found if r[6]} == {root} and not all(r[6] for r in found)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(7, None, None, None, "x", "x", None, None, None)], SCHEMA)
    row = jobs.manifest_check(docs, "now").first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(7, None, None, None, "x") and row.verified
    assert row.proof_sha256 == sha("")
    assert jobs.manifest_check(docs.where(F.lit(False)), "now").count() == 0
