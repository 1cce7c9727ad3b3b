"""The manifest's digests against the same trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from skein.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def expected(leaves: list[tuple]) -> list[tuple]:
    """(doc_id, digest, subroot, root, proof, folded, verified) of (doc_id, source, digest, claimed) rows."""
    def climb(level: list[tuple[str, list[dict]]]) -> tuple[str, list[dict]]:
        while len(level) > 1:
            above = []
            for first in range(0, len(level), 3):
                run = level[first:first + 3]
                for at, (_, below) in enumerate(run):
                    before, after = ([d for d, _ in part] for part in (run[:at], run[at + 1:]))
                    for leaf in below:
                        leaf["proof"] += before + after
                        leaf["folded"] = digest(*before, leaf["folded"], *after)
                above.append((digest(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
            level = above
        return level[0]

    sources: dict = {}
    for doc_id, source, own, claimed in leaves:
        sources.setdefault(source, []).append(
            {"id": doc_id, "own": own, "folded": claimed, "proof": []})
    tops = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        rows = sorted(sources[source], key=lambda r: (r["id"] is not None, r["id"] or 0, r["own"]))
        tops.append(climb([(row["own"], [row]) for row in rows]))
        for row in rows:
            row["subroot"] = tops[-1][0]
    root, everyone = climb(tops)
    return [(r["id"], r["own"], r["subroot"], root, digest(*r["proof"]), r["folded"], r["folded"] == root)
            for r in everyone]


def audited(spark, leaves: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(leaves, "doc_id long, source string, digest string, claimed string")
    found = merkle.audit(spark, merkle.build_manifest(table), "claimed")
    return [tuple(r) for r in found.select("doc_id", "digest", "subroot", "root", "proof_sha256", "folded_root",
                                           "verified").collect()]


@pytest.mark.parametrize("block, busy", [(3, 2), (merkle.BLOCK, merkle.BUSY_NODES)])
def test_climbs_equal_plain_trees(spark, monkeypatch, block, busy):
    monkeypatch.setattr(merkle, "BLOCK", block)
    monkeypatch.setattr(merkle, "BUSY_NODES", busy)
    leaves = []
    for source, size in ((None, 2), ("", 1), ("a", 28), ("b", 9), ("é", 10)):
        for i in range(size):
            own = digest(str(source), str(i))
            leaves.append((i, source, own, digest("other") if i % 4 == 3 else own))
    # A repeated id, a repeated row and a row without an id.
    leaves += [(5, "a", digest("second text"), digest("second text")), leaves[4], (None, "a", digest("x"), digest("x"))]
    key = repr
    assert sorted(audited(spark, leaves), key=key) == sorted(expected(leaves), key=key)


def test_lone_and_missing_documents(spark):
    own = digest("only")
    assert audited(spark, [(1, "a", own, own)]) == [(1, own, own, own, digest(), own, True)]
    assert audited(spark, [(1, "a", own, None)])[0][5:] == (None, False)
    assert audited(spark, []) == []


def test_leaf_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, "é"), (1, "")], "n int, text string")
    assert [r[0] for r in rows.select(merkle.leaf_digest("n", "text")).collect()] == [
        digest("1:1", "-"), digest("1:1", "1:-"), digest("1:1", "2:é"), digest("1:1", "0:")]
