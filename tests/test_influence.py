"""Account influence against a direct solution of its equations."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from skein.operators import influence
from skein.operators.influence import account_influence

SCHEMA = "tweetid bigint, userid string, in_reply_to_userid string"


def solve(rows):
    """Influence by a dense linear system."""
    names = sorted({n for _, u, v in rows for n in (u, v) if n is not None})
    at = {n: i for i, n in enumerate(names)}
    sent = np.zeros((len(names), len(names)))
    for _, u, v in {r for r in rows if r[2] is not None and r[1] != r[2]}:
        sent[at[v], at[u]] += 1
    total = sent.sum(axis=0)
    passed = np.where(total > 0, sent / np.where(total > 0, total, 1), 1 / len(names))
    values = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15))
    return dict(zip(names, values)), {n: int(sent[at[n]].sum()) for n in names}


CYCLE = [(1, "a", "b"), (2, "b", "c"), (3, "c", "a"), (3, "c", "a"), (4, "d", "a"), (5, "d", "d"),
         (6, "e", None), (7, "a", "f"), (8, "a", "b")]
STAR = [(n, "hub", f"u{n}") for n in range(40)] + [(100 + n, f"u{n}", "hub") for n in range(40)]
CHAIN = [(n, f"u{n}", f"u{n + 1}") for n in range(9)]


@pytest.mark.parametrize("rows", [CYCLE, STAR, CHAIN, [(1, "a", None), (2, "b", "b")]],
                         ids=["cycle", "star", "chain", "no replies"])
def test_matches_direct_solution(spark, rows):
    influence, replies = solve(rows)
    got = account_influence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.userid: r.replies for r in got} == replies
    for r in got:
        assert r.influence == pytest.approx(influence[r.userid], rel=1e-4)


def test_no_posts(spark):
    assert account_influence(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("few", [0, 200_000])
def test_rounds_do_not_store_account_names(spark, monkeypatch, few):
    """Long names are stored with the accounts and the result, not once more for each link and round."""
    monkeypatch.setattr(influence, "BROADCAST_ROWS", few)
    name = "concat_ws('', transform(sequence(1, 30), k -> sha2(concat(k, '-', {}), 256)))"
    posts = spark.range(1200).selectExpr("id AS tweetid", name.format("id % 60") + " AS userid",
                                         name.format("(id * id + id div 60) % 60") + " AS in_reply_to_userid")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = size()
    found = influence.account_influence(posts).collect()
    assert sum(r.influence for r in found) == pytest.approx(60)
    assert size() - before < 5 * sum(len(r.userid) for r in found)
