"""Jobs without SQL compared with plain-Python brute force over the same tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from alignkit.plans.sft import conversation_clusters, near_duplicate_conversations

PY_SPACE = re.compile(r"[\s\x1c-\x1f]+")


def distinct_samples(root: str) -> dict[int, list]:
    table = pq.read_table(f"{root}/chat_samples.parquet", columns=["sample_id", "messages"]).to_pylist()
    return {row["sample_id"]: row["messages"] for row in table}


def role(m) -> str:
    return (m["role"] or "").strip().lower() if m["role"] is not None else None


def first(messages, wanted):
    for m in messages or []:
        if m["role"] is not None and m["role"].strip().lower() == wanted:
            return m["content"]
    return None


def norm(text):
    return None if text is None else PY_SPACE.sub(" ", text.strip()).lower()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conversation_clusters_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    samples = distinct_samples(root)
    parent = {i: i for i in samples}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict = {}
    for sid in sorted(samples):
        for kind in ("user", "assistant"):
            key = norm(first(samples[sid], kind))
            if key:
                other = owner.setdefault((kind, key), sid)
                a, b = find(sid), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members: dict = {}
    for sid in samples:
        members.setdefault(find(sid), []).append(sid)
    want = {sid: (min(g), len(g)) for g in members.values() for sid in g}
    got = {r["sample_id"]: (r["cluster_id"], r["cluster_size"]) for r in conversation_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_against_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    sets = {}
    for sid, messages in distinct_samples(root).items():
        texts = [m["content"] for m in messages or [] if role(m) == "assistant" and m["content"] is not None]
        words = " ".join(texts).lower().split()
        if len(words) >= 5:
            sets[sid] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    ids = sorted(sets)
    sim = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                sim[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r["a_id"], r["b_id"]): r["similarity"] for r in near_duplicate_conversations(spark, root).collect()}
    for pair, s in sim.items():
        if s >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert sim.get(pair, 0.0) >= 0.7
        assert s == pytest.approx(sim[pair])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_checkpoint_ratings_from_head_to_head(spark, request, which):
    from alignkit.plans.evaluation import checkpoint_ratings

    root = request.getfixturevalue(which)
    labels = {}
    for row in pq.read_table(f"{root}/math_problems.parquet", columns=["problem_id", "answer"]).to_pylist():
        m = re.search(r"####\s*(-?\d+)", row["answer"]) if row["answer"] is not None else None
        labels[row["problem_id"]] = m.group(1) if m else None
    solved: dict = {}
    seen = set()
    for row in pq.read_table(f"{root}/eval_responses.parquet").to_pylist():
        if row["response_id"] in seen or row["phase"] != "after" or row["problem_id"] not in labels:
            continue
        seen.add(row["response_id"])
        box = re.search(r"\\boxed\{([^}\n]*)\}", row["response"]) if row["response"] is not None else None
        label = labels[row["problem_id"]]
        ok = label is not None and box is not None and box.group(1) == label
        key = (row["run_id"], row["problem_id"])
        solved[key] = solved.get(key, False) or ok
    by_problem: dict = {}
    for (run, problem), ok in solved.items():
        by_problem.setdefault(problem, {})[run] = ok
    wins: dict = {}
    for runs in by_problem.values():
        for a, sa in runs.items():
            for b, sb in runs.items():
                if sa and not sb:
                    wins[(a, b)] = wins.get((a, b), 0) + 1
    got = {r["run_id"]: r for r in checkpoint_ratings(spark, root).collect()}
    pairs = {tuple(sorted(k)) for k in wins}
    players = {p for pair in pairs for p in pair}
    assert set(got) == players
    for p in players:
        assert got[p]["wins"] == sum(v for (a, _), v in wins.items() if a == p)
        assert got[p]["comparisons"] == sum(v for (a, b), v in wins.items() if p in (a, b))
        s = {q: got[q]["rating"] for q in players}
        expected = observed = 0.0
        for a, b in pairs:
            if p in (a, b):
                q = b if p == a else a
                n = wins.get((p, q), 0) + wins.get((q, p), 0) + 1.0
                observed += wins.get((p, q), 0) + 0.5
                expected += n * s[p] / (s[p] + s[q])
        assert observed == pytest.approx(expected, rel=1e-8)
