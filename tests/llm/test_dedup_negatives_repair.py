"""Exact duplicates, hard negatives and conversation repair, against plain versions on rows made up here."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from reportflow.llm import exact_dedup, hard_negatives, turn_repair

random.seed(11)


@pytest.mark.parametrize("size", [0, 1, 2, 50, 20_000])
def test_fuse_filters_know_all_keys_and_few_others(size):
    keys, others = (np.random.default_rng(i).integers(0, 2**64, n, np.uint64) for i, n in ((1, size), (2, 50_000)))
    found = exact_dedup.FuseFilter.from_bytes(exact_dedup.FuseFilter.build(np.repeat(keys, 2)).to_bytes())
    assert found.may_hold(keys).all() and found.may_hold(others).mean() < 0.01


@pytest.mark.parametrize("batches,bucket", [(1, 500_000), (3, 4)])
def test_duplicates_over_snapshots(spark, tmp_path, monkeypatch, batches, bucket):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", bucket)
    texts = [None, "", " \t\n", "a b", "ab", "a b", "a  b\r\n", "B", "é", "é ", "long " * 50_000, "long" * 50_000, *random.choices(["x", "x ", "y z", "yz"], k=60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "a b", "clash"), (None, "only", "clash")]
    random.shuffle(rows)
    schema = "doc_id long, text string, digest string"
    paths = [f"{tmp_path}/{i}" for i in range(batches)]
    for i, path in enumerate(paths):
        exact_dedup.add_snapshot(spark.createDataFrame(rows[i::batches], schema).repartition(3), path, paths[:i])
    groups = {}
    for i, t, _ in rows:
        groups.setdefault("".join((t or "").translate(dict.fromkeys(b" \t\n\v\f\r"))), []).append((-len(t or ""), i is None, i or 0, i))
    want = sorted((str(i), str(min(g)[3]), len(g), hashlib.sha256(body.encode()).digest()) for body, g in groups.items() for *_, i in g)
    found = exact_dedup.duplicate_groups(spark, paths).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, bytes(r.digest)) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_no_documents_give_no_duplicates(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    exact_dedup.add_snapshot(none, f"{tmp_path}/0")
    assert exact_dedup.duplicate_groups(spark, [f"{tmp_path}/0"]).count() == 0
    exact_dedup.add_snapshot(spark.createDataFrame([(1, "a")], none.schema), f"{tmp_path}/1", [f"{tmp_path}/0"])
    assert exact_dedup.duplicate_groups(spark, [f"{tmp_path}/0", f"{tmp_path}/1"]).count() == 1


@pytest.mark.parametrize("m,k,n", [(1, 1, 1), (33, 34, 35), (65, 130, 67), (200, 64, 300)])
def test_strassen_is_exact(m, k, n):
    a, b = (np.random.default_rng(i).integers(-(2**27), 2**27, shape) for i, shape in ((1, (m, k)), (2, (k, n))))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("block,tile", [(16_384, 2_048), (7, 50)])
def test_negatives_equal_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(4)), (np.abs(rng.normal(0, 0.3, 6))).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(150)]  # many equal vectors
    rows += [(900, None, rows[0][2]), (901, 1, None), (902, 1, [0.5, None]), (903, 2, [float("nan")] * 6), (904, 9, [0.2]), (905, 3, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(4)
    usable = [(r.vec_id, r.label, np.floor(256 * np.array([*r.embedding, *[0] * (6 - len(r.embedding))], float)).astype(int)) for r in table.collect()
              if r.label is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    want = []
    for a, kind, v in usable:
        if a % 20 == 0:
            scored = sorted((-int(v @ w), i, other) for i, other, w in usable)
            for p, i, _ in [s for s in scored if s[2] == kind and s[1] != a][:5]:
                fits = [s for s in scored if s[2] != kind and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
                want += [(a, i, n, s[1], -p, -s[0]) for n, s in enumerate(fits, 1)]
    anchors = table.where("vec_id % 20 = 0")
    found = hard_negatives.mine_negatives(table, anchors.union(anchors.limit(3)))
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    assert hard_negatives.mine_negatives(table.limit(0), table).count() == hard_negatives.mine_negatives(table, table.limit(0)).count() == 0


def cheapest(symbols):
    """Cost and edits of a repair, by a search through all of them."""
    queue, seen = [(0, "", 0, 0)], set()
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(symbols) and state in (0, 3):
            return cost, audit
        needed = 3 if state == 2 else 2
        heapq.heappush(queue, (cost + 3, audit + "I", i, needed))
        if i < len(symbols):
            initial, fault = symbols[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if initial in ("su", "u", "a", "u")[state]:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, "-sua".index(initial)))
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, needed))


def repaired_text(turns, audit):
    """Lines of a conversation after the edits of ``audit``."""
    lines, at, state = [], 0, 0
    for edit in audit:
        role, text = turns[at] if edit != "I" else ("", "")
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else "assistant" if state == 2 else "user"
            lines.append(f"{role}:{text}")
            state = "-sua".index(role[0])
    return "\n".join(lines)


def test_repairs_equal_a_full_search(spark):
    # Made-up turns with all kinds of faults.
    texts = ["Yes.", "No!", "What?", "cut off", "", " \n", "a. ", "é", None]
    rows = [(c, random.choice([None, *range(9)]), random.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), random.choice(texts), 1) for c in range(60) for _ in range(random.randint(1, 12))]
    rows += [(None, 1, "user", "a.", 1), (None, 2, "assistant", "b", 1)]
    rows += [(99, i, ("user", "assistant")[i % 2], f"{i // 7}.", 1) for i in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row int").repartition(5)
    conversations = spark.createDataFrame([(i,) for i in {r[0] for r in rows} | {1000}], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(turns, conversations).collect()}
    assert len(found) == 63 and (found[1000].cost, found[1000].audit, found[1000].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    for c in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for k, t, r, x, _ in rows if k == c))
        symbols, seen = [], set()
        for *_, role, text in own:
            rest = text.strip(" \t\n\v\f\r")
            fault = "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else ""
            seen.add((role, text))
            symbols.append((role[:1] or "-", fault))
        cost, audit = cheapest(symbols)
        r, numbers = found[c], [t for known, t, *_ in own if known]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256(repaired_text([o[2:] for o in own], audit).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(f == x for _, f in symbols) for x in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_a_conversation_of_many_turns(spark):
    turns = spark.range(20_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    row = turn_repair.repair_report(turns, turns).first()
    assert (row.cost, row.audit) == (0, "K" * 20_000)
