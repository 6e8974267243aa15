"""Ranked search, conversation repair and the Jaccard join against plain versions. All texts are made up for the tests."""

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import pytest

from streamlens.llm import conversations as cv
from streamlens.llm import jaccard, ranking

ODD_TEXTS = [None, "", " \t\n", "one", "One  TWO", "one two one two one two one two", "x" * 50_000, "Ünïcode ünïcode 中文 中文", "a b c d e f"]


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n))


# ---- ranked search -------------------------------------------------------------------------

def plain_ranking(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return term.findall((text or "").translate(lower))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [c for _, c in counted if c]
    n, length, holders = len(held), sum(c.total() for c in held), Counter(t for c in held for t in c)
    asked, rows = {}, []
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("query_chars", [1 << 20, 40])
def test_search_equals_scoring_every_document(spark, query_chars):
    rng = random.Random(5)
    docs = [(i, prose(rng, rng.randint(1, 80))) for i in range(700)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs += [(2000 + i, docs[3][1]) for i in range(15)]  # equal scores
    queries = [(i, prose(rng, 8)) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "nowhere"), (5, "w1 w2 中文")]
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(queries, "item_id long, text string"), query_chars=query_chars)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 10)


def test_search_on_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranking.rank_documents(docs, queries).isEmpty() and ranking.rank_documents(some, queries).isEmpty()
    assert ranking.rank_documents(docs, some.toDF("item_id", "text")).isEmpty()


# ---- conversation repair -------------------------------------------------------------------

def cheapest(turns):
    """Cost and letters of the best edits: every way is tried, cheapest and first in order first."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, letters, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        heapq.heappush(waiting, (cost + 2, letters + "I", at, "a" if last == "u" else "u"))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, last))
            if turn.fault in (None, "truncated"):
                more = cost + (turn.fault == "truncated")
                for role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                    if turn.role[:1] == role:
                        heapq.heappush(waiting, (more, letters + "K", at + 1, role))
                    if role in "ua":
                        heapq.heappush(waiting, (more + 2, letters + "R", at + 1, role))


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [cv.Turn(i, rng.choice(["user", "assistant", "system", " ", "tool"]), "x", rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for i in range(rng.randint(1, 7))]
        edits = list(cv.repair(turns))
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest(turns)


def test_a_long_conversation_leaves_memory_as_it_is_decided():
    held, most, seen = set(), 0, 0

    def turns():
        nonlocal most
        for i in range(5000):
            held.add(i)
            most = max(most, len(held))
            yield cv.Turn(i, "assistant" if i % 2 else "user", "x", None)

    for edit in cv.repair(turns()):
        held.discard(edit.source.turn)
        seen += 1
    assert seen == 5000 and most < 10


def test_report_of_damaged_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "So"), (1, None, None, None),
            (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes. \n"), (3, None, "user", "Well?")]
    df = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(df, ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (2, 1, 1, 1, 2, 3 + 3 + 3, "DKKDD", digest("user:Hi.\nassistant:Hello!"))
    assert got[2] == (0, 0, 0, 0, 1, 2, "KIK", digest("system:Be kind.\nuser:\nassistant:Yes. \n"))
    assert got[3] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Well?\nassistant:"))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest(""))
    edits = [tuple(r)[1:] for r in cv.repair_conversations(df.where("conv_id = 2")).collect()]
    assert edits == [("K", 0, "system", None, "system", "Be kind.", 0), ("I", None, None, None, "user", "", 2),
                     ("K", 1, "assistant", None, "assistant", "Yes. \n", 0)]


# ---- Jaccard join --------------------------------------------------------------------------

def plain_groups(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(5, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    first = {}
    for i, (doc_id, _) in enumerate(docs):
        first[find(i)] = min(doc_id, first.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), first[find(i)]) for i, (doc_id, _) in enumerate(docs))


@pytest.mark.parametrize("small_sets", [4096, 40])
def test_jaccard_groups_equal_comparing_all_pairs(spark, small_sets):
    """With ``small_sets`` at 40, pivots cut the regions of the near copies."""
    rng = random.Random(8)
    base = prose(rng, 120, 10 ** 6).split()
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(120)] = f"edit{rng.random()}"
        docs.append((100 + i, " ".join(copy)))
    docs += [(300 + i, " ".join(base[:100] + [f"own{rng.random()}" for _ in range(rng.randint(5, 45))])) for i in range(60)]
    docs += [(500, docs[20][1]), (501, docs[20][1]), (502, " \n")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, jaccard.jaccard_groups(df, small_sets=small_sets).collect())) == plain_groups(docs)


def test_bitmaps_never_drop_a_near_pair():
    import numpy as np
    rng = np.random.default_rng(1)
    for size in (1, 9, 63, 64, 65, 130, 700):
        own = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        for lost in range(0, len(own) // 5 + 1, max(1, len(own) // 25)):
            other = own[lost:]
            far = np.unique(rng.integers(0, 2 ** 63, size * 4).astype(np.uint64))
            kept = jaccard.may_be_near(np.array([len(own), len(other), len(far)]), [jaccard.parities(s) for s in (own, other, far)])
            assert kept[:2].all()


def test_jaccard_groups_of_an_empty_table(spark):
    assert jaccard.jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
