"""Merged incidents and near repeats on a few rows made up for the test."""

import itertools
import random
import re
from collections import Counter
from datetime import date, timedelta

from streamlens.plans import repeats


def test_near_repeats_count_pairs_of_different_incidents(spark):
    day = (date(2020, 1, 1) - date(1970, 1, 1)) // timedelta(days=1)
    rows = [("a", "T", 5, 5, day), ("a", "T", 5, 6, day), ("b", "T", 6, 6, day + 3), ("c", "T", 9, 9, day), ("d", "U", 5, 5, day)]
    df = spark.createDataFrame(rows, "id string, primary_type string, cell_x long, cell_y long, day long")
    got = {r.days_apart: r for r in repeats.near_repeats(df).collect()}
    # Near: both versions of a with b. All: these, and c with both of a (one day) and with b (three days apart).
    assert {r.primary_type for r in got.values()} == {"T"} and sorted(got) == list(range(15))
    assert (got[3].near_pairs, got[3].expected, got[3].ratio) == (2, 2 * 3 / 5, 2 / (2 * 3 / 5))
    assert (got[0].near_pairs, got[0].expected, got[0].ratio) == (0, 2 * 2 / 5, 0)
    assert (got[1].near_pairs, got[1].expected, got[1].ratio) == (0, 0, None)
    assert repeats.near_repeats(df.limit(0)).isEmpty()


def test_near_pairs_are_found_across_blocks_of_cells(spark):
    rng = random.Random(6)
    rows = [(rng.choice("AB"), rng.randrange(20), rng.randrange(20), rng.randrange(20)) for _ in range(300)]  # blocks meet at every fourth cell
    near, _ = repeats.near_and_all(spark.createDataFrame(rows, "primary_type string, cell_x long, cell_y long, day long"))
    # Incidents are counted per cell and day; after that, neighbours and days need no shuffle by cell.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*cell_x", near._jdf.queryExecution().executedPlan().toString())) == 1
    want = Counter()
    for (a, ax, ay, at), (b, bx, by, bt) in itertools.combinations(rows, 2):
        if a == b and abs(ax - bx) <= 1 and abs(ay - by) <= 1:
            want.update([(a, -1), (a, abs(at - bt))])
    assert {(r.primary_type, r.days_apart): int(r.pairs) for r in near.collect() if r.pairs} == {k: n for k, n in want.items() if k[1] <= 14}
