"""State kept between micro-batches: any order of arrival, late rows, replays and restarts give the batch result."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from streamlens.plans import hotspots, words
from streamlens.sources.files import read_table, stream_parquet
from streamlens.streaming import incident_table, surges, word_state

from .conftest import duck_for, rows_of


def in_parts(spark, df, parts, seed=1):
    """Fill a folder with the rows of ``df`` in a random order, one file a micro-batch; the last two parts come after a restart."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    size = -(-len(rows) // parts)
    for at in range(0, len(rows), size):
        if at == size * (parts - 2):
            yield folder
        spark.createDataFrame(rows[at:at + size], df.schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    yield folder


def test_lookups_read_committed_totals_after_late_sentences_and_a_restart(spark, data_root):
    small = f"{data_root}/sf0.001"
    requests = read_table(spark, small, "word_requests")
    root = tempfile.mkdtemp(prefix="totals-")
    for folder in in_parts(spark, read_table(spark, small, "sentences").where("source <> 'file'").limit(200), 4):
        word_state.run_totals(stream_parquet(spark, f"{folder}/in", 1), root)
    received = words.dedupe_sentences(spark.read.parquet(f"{folder}/in"))
    expected = words.lookup_counts(received, requests)
    assert rows_of(word_state.answer_tokens(requests, word_state.committed_additions(spark, root))) == rows_of(expected)
    # A replayed micro-batch replaces what it added, and one that brings the same sentences again adds nothing.
    once = tempfile.mkdtemp(prefix="totals-")
    for epoch in 0, 0, 1:
        word_state.totals_step(once)(received, epoch)
    assert rows_of(word_state.answer_tokens(requests, word_state.committed_additions(spark, once))) == rows_of(expected)


def test_current_table_is_the_same_in_any_order_and_after_a_replay(spark, data_root):
    feed = read_table(spark, f"{data_root}/sf0.001", "incident_feed")
    expected = rows_of(duck_for(f"{data_root}/sf0.001").sql(incident_table.INCIDENT_CURRENT_TABLE_SQL).df())
    root = tempfile.mkdtemp(prefix="table-")
    for folder in in_parts(spark, feed, 4):
        incident_table.run_merge(stream_parquet(spark, f"{folder}/in", 1), root)
    assert rows_of(incident_table.current_rows(spark, root).select(*incident_table.COLUMNS)) == expected
    once = tempfile.mkdtemp(prefix="table-")
    step = incident_table.merge_step(once)
    step(feed.where("feed_seq % 2 = 0"), 0)
    for _ in range(2):
        step(feed.where("feed_seq % 2 = 1"), 1)
    assert rows_of(incident_table.current_rows(spark, once).select(*incident_table.COLUMNS)) == expected


def surge_feed(spark):
    """Made-up lines of two codes over 20 slots: one steady, one that jumps in slot 15; some come a slot late."""
    rows, seq = [], 0
    for slot in range(20):
        for code, lines in (("0810", 6), ("1310", 12 if slot == 15 else 1)):
            for i in range(lines):
                seq += 1
                rows.append((seq, slot * 300 + i, f"{seq},HX{seq},01/02/2026 10:00:00 AM,001XX A ST,{code},THEFT,OVER $500"))
    df = spark.createDataFrame(rows, "feed_seq long, second long, line string")
    return df.select("feed_seq", F.timestamp_seconds(F.col("second") + 1_800_000_000).alias("arrived_at"), "line")


def test_each_surge_is_raised_once_over_micro_batches_and_a_restart(spark):
    feed = surge_feed(spark)
    root = tempfile.mkdtemp(prefix="surges-")
    folder = tempfile.mkdtemp(prefix="feed-")
    raised = []
    for part in range(5):
        late = F.when(F.col("feed_seq") % 7 == 0, 1).otherwise(0)  # a slot late
        slot = F.floor((F.unix_seconds("arrived_at") - 1_800_000_000) / 300) + late
        feed.where(F.least(slot, F.lit(19)).between(part * 4, part * 4 + 3)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        surges.run_surges(stream_parquet(spark, f"{folder}/in", 1), root)
        raised.append(surges.read_alerts(spark, root).count())
    surges.close_feed(spark, root)
    got = [(r.iucr, r.line_count, r.previous_hour) for r in surges.read_alerts(spark, root).collect()]
    assert got == [("1310", 12, 12)] and raised == [0, 0, 0, 0, 1]


@pytest.mark.parametrize("points", [[], [(3, 4)], [(0, 0)] * 5 + [(1, 1)] * 2 + [(6, 2), (6, 3), (2, 5)]])
def test_hot_spots_equal_a_grid_with_all_its_cells(spark, points):
    got = {(r.cell_x, r.cell_y): r for r in hotspots.hotspots(spark.createDataFrame(points, "cell_x long, cell_y long")).collect()}
    assert set(got) == set(points)
    if not points:
        return
    xs, ys = [x for x, _ in points], [y for _, y in points]
    grid = {(x, y): points.count((x, y)) for x in range(min(xs), max(xs) + 1) for y in range(min(ys), max(ys) + 1)}
    n, mean = len(grid), sum(grid.values()) / len(grid)
    variance = sum((c - mean) ** 2 for c in grid.values()) / n
    for (x, y), row in got.items():
        near = [grid[a, b] for a in range(x - 1, x + 2) for b in range(y - 1, y + 2) if (a, b) in grid]
        k = len(near)
        assert (row.incidents, row.nearby) == (grid[x, y], sum(near))
        scale = (variance * (n * k - k * k) / (n - 1)) ** 0.5 if n > 1 else 0
        assert row.z == (pytest.approx((sum(near) - k * mean) / scale, abs=2e-6) if scale else None)
