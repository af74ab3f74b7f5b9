"""Feed outages against plain Python, with files arriving in any order."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from bundlelake import jobs
from bundlelake.plans import incremental as inc
from bundlelake.plans import outages
from bundlelake.sources.tables import run_dir

SCHEMA = "feed string, modified_at timestamp"


def expected(rows, hours):
    feeds, least = defaultdict(list), dt.timedelta(hours=hours)
    for feed, at in rows:
        feeds[feed].append(at)
    latest, found = max((at for _, at in rows), default=None), set()
    for feed, times in feeds.items():
        times.sort()
        files = 0
        for at, after in zip(times, [*times[1:], None]):
            files += 1
            if (after or latest) - at > least:
                found.add((feed, at, after, files))
                files = 0
    return found


@pytest.mark.parametrize("hours", [24, 1.5])
def test_order_of_arrival_does_not_matter(spark, hours):
    rng = random.Random(3)
    unit = dt.timedelta(hours=hours)
    rows = [(rng.choice(["a", "b", "B ", None]), dt.datetime(2026, 1, 1) + unit * rng.choice([rng.uniform(0, 90), rng.randrange(90)])) for _ in range(160)]
    rows += rows[:9] + [("old", dt.datetime(1969, 12, 31, 5))]
    want = expected(rows, hours)
    assert any(r[2] is None for r in want) and len(want) > 20
    for parts in (1, 4):
        log = run_dir(spark, "test-outages")
        rng.shuffle(rows)
        for batch in range(parts):
            inc.write_batch(outages.slots(spark.createDataFrame(rows[batch::parts], SCHEMA), hours), log, batch)
        assert {tuple(r) for r in outages.read_outages(spark, log, hours).collect()} == want


def test_stream_follows_the_landing_area(spark, data_root):
    folder, work = f"{data_root}/odd", run_dir(spark, "test-outage-stream")
    rows = [tuple(r) for r in jobs.read_table(spark, folder, "landed_files").select("feed", "modified_at").collect()]
    for _ in range(2):
        assert {tuple(r) for r in jobs.feed_outages(spark, folder, 24, work).collect()} == expected(rows, 24)
