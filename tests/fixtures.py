"""Small hand-made histories for tests (made up for the tests, not real repositories)."""

from __future__ import annotations

import datetime as dt

from tidemark.sources.schemas import COMMIT_LOG, REFS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Three repositories: alpha with merges, tags and branches; beta, a fork that
# shares alpha's first two hashes; gamma, with a release and no branches.
GOLDEN_COMMITS = [
    ("alpha", "a1", "2023-01-10 09:00:00", None),
    ("alpha", "a2", "2023-01-14 23:59:45", ["a1"]),
    ("alpha", "a3", "2023-01-21 12:00:29", ["a2"]),
    ("alpha", "a4", "2023-12-31 08:00:00", ["a3"]),
    ("alpha", "a5", "2024-01-18 10:00:00", ["a3"]),
    ("alpha", "a6", "2024-01-15 16:00:00", ["a4", "a5"]),
    ("alpha", "a7", "2024-02-01 10:00:00", ["a6"]),
    ("alpha", "a8", "2024-02-10 10:00:00", ["a7"]),
    ("alpha", "a9", "2024-02-05 10:00:00", ["a7"]),
    ("alpha", "a0", "2024-02-06 10:00:00", ["a7"]),
    ("beta", "a1", "2023-01-10 09:00:00", None),
    ("beta", "a2", "2023-01-14 23:59:45", ["a1"]),
    ("beta", "b3", "2024-03-01 09:00:00", ["a2"]),
    ("gamma", "g1", "2024-03-04 10:00:00", None),
    ("gamma", "g2", "2024-03-01 10:00:00", ["g1"]),
]

GOLDEN_REFS = [
    ("alpha", "refs/tags/app@1.0.0", "a3", None),
    ("alpha", "refs/tags/app@1.1.0", "t1", "a6"),
    ("alpha", "refs/tags/lib@2.0.0", "a6", None),
    ("alpha", "refs/heads/done", "a5", None),
    ("alpha", "refs/heads/open", "a9", None),
    ("alpha", "refs/heads/main", "a8", None),
    ("alpha", "refs/tags/app@1.2.0-rc.1", "a7", None),
    ("alpha", "refs/tags/v1.2.0", "a0", None),
    ("alpha", "refs/pull/1/head", "a0", None),
    ("beta", "refs/heads/old", "a2", None),
    ("beta", "refs/heads/main", "b3", None),
    ("gamma", "refs/tags/@scope/pkg@0.1", "g2", None),
]

# Expected owner of each commit after the walk (None: no root reaches it).
GOLDEN_OWNER = {
    ("alpha", "a1"): "refs/tags/app@1.0.0",
    ("alpha", "a2"): "refs/tags/app@1.0.0",
    ("alpha", "a3"): "refs/tags/app@1.0.0",
    ("alpha", "a4"): "refs/tags/app@1.1.0",
    ("alpha", "a5"): "refs/tags/app@1.1.0",
    ("alpha", "a6"): "refs/tags/app@1.1.0",
    ("alpha", "a7"): "refs/heads/open",
    ("alpha", "a8"): "refs/heads/main",
    ("alpha", "a9"): "refs/heads/open",
    ("beta", "a1"): "refs/heads/old",
    ("beta", "a2"): "refs/heads/old",
    ("beta", "b3"): "refs/heads/main",
    ("gamma", "g1"): "refs/tags/@scope/pkg@0.1",
    ("gamma", "g2"): "refs/tags/@scope/pkg@0.1",
}

GOLDEN_LEAD_DAYS = {
    ("alpha", "a1"): 11,
    ("alpha", "a2"): 6,
    ("alpha", "a3"): 0,
    ("alpha", "a4"): 15,
    ("alpha", "a5"): -3,
    ("alpha", "a6"): 0,
    ("gamma", "g1"): -3,
    ("gamma", "g2"): 0,
}


def golden_frames(spark):
    commits = spark.createDataFrame([(r, h, ts(t), p) for r, h, t, p in GOLDEN_COMMITS], COMMIT_LOG)
    refs = spark.createDataFrame(GOLDEN_REFS, REFS)
    return commits, refs
