"""Fixed schemas of the input and stored tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, TS, B = StringType(), LongType(), TimestampNTZType(), BooleanType()

# Raw inputs of an export.
COMMIT_LOG = _schema(("repo_name", S), ("commit_hash", S), ("author_ts", TS), ("parents", ArrayType(S)))
REFS = _schema(("repo_name", S), ("ref_name", S), ("object_id", S), ("peeled_id", S))
REPO_REGISTRY = _schema(("repo_name", S), ("clone_url", S), ("default_branch", S), ("registered_at", TS))
REPO_CHANGES = _schema(("repo_name", S), ("new_name", S), ("requested_at", TS))
REF_UPDATES = _schema(
    ("event_id", L),
    ("repo_name", S),
    ("ref_name", S),
    ("old_id", S),
    ("new_id", S),
    ("pushed_at", TS),
    ("received_at", TS),
)

# The six stored tables.
REPOS = _schema(("repo_name", S))
SNAPSHOTS = _schema(("repo_name", S), ("snapshot_id", L), ("snapshot_timestamp", TS))
COMMITS = _schema(
    ("repo_name", S),
    ("commit_hash", S),
    ("commit_timestamp", TS),
    ("release_timestamp", TS),
    ("root_name", S),
)
COMMIT_EDGES = _schema(("repo_name", S), ("commit_child_hash", S), ("commit_parent_hash", S))
BRANCHES = _schema(("repo_name", S), ("snapshot_id", L), ("branch_name", S), ("commit_hash", S))
RELEASES = _schema(
    ("repo_name", S),
    ("release_name", S),
    ("release_timestamp", TS),
    ("commit_hash", S),
    ("object_id", S),
)

# Collapsed commit history with its quality verdict.
LOADED_COMMITS = _schema(
    ("repo_name", S),
    ("commit_hash", S),
    ("author_ts", TS),
    ("parents", ArrayType(S)),
    ("raw_rows", L),
    ("problem", S),
)

INPUT_SCHEMAS = {
    "commit_log": COMMIT_LOG,
    "refs": REFS,
    "repo_registry": REPO_REGISTRY,
    "repo_changes": REPO_CHANGES,
    "ref_updates": REF_UPDATES,
    "stored_snapshots": SNAPSHOTS,
    "stored_branches": BRANCHES,
    "stored_releases": RELEASES,
    "fleet_commits": COMMIT_LOG,
    "fleet_refs": REFS,
}

STORED_SCHEMAS = {
    "repos": REPOS,
    "snapshots": SNAPSHOTS,
    "branches": BRANCHES,
    "releases": RELEASES,
    "commits": COMMITS,
    "commits_parent_child": COMMIT_EDGES,
}

# Order in which an export writes the stored tables: snapshots last, so that a
# report never sees a snapshot whose branches are not all written yet.
WRITE_ORDER = ["repos", "branches", "releases", "commits", "commits_parent_child", "snapshots"]

BOOLEAN = B
