"""Headline totals of one export run: what was read, stored, released and waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import reports as rp
from tidemark.plans.export import export_run


def export_totals(commit_log: DataFrame, refs: DataFrame, taken_at: str) -> DataFrame:
    """Export ``commit_log`` and ``refs`` into empty tables and report one row of totals.

    Columns: input rows (commit_log, refs), stored rows (releases, branches,
    commits, edges), unreleased commits, active and inactive branches over
    the run's snapshots, and the sum of lead days of released commits.
    """
    state = export_run(commit_log, refs, taken_at).state
    status = rp.branch_status_counts(state["snapshots"], state["branches"], state["commits"])
    lead = rp.commit_lead_times(state["commits"])

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))

    parts = [
        count(commit_log, "commit_log"),
        count(refs, "refs"),
        count(state["releases"], "releases"),
        count(state["branches"], "branches"),
        count(state["commits"], "commits"),
        count(state["commits_parent_child"], "edges"),
        count(state["commits"].where(F.col("release_timestamp").isNull()), "unreleased"),
        status.agg(
            F.coalesce(F.sum("active_branch_count"), F.lit(0)).cast("bigint").alias("active"),
            F.coalesce(F.sum("inactive_branch_count"), F.lit(0)).cast("bigint").alias("inactive"),
        ),
        lead.agg(F.coalesce(F.sum("lead_days"), F.lit(0)).cast("bigint").alias("sum_lead_days")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out
