"""Delivery KPIs: branch status, unreleased work, release volume and lead time.

Reports that list every repository start from the repository table and
left-join the counts, so an idle repository shows 0 rather than vanishing.
Monthly reports attach the month spine to each repository by expanding a
date sequence in place (at most 14 months), not by a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import day_difference, is_branch, packed_hash, round_to_minute, truncated_mean
from tidemark.operators.ranking import ordered_rank


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def with_month_spine(repos: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each repository with every month of the report calendar (see ``functions.month_spine``); the day defaults to today."""
    d = F.to_date(F.lit(str(as_of))) if as_of else F.current_date()
    first = F.add_months(F.trunc(d, "MM"), -12)
    last = F.add_months(F.trunc(F.date_sub(d, 1), "MM"), 1)
    return repos.select(
        "repo_name", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    ).withColumn("month_label", F.date_format("month_start", "MMMM yyyy"))


def commit_lead_times(attribution: DataFrame) -> DataFrame:
    """Released commits with lead_days: calendar days from the (rounded) commit time to its release."""
    return attribution.where(F.col("release_timestamp").isNotNull() & F.col("commit_timestamp").isNotNull()).withColumn(
        "lead_days", day_difference("release_timestamp", "commit_timestamp")
    )


def lead_time_by_month(lead: DataFrame) -> DataFrame:
    """Count and truncated mean lead time per release month number, all years pooled."""
    agg = lead.groupBy("repo_name", F.month("release_timestamp").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("commit_count"), F.sum("lead_days").alias("_sum")
    )
    return agg.select(
        "repo_name",
        "month",
        F.col("commit_count").cast("bigint"),
        truncated_mean("_sum", "commit_count").alias("average_lead_time"),
    )


def _monthly(lead_or_released: DataFrame, repos: DataFrame, as_of) -> DataFrame:
    per_month = lead_or_released.groupBy(
        "repo_name", F.trunc(F.to_date("release_timestamp"), "MM").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("commit_count"), F.sum(F.col("lead_days")).alias("_sum"))
    return with_month_spine(repos, as_of).join(per_month, ["repo_name", "month_start"], "left")


def monthly_released_commits(repos: DataFrame, lead: DataFrame, as_of=None) -> DataFrame:
    """Released commits per repository and calendar month of the spine; 0 for empty months."""
    return _monthly(lead, repos, as_of).select("repo_name", "month_start", "month_label", _zero("commit_count"))


def monthly_lead_time(repos: DataFrame, lead: DataFrame, as_of=None) -> DataFrame:
    """Truncated mean lead time per repository and calendar month of the spine; null for empty months."""
    return _monthly(lead, repos, as_of).select(
        "repo_name", "month_start", "month_label", truncated_mean("_sum", "commit_count").alias("average_lead_time")
    )


def unreleased_commit_count(repos: DataFrame, commits: DataFrame) -> DataFrame:
    counts = commits.where(F.col("release_timestamp").isNull()).groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("unreleased_commit_count")
    )
    return repos.select("repo_name").join(counts, "repo_name", "left").select("repo_name", _zero("unreleased_commit_count"))


def branch_status_counts(snapshots: DataFrame, branches: DataFrame, commits: DataFrame) -> DataFrame:
    """Per snapshot: distinct branch rows whose head commit is released (active) or stored but unreleased (inactive).

    'Active' means the head is already in a release, the KPI's long-standing
    definition. Heads without a stored commit count as neither. The join uses
    the repository as well as the hash, so a fork's identical hash never matches.
    """
    packed = packed_hash("commit_hash").alias("packed")
    heads = branches.select("repo_name", "snapshot_id", "branch_name", packed).distinct()
    status = heads.join(commits.select("repo_name", packed, "release_timestamp"), ["repo_name", "packed"]).groupBy("repo_name", "snapshot_id").agg(
        F.count_if(F.col("release_timestamp").isNotNull()).alias("active_branch_count"),
        F.count_if(F.col("release_timestamp").isNull()).alias("inactive_branch_count"),
    )
    return snapshots.select("repo_name", "snapshot_id").join(status, ["repo_name", "snapshot_id"], "left").select(
        "repo_name", "snapshot_id", _zero("active_branch_count"), _zero("inactive_branch_count")
    )


def repo_kpi_summary(repos, snapshots, branches, commits) -> DataFrame:
    """Every KPI of each repository in one row, branch status taken at its latest snapshot."""
    latest = snapshots.groupBy("repo_name").agg(F.max("snapshot_id").alias("snapshot_id"))
    status = branch_status_counts(latest, branches, commits)
    lead = commit_lead_times(commits)
    per_repo = commits.groupBy("repo_name").agg(
        F.count_if(F.col("release_timestamp").isNull()).alias("unreleased_commit_count"),
        F.count_if(F.col("release_timestamp").isNotNull()).alias("released_commit_count"),
    )
    lead_sum = lead.groupBy("repo_name").agg(F.sum("lead_days").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return (
        repos.select("repo_name")
        .join(latest, "repo_name", "left")
        .join(status.drop("snapshot_id"), "repo_name", "left")
        .join(per_repo, "repo_name", "left")
        .join(lead_sum, "repo_name", "left")
        .select(
            "repo_name",
            "snapshot_id",
            _zero("active_branch_count"),
            _zero("inactive_branch_count"),
            _zero("unreleased_commit_count"),
            _zero("released_commit_count"),
            truncated_mean("_sum", "_n").alias("average_lead_time"),
        )
    )


def repo_snapshot_report(
    snapshots: DataFrame, branches: DataFrame, commits: DataFrame, repo: str, snapshot_id: int | None = None, as_of=None
) -> DataFrame:
    """Every delivery report of one repository as rows of report, period and value.

    Branches are those of ``snapshot_id``, by default the repository's largest in
    ``snapshots``; the monthly calendar ends at ``as_of``, by default today. An
    unknown repository or snapshot counts 0.
    """
    name = F.lit(repo).alias("repo_name")
    chosen = F.max("snapshot_id") if snapshot_id is None else F.lit(snapshot_id).cast("long")
    chosen = snapshots.where(F.col("repo_name") == repo).agg(chosen.alias("snapshot_id")).select(name, "snapshot_id")
    own = chosen.select("repo_name")
    commits = commits.where(F.col("repo_name") == repo)
    lead = commit_lead_times(commits)

    def rows(df: DataFrame, period: str, *reports: tuple[str, str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(r).alias("report"), F.expr(period).cast("string").alias("period"), F.col(c).alias("value")) for r, c in reports])
        return df.select(F.inline(pairs))

    same = lambda *names: [(n, n) for n in names]
    status = branch_status_counts(chosen, branches.where(F.col("repo_name") == repo), commits)
    return (
        rows(status, "''", *same("active_branch_count", "inactive_branch_count"))
        .union(rows(unreleased_commit_count(own, commits), "''", *same("unreleased_commit_count")))
        .union(rows(lead_time_by_month(lead), "month", *same("commit_count", "average_lead_time")))
        .union(rows(monthly_released_commits(own, lead, as_of), "month_label", ("monthly_released_commits", "commit_count")))
    )


def branch_heads(branches: DataFrame, attribution: DataFrame) -> DataFrame:
    """Distinct stored branch rows joined to their head commit's attribution in the same repository."""
    return (
        branches.select("repo_name", "snapshot_id", "branch_name", "commit_hash")
        .distinct()
        .join(attribution, ["repo_name", "commit_hash"])
        .select(
            "repo_name", "snapshot_id", "branch_name", "commit_hash", "commit_timestamp", "release_timestamp", "root_name"
        )
    )


def branch_status_detail(refs: DataFrame, attribution: DataFrame) -> DataFrame:
    """Each current branch with the root that owns its head and that root's release time."""
    branches = refs.where(is_branch()).select(
        "repo_name", F.col("ref_name").alias("branch_name"), F.col("object_id").alias("commit_hash")
    )
    return branches.join(
        attribution.select("repo_name", "commit_hash", "root_name", "release_timestamp"), ["repo_name", "commit_hash"], "left"
    ).select("repo_name", "branch_name", "commit_hash", "root_name", "release_timestamp")


def branch_staleness(refs: DataFrame, commit_times: DataFrame, attribution: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Age in days of each current branch head, and whether the head is released (null if unattributed)."""
    branches = refs.where(is_branch()).select(
        "repo_name", F.col("ref_name").alias("branch_name"), F.col("object_id").alias("commit_hash")
    )
    return (
        branches.join(commit_times, ["repo_name", "commit_hash"], "left")
        .join(attribution.select("repo_name", "commit_hash", "release_timestamp", F.lit(True).alias("_attr")), ["repo_name", "commit_hash"], "left")
        .select(
            "repo_name",
            "branch_name",
            F.col("author_ts").alias("head_ts"),
            F.datediff(F.to_date(F.lit(str(as_of))), F.to_date("author_ts")).cast("bigint").alias("age_days"),
            F.when(F.col("_attr"), F.col("release_timestamp").isNotNull()).alias("head_released"),
        )
    )


def unreleased_work_by_branch(attribution: DataFrame) -> DataFrame:
    return (
        attribution.where(F.col("release_timestamp").isNull())
        .groupBy("repo_name", F.col("root_name").alias("branch_name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("unreleased_commits"), F.min("commit_timestamp").alias("oldest_commit_ts"))
    )


def lead_time_by_release(lead: DataFrame) -> DataFrame:
    agg = lead.groupBy("repo_name", F.col("root_name").alias("release_name")).agg(
        F.count(F.lit(1)).alias("commit_count"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        F.sum("lead_days").alias("_sum"),
    )
    return agg.select(
        "repo_name",
        "release_name",
        F.col("commit_count").cast("bigint"),
        F.col("min_lead_days").cast("bigint"),
        F.col("max_lead_days").cast("bigint"),
        truncated_mean("_sum", "commit_count").alias("average_lead_time"),
    )


def lead_time_percentiles(lead: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of lead_days per repository.

    Rows are first reduced to (repository, lead_days, count), so the running
    counts are taken over distinct day values, not over every commit.
    """
    from pyspark.sql import Window

    values = lead.groupBy("repo_name", "lead_days").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("repo_name").orderBy("lead_days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("repo_name")
    ranked = values.withColumn("upto", F.sum("n").over(running)).withColumn("total", F.sum("n").over(whole))

    def pick(p: int, name: str) -> F.Column:
        target = F.ceil(F.col("total") * p / 100)
        return F.min(F.when(F.col("upto") >= target, F.col("lead_days"))).cast("bigint").alias(name)

    return ranked.groupBy("repo_name").agg(
        F.max("total").cast("bigint").alias("released_commits"), pick(50, "median_lead_days"), pick(90, "p90_lead_days")
    )


def approx_lead_time_quantiles(lead: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of lead_days per repository from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries across tasks, so no group is ever sorted whole; its rank error
    is at most n / accuracy.
    """
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    agg = lead.groupBy("repo_name").agg(F.count(F.lit(1)).alias("released_commits"), q.alias("q"))
    return agg.select(
        "repo_name",
        F.col("released_commits").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("median_lead_days"),
        F.col("q")[1].cast("bigint").alias("p90_lead_days"),
    )


def release_cadence(roots: DataFrame) -> DataFrame:
    """Days between consecutive releases in walk order; null for the first, zero and negative kept."""
    releases = roots.where("is_release").select(
        "repo_name", "root_rank", F.col("root_name").alias("release_name"), round_to_minute("author_ts").alias("release_timestamp")
    )
    previous = releases.select(
        "repo_name",
        (F.col("root_rank") + 1).alias("root_rank"),
        F.col("release_name").alias("previous_release"),
        F.col("release_timestamp").alias("_prev_ts"),
    )
    return releases.join(previous, ["repo_name", "root_rank"], "left").select(
        "repo_name",
        "release_name",
        "release_timestamp",
        "previous_release",
        day_difference("release_timestamp", "_prev_ts").alias("days_since_previous"),
    )


def monthly_release_volume(releases: DataFrame, as_of) -> DataFrame:
    """Releases per repository and calendar month of the spine, from the merged release table; 0 when none."""
    repos = releases.select("repo_name").distinct()
    per_month = releases.groupBy("repo_name", F.trunc(F.to_date("release_timestamp"), "MM").alias("month_start")).agg(
        F.count(F.lit(1)).alias("release_count")
    )
    return with_month_spine(repos, as_of).join(per_month, ["repo_name", "month_start"], "left").select(
        "repo_name", "month_start", "month_label", _zero("release_count")
    )


def release_volume_trend(volume: DataFrame) -> DataFrame:
    """Least-squares line through each repository's monthly release counts (x = month index from 0).

    Closed form from per-repository sums, so it is one aggregation.
    """
    first = volume.groupBy("repo_name").agg(F.min("month_start").alias("_first"))
    pts = volume.join(first, "repo_name").select(
        "repo_name",
        F.months_between("month_start", "_first").cast("double").alias("x"),
        F.col("release_count").cast("double").alias("y"),
    )
    s = pts.groupBy("repo_name").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return fitted.select(
        "repo_name",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.col("n")).alias("predicted_next"),
    )


def snapshot_order(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``previous_snapshot_id`` by (snapshot_timestamp, snapshot_id) within each repository."""
    ranked = ordered_rank(
        snapshots.select("repo_name", "snapshot_id", "snapshot_timestamp").distinct(),
        ["repo_name"],
        ["snapshot_timestamp", "snapshot_id"],
        "_pos",
    )
    prev = ranked.select("repo_name", (F.col("_pos") + 1).alias("_pos"), F.col("snapshot_id").alias("previous_snapshot_id"))
    return ranked.join(prev, ["repo_name", "_pos"], "left").drop("_pos")


def snapshot_branch_changes(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """Branches added, removed, moved and unchanged between consecutive snapshots of each repository."""
    order = snapshot_order(snapshots)
    heads = branches.select("repo_name", "snapshot_id", "branch_name", "commit_hash").distinct()
    per_name = heads.groupBy("repo_name", "snapshot_id", "branch_name").agg(
        F.count(F.lit(1)).alias("_heads"), F.min("commit_hash").alias("_head")
    )
    now = order.join(per_name, ["repo_name", "snapshot_id"])
    before = order.join(
        per_name.withColumnRenamed("snapshot_id", "previous_snapshot_id")
        .withColumnRenamed("_heads", "_pheads")
        .withColumnRenamed("_head", "_phead"),
        ["repo_name", "previous_snapshot_id"],
    )
    key = ["repo_name", "snapshot_id", "previous_snapshot_id", "branch_name"]
    both = now.select(*key, "_heads", "_head").join(before.select(*key, "_pheads", "_phead"), key, "full_outer")
    same = (F.col("_heads") == 1) & (F.col("_pheads") == 1) & (F.col("_head") == F.col("_phead"))
    counts = both.groupBy("repo_name", "snapshot_id").agg(
        F.count_if(F.col("_heads").isNotNull() & F.col("_pheads").isNull()).alias("added"),
        F.count_if(F.col("_heads").isNull() & F.col("_pheads").isNotNull()).alias("removed"),
        F.count_if(F.col("_heads").isNotNull() & F.col("_pheads").isNotNull() & ~same).alias("moved"),
        F.count_if(F.col("_heads").isNotNull() & F.col("_pheads").isNotNull() & same).alias("unchanged"),
    )
    return order.join(counts, ["repo_name", "snapshot_id"], "left").select(
        "repo_name", "snapshot_id", "previous_snapshot_id", _zero("added"), _zero("removed"), _zero("moved"), _zero("unchanged")
    )


def branch_lifetimes(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    """First and last snapshot time of each branch, snapshots holding it, and distinct heads."""
    known = snapshots.select("repo_name", "snapshot_id", "snapshot_timestamp").distinct()
    rows = branches.join(known, ["repo_name", "snapshot_id"])
    return rows.groupBy("repo_name", "branch_name").agg(
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.countDistinct("snapshot_id").cast("bigint").alias("snapshot_count"),
        F.countDistinct("commit_hash").cast("bigint").alias("distinct_heads"),
    )


def registry_reconciliation(registry: DataFrame, commit_log: DataFrame, refs: DataFrame) -> DataFrame:
    """Registered repositories against those with history or refs, names compared exactly."""
    reg = registry.groupBy("repo_name").agg(F.count(F.lit(1)).alias("registrations"))
    hist = commit_log.select("repo_name").distinct().withColumn("has_commits", F.lit(True))
    listed = refs.select("repo_name").distinct().withColumn("has_refs", F.lit(True))
    return (
        reg.join(hist, "repo_name", "full_outer")
        .join(listed, "repo_name", "full_outer")
        .select(
            "repo_name",
            F.col("registrations").isNotNull().alias("registered"),
            _zero("registrations"),
            F.coalesce("has_commits", F.lit(False)).alias("has_commits"),
            F.coalesce("has_refs", F.lit(False)).alias("has_refs"),
        )
    )
