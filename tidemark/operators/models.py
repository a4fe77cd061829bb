"""Learned delivery estimates: release dates of waiting commits, branch release odds, unusual lead times.

All three learn from the repository's own released history with distributed
aggregates or Spark ML estimators; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import packed_hash
from tidemark.session import materialize

# Commits whose hash falls in this fifth are held out to measure accuracy.
HOLDOUT_BUCKET = 0
HOLDOUT_BUCKETS = 5

# Robust z-score above which a lead time counts as unusual (Iglewicz and Hoaglin).
ANOMALY_Z = 3.5
MAD_TO_SIGMA = 1.4826


def _holdout(df: DataFrame) -> F.Column:
    return F.pmod(F.xxhash64("repo_name", "commit_hash"), F.lit(HOLDOUT_BUCKETS)) == HOLDOUT_BUCKET


def fit_lead_time_model(lead: DataFrame) -> DataFrame:
    """Per repository and release quarter: median lead days and the count it rests on.

    Quarters with few commits fall back to the repository, and repositories
    with none to all repositories (see ``predict_release_dates``).
    """
    median = F.percentile_approx("lead_days", 0.5, 10_000)
    by_season = lead.groupBy("repo_name", F.quarter("commit_timestamp").alias("quarter")).agg(
        median.alias("season_median"), F.count(F.lit(1)).alias("season_n")
    )
    by_repo = lead.groupBy("repo_name").agg(median.alias("repo_median"))
    overall = lead.agg(median.alias("overall_median"))
    return by_season.join(by_repo, "repo_name", "full_outer").crossJoin(F.broadcast(overall))


def predict_release_dates(model: DataFrame, commits: DataFrame, as_of: dt.date | str, min_support: int = 5) -> DataFrame:
    """Predicted lead days and release date of each commit from the fitted medians.

    A commit already older than its predicted wait is expected at ``as_of``
    at the earliest.
    """
    season = model.where(F.col("quarter").isNotNull()).select("repo_name", "quarter", "season_median", "season_n")
    repo = model.select("repo_name", "repo_median").distinct()
    overall = model.select("overall_median").limit(1)
    scored = (
        commits.withColumn("quarter", F.quarter("commit_timestamp"))
        .join(season, ["repo_name", "quarter"], "left")
        .join(repo, "repo_name", "left")
        .crossJoin(F.broadcast(overall))
    )
    guess = F.coalesce(
        F.when(F.col("season_n") >= min_support, F.col("season_median")), F.col("repo_median"), F.col("overall_median")
    )
    start = F.to_date("commit_timestamp")
    predicted = F.greatest(F.date_add(start, guess.cast("int")), F.to_date(F.lit(str(as_of))))
    return scored.select(
        "repo_name",
        "commit_hash",
        "commit_timestamp",
        "root_name",
        guess.cast("bigint").alias("predicted_lead_days"),
        predicted.alias("predicted_release_date"),
    )


def release_eta(lead: DataFrame, attribution: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Predicted release dates of unreleased commits, learned from all released commits."""
    model = fit_lead_time_model(lead)
    waiting = attribution.where(F.col("release_timestamp").isNull() & F.col("commit_timestamp").isNotNull())
    return predict_release_dates(model, waiting, as_of)


def lead_time_model_error(lead: DataFrame) -> DataFrame:
    """Mean absolute error in days on held-out released commits, against predicting the overall median."""
    train, test = lead.where(~_holdout(lead)), lead.where(_holdout(lead))
    model = fit_lead_time_model(train)
    scored = predict_release_dates(model, test, "1900-01-01").join(
        test.select("repo_name", "commit_hash", "lead_days"), ["repo_name", "commit_hash"]
    )
    baseline = train.agg(F.percentile_approx("lead_days", 0.5, 10_000).alias("b"))
    return scored.crossJoin(F.broadcast(baseline)).agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg(F.abs(F.col("predicted_lead_days") - F.col("lead_days"))).alias("model_mae"),
        F.avg(F.abs(F.col("b") - F.col("lead_days"))).alias("baseline_mae"),
    )


def branch_features(snapshots: DataFrame, branches: DataFrame, attribution: DataFrame) -> DataFrame:
    """One row per stored branch: history features and whether its last stored head is released today."""
    known = snapshots.select("repo_name", "snapshot_id", "snapshot_timestamp").distinct()
    rows = branches.join(known, ["repo_name", "snapshot_id"])
    last = rows.groupBy("repo_name", "branch_name").agg(
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max_by("commit_hash", F.struct("snapshot_timestamp", "snapshot_id", "commit_hash")).alias("commit_hash"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.countDistinct("snapshot_id").alias("snapshots"),
        F.countDistinct("commit_hash").alias("heads"),
    )
    packed = packed_hash("commit_hash").alias("packed")
    status = attribution.select("repo_name", packed, "release_timestamp", "commit_timestamp")
    feats = last.select("*", packed).join(status, ["repo_name", "packed"], "left")
    return feats.select(
        "repo_name",
        "branch_name",
        "commit_hash",
        F.col("release_timestamp").isNotNull().cast("double").alias("label"),
        F.log1p("snapshots").alias("f_snapshots"),
        F.log1p("heads").alias("f_heads"),
        F.log1p(F.greatest(F.datediff("last_seen", "first_seen"), F.lit(0))).alias("f_span_days"),
        F.log1p(F.greatest(F.datediff("last_seen", F.to_date("commit_timestamp")), F.lit(0))).alias("f_head_age"),
        F.col("branch_name").rlike("^refs/heads/(release|hotfix|fix)/").cast("double").alias("f_fix_or_release"),
    ).fillna(0.0, subset=["f_head_age"])


def branch_release_likelihood(snapshots: DataFrame, branches: DataFrame, attribution: DataFrame, refs: DataFrame) -> DataFrame:
    """Probability that each open branch's work reaches a release, by logistic regression on branch histories.

    Trained on every stored branch (label: its last stored head is released
    today), applied to current branches whose head is not released.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    cols = ["f_snapshots", "f_heads", "f_span_days", "f_head_age", "f_fix_or_release"]
    # Training reads the features many times, so they are joined once.
    features = materialize(branch_features(snapshots, branches, attribution), "branch-features")
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(features)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(data)
    open_heads = (
        refs.where(F.col("ref_name").startswith("refs/heads/"))
        .select("repo_name", F.col("ref_name").alias("branch_name"))
        .join(data, ["repo_name", "branch_name"])
        .where(F.col("label") == 0.0)
    )
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(open_heads)
    return scored.select(
        "repo_name",
        "branch_name",
        "commit_hash",
        vector_to_array("probability")[1].alias("release_likelihood"),
    )


def lead_time_anomalies(lead: DataFrame) -> DataFrame:
    """Released commits whose lead time is far from the usual for their repository and release quarter.

    Robust z-score: (lead - median) / (1.4826 * MAD) per (repository,
    quarter), medians from mergeable quantile sketches. Groups with zero MAD
    use the repository's MAD.
    """
    med = F.percentile_approx("lead_days", 0.5, 10_000)
    season = F.quarter("release_timestamp")
    keyed = lead.withColumn("season", season)
    centre = keyed.groupBy("repo_name", "season").agg(med.alias("median_lead_days"), F.count(F.lit(1)).alias("n"))
    dev = keyed.join(centre, ["repo_name", "season"]).withColumn("abs_dev", F.abs(F.col("lead_days") - F.col("median_lead_days")))
    mad = dev.groupBy("repo_name", "season").agg(F.percentile_approx("abs_dev", 0.5, 10_000).alias("mad"))
    repo_mad = dev.groupBy("repo_name").agg(F.percentile_approx("abs_dev", 0.5, 10_000).alias("repo_mad"))
    scale = F.greatest(F.coalesce(F.when(F.col("mad") > 0, F.col("mad")), F.col("repo_mad")), F.lit(1)) * MAD_TO_SIGMA
    scored = dev.join(mad, ["repo_name", "season"]).join(repo_mad, "repo_name").withColumn(
        "robust_z", (F.col("lead_days") - F.col("median_lead_days")) / scale
    )
    return scored.where(F.abs("robust_z") > ANOMALY_Z).select(
        "repo_name",
        "commit_hash",
        "root_name",
        "release_timestamp",
        "lead_days",
        "season",
        F.col("median_lead_days").cast("bigint").alias("median_lead_days"),
        "robust_z",
    )
