"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so that the expressions stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ref namespaces as Git lists them.
BRANCH_PREFIX = "refs/heads/"
TAG_PREFIX = "refs/tags/"

# A release tag: the whole ref name is "<anything>@<digits and dots>".
# Written with a character class: a SQL string literal would swallow the
# backslash of \d.
RELEASE_NAME_PATTERN = "^.+@[0-9.]+$"

# Object id Git writes for "no object" (ref created or deleted) in a push feed.
ZERO_ID = "0" * 40

# Longest repository, branch or release name the stored tables hold.
MAX_NAME_LENGTH = 100

# Range of the stored minute-precision timestamps (smalldatetime).
STORED_TS_MIN = "1900-01-01 00:00:00"
STORED_TS_MAX = "2079-06-06 23:59:00"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_branch(ref_name: Column | str = "ref_name") -> Column:
    return col_or_name(ref_name).startswith(BRANCH_PREFIX)


def is_tag(ref_name: Column | str = "ref_name") -> Column:
    return col_or_name(ref_name).startswith(TAG_PREFIX)


def is_release(ref_name: Column | str = "ref_name") -> Column:
    """True for a tag whose full name (prefix included) marks a release."""
    name = col_or_name(ref_name)
    return is_tag(name) & name.rlike(RELEASE_NAME_PATTERN)


def ref_commit(object_id: Column | str = "object_id", peeled_id: Column | str = "peeled_id") -> Column:
    """Commit behind a ref: the peeled commit of an annotated tag, else the object itself."""
    return F.coalesce(col_or_name(peeled_id), col_or_name(object_id))


def ref_kind(ref_name: Column | str = "ref_name") -> Column:
    name = col_or_name(ref_name)
    return (
        F.when(is_branch(name), F.lit("branch"))
        .when(is_release(name), F.lit("release"))
        .when(is_tag(name), F.lit("tag"))
        .otherwise(F.lit("other"))
    )


def round_to_minute(ts: Column | str) -> Column:
    """Round a timestamp_ntz to the nearest minute, 30 seconds and more rounding up.

    Works on the wall-clock value through interval arithmetic, so the result
    is again a timestamp_ntz and does not depend on the session time zone.
    """
    t = col_or_name(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    floored = t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.when(t.isNull(), F.lit(None)).otherwise(
        F.when(seconds >= 30, floored + F.expr("INTERVAL 1 MINUTE")).otherwise(floored)
    )


def day_difference(later: Column | str, earlier: Column | str) -> Column:
    """Calendar midnights between two timestamps: date(later) - date(earlier), as bigint."""
    return F.datediff(F.to_date(col_or_name(later)), F.to_date(col_or_name(earlier))).cast("bigint")


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean of two named columns, truncated toward zero (-1.5 gives -1).

    Uses Spark's integral ``div``, which truncates like the database's integer
    ``avg``; null when the count is 0 or null.
    """
    return F.expr(f"CASE WHEN `{count}` = 0 THEN NULL ELSE `{total}` div `{count}` END").cast("bigint")


def name_too_long(name: Column | str) -> Column:
    """Longer than the stored column allows, counted in Unicode code points."""
    return F.char_length(col_or_name(name)) > MAX_NAME_LENGTH


def out_of_stored_range(ts: Column | str) -> Column:
    t = col_or_name(ts)
    return (t < F.lit(STORED_TS_MIN).cast("timestamp_ntz")) | (t > F.lit(STORED_TS_MAX).cast("timestamp_ntz"))


def packed_hash(name: Column | str) -> Column:
    """A commit hash in half the bytes: 40 hex digits as 20 bytes, any other text as its bytes and 21 zeros."""
    text = F.col(name) if isinstance(name, str) else name
    return F.when(text.rlike("^[0-9a-f]{40}\\z"), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytes(21))))


def commit_key(commits: DataFrame) -> Column:
    """The packed hash of each commit, as stored if the table has it, so that a join can use its buckets."""
    return F.col("packed") if "packed" in commits.columns else packed_hash("commit_hash").alias("packed")


def unpacked_hash(name: Column | str) -> Column:
    """The text that ``packed_hash`` was given."""
    packed = F.col(name) if isinstance(name, str) else name
    return F.when(F.octet_length(packed) == 20, F.lower(F.hex(packed))).otherwise(
        F.substring(packed, F.lit(1), F.octet_length(packed) - 21).cast("string")
    )
