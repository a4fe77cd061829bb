"""Software-delivery metrics over version-control history, as Spark DataFrame jobs.

From tables of commits and refs of many repositories the library identifies
releases, gives every commit to the first release (or branch) that contains
it, keeps a history of branch snapshots, and reports branch status,
unreleased work, release volume and commit-to-release lead time.
"""

__version__ = "0.1.0"
