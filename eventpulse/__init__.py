"""eventpulse: Spark jobs that turn a news-event feed into state/role impact summaries.

The package reads the historical event archive and the 15-minute update feed, cleans
events by place and actor role, normalises their conflict/cooperation scores, keeps
monthly totals per state and role current (batch and Structured Streaming), and
derives impact-score series, verdicts, audits and latest-event listings from them.

Every operator is a ``DataFrame -> DataFrame`` function; callers own the session,
the paths and any credentials.
"""

__version__ = "0.1.0"
