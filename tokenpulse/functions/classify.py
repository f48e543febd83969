"""Column expressions that classify single events.

All are built-in Spark expressions, so they run inside whole-stage code
generation and work unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of a lower-cased user agent that mark a crawler.
BOT_MARKERS = ["bot", "spider", "crawler", "scraper"]

# Free-mail domains; any other email domain counts as corporate.
FREE_MAIL_DOMAINS = ["gmail.com", "yahoo.com", "hotmail.com", "outlook.com"]

# Session-length classes by session duration in seconds (upper bounds, exclusive).
SESSION_LENGTH_CLASSES = [(30, "quick_visit"), (300, "short_session"), (1800, "medium_session")]
LONGEST_SESSION_CLASS = "long_session"

# Conversion amount tiers in USD (upper bounds, exclusive) and the review threshold.
AMOUNT_TIERS = [(100, "micro"), (1000, "small"), (10000, "medium")]
LARGEST_AMOUNT_TIER = "large"
REVIEW_ABOVE_USD = 10000


def is_bot(user_agent: Column) -> Column:
    """True when the lower-cased agent contains a crawler marker; null or empty is false."""
    agent = F.lower(F.coalesce(user_agent, F.lit("")))
    cond = F.lit(False)
    for marker in BOT_MARKERS:
        cond = cond | agent.contains(marker)
    return cond


def session_length_category(duration: Column) -> Column:
    """Class of a session duration in seconds; null counts as 0."""
    d = F.coalesce(duration, F.lit(0))
    expr = None
    for bound, name in SESSION_LENGTH_CLASSES:
        expr = F.when(d < bound, name) if expr is None else expr.when(d < bound, name)
    return expr.otherwise(LONGEST_SESSION_CLASS)


def email_domain(email: Column) -> Column:
    """Text after the last '@', case and blanks kept; '' without '@'; null for null."""
    return F.when(email.isNull(), F.lit(None).cast("string")) \
        .when(email.contains("@"), F.substring_index(email, "@", -1)).otherwise(F.lit(""))


def is_corporate_email(email: Column) -> Column:
    """False only for the free-mail domains (compared lower-cased); null for null."""
    return F.when(email.isNotNull(), ~F.lower(email_domain(email)).isin(FREE_MAIL_DOMAINS))


def conversion_category(amount: Column) -> Column:
    """Amount tier in USD; a null amount counts as 0."""
    a = F.coalesce(amount, F.lit(0))
    expr = None
    for bound, name in AMOUNT_TIERS:
        expr = F.when(a < bound, name) if expr is None else expr.when(a < bound, name)
    return expr.otherwise(LARGEST_AMOUNT_TIER)


def requires_review(amount: Column) -> Column:
    """True exactly when the amount is above the review threshold; never null."""
    return F.coalesce(amount, F.lit(0)) > F.lit(REVIEW_ABOVE_USD)


def device_class(user_agent: Column, compat: bool = False) -> Column:
    """tablet for iPad agents, mobile for Mobile or iPhone, else desktop (case-sensitive).

    With ``compat`` the mobile test comes first, so an iPad agent that contains 'Mobile' is classed as mobile.
    """
    agent = F.coalesce(user_agent, F.lit(""))
    tablet = agent.contains("iPad")
    mobile = agent.contains("Mobile") | agent.contains("iPhone")
    if compat:
        return F.when(mobile, "mobile").when(tablet, "tablet").otherwise("desktop")
    return F.when(tablet, "tablet").when(mobile, "mobile").otherwise("desktop")


def browser_class(user_agent: Column) -> Column:
    """Chrome, else Firefox, else Safari (case-sensitive substring tests)."""
    agent = F.coalesce(user_agent, F.lit(""))
    return (F.when(agent.contains("Chrome"), "Chrome")
            .when(agent.contains("Firefox"), "Firefox").otherwise("Safari"))


def ab_variant(user_id: Column, experiment_id: Column) -> Column:
    """'A' when the first 8 hex digits of md5(user_id + ':' + experiment_id) are even, else 'B'."""
    digest = F.md5(F.concat(user_id, F.lit(":"), experiment_id))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(prefix % 2 == 0, "A").otherwise("B")
