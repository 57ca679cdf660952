"""Channel, funnel-stage and CRM-status vocabularies and the rules built on them.

Labels are compared exactly (case, spaces and other Unicode characters
matter), matching how the exported data is keyed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# House campaigns: id, channel label and traffic source / medium.
HOUSE_CAMPAIGNS = [
    (101, "LinkedIn Ads", "linkedin / cpc"),
    (102, "Google Ads", "google / cpc"),
    (103, "Organic Search", "google / organic"),
    (104, "Email", "outreach / email"),
    (105, "Events", "events / webinar"),
]

# Channel labels that exist in the feeds, in their clean spelling.
KNOWN_CHANNELS = [
    "LinkedIn Ads", "Google Ads", "Organic Search", "Email", "Events",
    "Meta Ads", "Email Nurture", "Partner Referral",
]

# Channels with no media cost, and channels whose spend comes in bursts.
ZERO_COST_CHANNELS = ["Organic Search", "Email"]
BURSTY_CHANNELS = ["Events"]

ZERO_COST = "Zero-Cost"
BURSTY = "Bursty"
PAID = "Paid"

# Funnel stages in order; the position is the stage number.
FUNNEL_STAGES = ["MQL", "Demo Request", "Trial Sign-up", "Closed Won"]
CLOSED_WON = "Closed Won"

# CRM statuses seen in the feed, in their clean spelling.
KNOWN_STATUSES = ["Active", "At Risk", "Expanded", "Churned", "Upgraded to Premium", "Active Free Tier"]

# CRM status -> customer segment; everything else is 'Unknown'.
STATUS_SEGMENTS = [
    ("Churned", "Lost"),
    ("Upgraded to Premium", "Expansion"),
    ("Active Free Tier", "Free"),
]
UNKNOWN_SEGMENT = "Unknown"
FREE_STATUSES = ["Active Free Tier"]
CHURNED = "Churned"

# Mix-model channel columns: suffix and the exact label; email matches by prefix.
MIX_CHANNELS = [
    ("linkedin", "LinkedIn Ads"),
    ("google", "Google Ads"),
    ("organic", "Organic Search"),
    ("email", "Email"),
    ("events", "Events"),
]
PREFIX_MATCHED = {"email"}


def spend_type(channel: Column, zero_cost=ZERO_COST_CHANNELS, bursty=BURSTY_CHANNELS) -> Column:
    """'Zero-Cost', 'Bursty' or 'Paid' by exact label; NULL and unknown labels are 'Paid'."""
    return (
        F.when(channel.isin(*zero_cost), F.lit(ZERO_COST))
        .when(channel.isin(*bursty), F.lit(BURSTY))
        .otherwise(F.lit(PAID))
    )


def is_paid(channel: Column, zero_cost=ZERO_COST_CHANNELS) -> Column:
    """False only for the zero-cost labels; never NULL."""
    return F.when(channel.isin(*zero_cost), F.lit(False)).otherwise(F.lit(True))


def mix_channel_match(channel: Column, suffix: str, label: str) -> Column:
    """Whether a row counts toward the mix column of ``suffix``; NULL channel counts nowhere."""
    if suffix in PREFIX_MATCHED:
        return channel.startswith(label)
    return channel == F.lit(label)


def stage_order(stage: Column) -> Column:
    expr = None
    for i, name in enumerate(FUNNEL_STAGES, start=1):
        expr = (F.when(stage == name, F.lit(i)) if expr is None else expr.when(stage == name, F.lit(i)))
    return expr.cast("bigint")


def customer_segment(status: Column, segments=STATUS_SEGMENTS) -> Column:
    expr = None
    for st, seg in segments:
        expr = F.when(status == st, F.lit(seg)) if expr is None else expr.when(status == st, F.lit(seg))
    return expr.otherwise(F.lit(UNKNOWN_SEGMENT))


def is_paying(status: Column, free_statuses=FREE_STATUSES) -> Column:
    return F.when(status.isin(*free_statuses), F.lit(False)).otherwise(F.lit(True))


# Leading/trailing white space as Unicode defines it (no-break space included).
_EDGE_SPACE = r"^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break space included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_label(c: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(trim_unicode(c))


def resolved_user_id(c: Column) -> Column:
    """The person behind a spelling of a user id: without a tracking suffix from its first '?' on, and trimmed."""
    return trim_unicode(F.regexp_replace(c, r"(?s)\?.*", ""))
