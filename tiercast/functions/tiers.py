"""Engagement tiers and the rule that assigns them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four tier codes, lowest first: active, engaged, power and ultra-power user.
TIERS = ("AU", "EU", "PU", "UPU")

# Report column counting each tier, in the order of TIERS.
TIER_COLUMNS = ("active_user", "engaged_user", "power_user", "ultra_power_user")

ENGAGED_HOURS = 5
POWER_SESSIONS = 40
ULTRA_SESSIONS = 100


def classify_tier(
    sessions: Column,
    hours: Column,
    engaged_hours: int = ENGAGED_HOURS,
    power_sessions: int = POWER_SESSIONS,
    ultra_sessions: int = ULTRA_SESSIONS,
) -> Column:
    """First match wins: UPU on session count, then PU, then EU on hours, else AU."""
    return (
        F.when(sessions >= ultra_sessions, F.lit("UPU"))
        .when(sessions >= power_sessions, F.lit("PU"))
        .when(hours >= engaged_hours, F.lit("EU"))
        .otherwise(F.lit("AU"))
    )


def is_tier(status: Column) -> Column:
    """True only for the exact codes; null, case and blank variants are not tiers."""
    return F.coalesce(status.isin(*TIERS), F.lit(False))


def checked_tier(status: Column) -> Column:
    """The status itself, or a run-time error when it is not one of the four codes.

    Feed it into the aggregate that counts the statuses, so that Catalyst keeps
    the check in the plan.
    """
    return F.when(is_tier(status), status).otherwise(
        F.raise_error(
            F.concat(
                F.lit("cohort status is not one of AU, EU, PU, UPU: "),
                F.coalesce(status, F.lit("NULL")),
            )
        )
    )
