"""Business rule configuration for order types, coupons and customer tiers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

# The 50 US state capitals and Washington, in lowercase and spelled as they appear after address cleaning.
US_CAPITALS = (
    "albany",
    "annapolis",
    "atlanta",
    "augusta",
    "austin",
    "baton rouge",
    "bismarck",
    "boise",
    "boston",
    "carson city",
    "charleston",
    "cheyenne",
    "columbia",
    "columbus",
    "concord",
    "denver",
    "des moines",
    "dover",
    "frankfort",
    "harrisburg",
    "hartford",
    "helena",
    "honolulu",
    "indianapolis",
    "jackson",
    "jefferson city",
    "juneau",
    "lansing",
    "lincoln",
    "little rock",
    "madison",
    "montgomery",
    "montpelier",
    "nashville",
    "oklahoma city",
    "olympia",
    "phoenix",
    "pierre",
    "providence",
    "raleigh",
    "richmond",
    "sacramento",
    "salem",
    "salt lake city",
    "santa fe",
    "springfield",
    "st paul",
    "tallahassee",
    "topeka",
    "trenton",
    "washington",
)

# The default customer tier, followed by each higher tier with its minimum lifetime value in dollars.
BASE_TIER = "Bronze (<$1M)"
UPPER_TIERS = (
    ("Silver ($1M - $2M)", 1_000_000),
    ("Gold ($2M - $3M)", 2_000_000),
    ("Platinum ($3M+)", 3_000_000),
)


@dataclass(frozen=True)
class BusinessPolicy:
    """Business rules that can be configured without a code change.

    Attributes:
        metropolitan_cities: Cleaned city names whose orders are Metropolitan. Matching ignores case and state.
        vip_coupon: Coupon amount in dollars granted to a VIP for each Metropolitan order.
        base_tier: Tier label for customers below all thresholds.
        upper_tiers: Tier labels with their inclusive lower bounds.
    """

    metropolitan_cities: Sequence[str] = US_CAPITALS
    vip_coupon: int = 5
    base_tier: str = BASE_TIER
    upper_tiers: Sequence[tuple[str, int]] = UPPER_TIERS

    @classmethod
    def from_json(cls, text: str) -> BusinessPolicy:
        """Create a policy from a JSON object, using the defaults for any omitted attributes."""
        return cls(**json.loads(text))


DEFAULT_POLICY = BusinessPolicy()
