"""Business rules, passed to operators as arguments so each retailer can supply its own."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningRules:
    """Rules that determine which invoice lines are valid purchases."""

    # Non-product ledger entries (postage, fees, discounts, manual and test postings).
    admin_codes: tuple[str, ...] = (
        "POST",
        "C2",
        "M",
        "BANK CHARGES",
        "TEST001",
        "TEST002",
        "PADS",
        "ADJUST",
        "D",
        "ADJUST2",
        "SP1002",
    )
    # Catalog code format: five digits followed by optional variant letters.
    standard_code: str = r"\A[0-9]{5}[A-Za-z]*\z"
    # Absolute values above these thresholds are treated as data entry errors.
    max_price: float = 25_000.0
    max_quantity: int = 50_000


@dataclass(frozen=True)
class ChurnPolicy:
    """Inactivity thresholds for churn, based on the customer's highest-spend product segment."""

    # Days without a purchase after which a customer has churned, by segment.
    horizon_days: Mapping[int, int] = field(
        default_factory=lambda: {0: 139, 1: 158, 2: 269}
    )
    other_horizon_days: int = 160
    unsegmented_horizon_days: int = 139
    # Median days between purchases, by segment.
    usual_gap_days: Mapping[int, float] = field(
        default_factory=lambda: {0: 26.9, 1: 32.0, 2: 48.9}
    )
    other_gap_days: float = 32.0
    # Days held out after the snapshot, so that even the longest horizon is fully observed.
    holdout_days: int = 269
    # Default return recency for customers with no returns.
    never_returned_days: int = 270


DEFAULT_RULES = CleaningRules()
DEFAULT_POLICY = ChurnPolicy()
