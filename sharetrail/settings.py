"""Configuration for the feature table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

# Canonical product names, in report display order.
PRODUCTS = (
    "Quandrivex",
    "Plimsorin",
    "Drozzafen",
    "Tulvexamor",
    "Wumbritol",
    "Yarnoquil",
    "Oskrevane",
    "Fendrizool",
)
FOCUS_PRODUCT = "Quandrivex"


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` unless ``value``, such as a window length, is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")


@dataclass(frozen=True)
class FeatureSettings:
    """The focus product and lookback windows used to compute features.

    Attributes:
        focus_product: Canonical name of the product whose market share is measured.
        sales_window: Months in the trailing mean of units, including the current month.
        events_window: Months in the trailing mean of contacts, including the current month.
        event_weights: Weights of the trailing sum of contacts, oldest month first. They are not normalised.
    """

    focus_product: str = FOCUS_PRODUCT
    sales_window: int = 3
    events_window: int = 3
    event_weights: Sequence[float] = (0.2, 0.2, 0.6)

    def __post_init__(self) -> None:
        require_positive("sales_window", self.sales_window)
        require_positive("events_window", self.events_window)
        weights = tuple(float(weight) for weight in self.event_weights)
        if not weights or not all(map(math.isfinite, weights)):
            raise ValueError(
                f"event_weights must hold one or more finite numbers, not {self.event_weights!r}"
            )
        object.__setattr__(self, "event_weights", weights)


DEFAULT_SETTINGS = FeatureSettings()
