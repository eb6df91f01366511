"""Business constants used as operator defaults."""

from dataclasses import dataclass

# Random seed for map jitter, sampling, defect injection and model training.
SEED = 7

# Hour-of-day bin edges for the heatmap. Bins are half-open: [start, end).
HOUR_EDGES = (0, 9, 17, 24)

# Charts: whisker length in IQRs, and the "hot" cell threshold as a fraction of the maximum cell value.
WHISKER_IQR_MULTIPLIER = 1.5
HOT_CELL_RATIO = 0.6

# Map: fallback coordinates for unlisted regions, marker sizing, colour tiers and order point jitter.
MAP_CENTER = (20.5937, 78.9629)
REVENUE_PER_RADIUS_UNIT = 500_000.0
MIN_MARKER_RADIUS = 5.0
TIER_QUANTILES = (0.25, 0.75)
JITTER_DEGREES = 1.0

# Latitude and longitude of the standard sales regions, used when no coordinates table is provided.
STANDARD_REGIONS = {
    "North": (28.6139, 77.2090),
    "South": (13.0827, 80.2707),
    "East": (22.5726, 88.3639),
    "West": (19.0760, 72.8777),
    "Other": MAP_CENTER,
}

PAGE_SIZE = 50


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules, fallback values and the outlier threshold for order cleaning."""

    currency_symbol: str = "₹"
    max_discount: float = 100.0
    fallback_discount: float = 0.0
    unknown_region: str = "UNKNOWN"
    other_region: str = "Other"
    fraud_multiplier: float = 3.0


DEFAULT_RULES = CleaningRules()
