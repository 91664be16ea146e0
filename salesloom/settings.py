"""Business settings and the constants used in stored tables."""

from __future__ import annotations

from dataclasses import dataclass

DIRECT = "direct"
DISTRIBUTOR = "distributor"
CHANNELS = (DIRECT, DISTRIBUTOR)

# The column that identifies a buyer in each channel.
BUYER_COLUMN = {DIRECT: "customer_id", DISTRIBUTOR: "customer_name"}

WEB = "web"
MOBILE = "mobile"
TARGETS = (WEB, MOBILE)

SEGMENT_CATEGORY = "rfm"
CUSTOM_RANGE = "custom_date"

# The dt_range value for segmentation documents, which cover the full history.
NO_RANGE = "NA"

UNKNOWN_CITY = "CITY NA"


@dataclass(frozen=True)
class Settings:
    """Business-specific configuration.

    Attributes:
        aggregate_account: Buyer whose lines roll up the distributor channel; excluded from charts.
        country: Country appended to every address for geocoding.
        family_rules: (substring of the uppercased heading, product family); the first match wins.
        carton_sizes: Per-family overrides for the number of packs per master carton.
        default_carton_size: Packs per master carton for all other products.
        preset_days: Name and length in days of each preset range, ending at the latest invoice.
        page_size: Maximum entries (companies, cities, error records) per stored JSON body.
    """

    aggregate_account: str = "Rantaira Pusatama, PT"
    country: str = "Indonesia"
    family_rules: tuple[tuple[str, str], ...] = (
        (" A", "BOOSTER A"),
        (" B", "BOOSTER B"),
        ("STARTER", "STARTER DECK"),
    )
    carton_sizes: tuple[tuple[str, int], ...] = (("STARTER DECK", 120),)
    default_carton_size: int = 720
    preset_days: tuple[tuple[str, int], ...] = (
        ("6_month", 183),
        ("3_month", 92),
        ("1_month", 31),
    )
    page_size: int = 1000


DEFAULTS = Settings()
