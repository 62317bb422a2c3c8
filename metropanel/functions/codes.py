"""Geography codes: id text, name cleaning and the fixed code recodings.

The recoding tables are small and fixed, so they are applied as literal map
lookups inside the projection (no join, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIONAL_ID = "99999"
NATIONAL_NAME = "United States"

# Labor-series area codes: legacy metro code -> current metro code (29 pairs).
LABOR_AREA_RECODES = {
    "70750": "12620", "70900": "12700", "71050": "12740", "71350": "13540", "71500": "13620",
    "71650": "14460", "71950": "14860", "72400": "15540", "72700": "18180", "19380": "19430",
    "73450": "25540", "73750": "28300", "73900": "29060", "74350": "30100", "74650": "30340",
    "74950": "31700", "75700": "35300", "76450": "35980", "36860": "36837", "76600": "38340",
    "76750": "38860", "39140": "39150", "77200": "39300", "77650": "40860", "78100": "44140",
    "78400": "45860", "78500": "47240", "11680": "49060", "79600": "49340",
}

# Permit survey CBSA codes: legacy code -> current metro code.
PERMIT_CODE_RECODES = {"19380": "19430", "31100": "31080", "39140": "39150", "42060": "42200"}

# Sales feed: metro division code -> metro code, and the feed's national id.
SALES_ID_RECODES = {
    "16984": "16980", "19124": "19100", "31084": "31080", "41884": "41860", "1400": NATIONAL_ID,
}

# Demographic enrichment: national geography id -> national market id.
ENRICHMENT_ID_RECODES = {"102001": NATIONAL_ID}

METRO_SUFFIX = " Metropolitan Statistical Area"


def id_text(col: Column | str) -> Column:
    """A numeric geography id as decimal text without padding."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def recode(col: Column | str, pairs: dict[str, str]) -> Column:
    """Whole-value recoding in one pass: mapped codes change, all others pass through."""
    col = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(v) for kv in sorted(pairs.items()) for v in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def clean_market_name(col: Column | str) -> Column:
    """Remove every occurrence of the metropolitan-area suffix, case-sensitively."""
    col = F.col(col) if isinstance(col, str) else col
    return F.replace(col, F.lit(METRO_SUFFIX), F.lit(""))
