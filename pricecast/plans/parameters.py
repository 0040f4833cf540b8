"""Date ranges and products used by the predefined queries."""

from datetime import date

from pricecast.functions.clock import Period
from pricecast.jobs.analysis import AnalysisRequest

RUNNING_WEEK = Period(date(2021, 2, 8), date(2021, 2, 15))
WEATHER_DATES = (date(2020, 12, 21), date(2021, 2, 14))
TIER_COMPARISON_DATES = (date(2021, 1, 5), date(2021, 1, 10))

STANDARD_PRODUCT = "orvoGO"
# Maps each of provider A's five car tiers to its report column.
TIER_COLUMNS = {
    "orvoGO": "price_go",
    "orvoMAX": "price_max",
    "orvoPRIME": "price_prime",
    "orvoNOIR": "price_noir",
    "orvoGRAND": "price_grand",
}
# Maps competing products to a common tier for cross-provider comparison.
COMPARABLE_TIERS = {
    "a": {"orvoGO": "standard", "orvoMAX": "large"},
    "b": {"pell": "standard", "pell_six": "large"},
}

ANALYSIS_REQUESTS = (
    AnalysisRequest("all"),
    AnalysisRequest(
        "workweek", products=["orvoGO"], first=date(2021, 1, 11), last=date(2021, 1, 15)
    ),
    AnalysisRequest(
        "one_day",
        products=["orvoGO", "orvoMAX"],
        first=date(2021, 1, 5),
        last=date(2021, 1, 5),
    ),
    AnalysisRequest("early", cities=["quelmora"], last=date(2020, 12, 26)),
    AnalysisRequest("recent", first=date(2021, 1, 18)),
)
