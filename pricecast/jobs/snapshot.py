"""Refresh the actual hourly prices shown on the live chart."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from pricecast.functions.clock import Period
from pricecast.operators.extracts import union_all
from pricecast.operators.live import compute_hourly_actuals
from pricecast.providers import Provider
from pricecast.session import run_concurrently
from pricecast.sources.formats import CSV
from pricecast.sources.outputs import publish


def refresh_live_prices(
    polls_by_provider: Mapping[Provider, DataFrame],
    spellings_df: DataFrame | None,
    period: Period,
    output_dir: str,
) -> DataFrame:
    """Overwrite each provider's CSV snapshot with the period's hourly prices, and return the union of the snapshots."""
    refresh_tasks = [
        partial(
            publish,
            compute_hourly_actuals(polls_df, provider, spellings_df, period),
            f"{output_dir}/live_{provider.code}",
            CSV,
        )
        for provider, polls_df in polls_by_provider.items()
    ]
    return union_all(
        *run_concurrently(
            next(iter(polls_by_provider.values())).sparkSession, refresh_tasks
        )
    )
