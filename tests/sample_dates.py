"""Fixed as-of dates for the sample exports, for queries that default to the current date."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

_DEFAULT_DATE_PARAMS = {
    "run_date": date(2024, 1, 15),
    "run_dates": (date(2024, 1, 29), date(2024, 2, 19)),
    "exported_at": datetime(2024, 1, 15),
    "origin": date(2023, 12, 18),
    "months": ("2023-11", "2023-12"),
}
_CUTOFFS = {
    "cancellation_risk": date(2023, 7, 1),
    "customer_erasure": date(2022, 1, 15),
    "customer_repurchase": date(2023, 10, 17),
    "product_recommendations": date(2023, 10, 1),
}


def bind_date_params(query: Callable[..., DataFrame]) -> partial[DataFrame]:
    date_params = {**_DEFAULT_DATE_PARAMS, "cutoff": _CUTOFFS.get(query.__name__)}
    accepted_names = inspect.signature(query).parameters.keys() & date_params.keys()
    return partial(query, **{name: date_params[name] for name in accepted_names})
