"""Exponential moving averages of volatility and price range over each symbol's full history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwright.operators.series import collect_series

_INPUT_COLUMNS = ("open_time", "high_price", "low_price", "close_price", "volatility")
_OUTPUT_SCHEMA = (
    "symbol string, open_time long, true_range double, vol_ema double, ran_ema double"
)


def smooth_sessions(sessions: DataFrame, span: int = 14) -> DataFrame:
    """Compute true range, EMAs of volatility and range, and Wilder's average true range (ATR).

    The EMAs are seeded with the first session and use alpha = 2 / (span + 1). `atr_N` is seeded
    with the simple mean of the first N = span true ranges and then uses alpha = 1 / N.
    """

    def compute_indicators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            group_ids = np.repeat(np.arange(len(batch)), batch["open_time"].map(len))
            pdf = pd.DataFrame(
                {name: np.concatenate(batch[name].values) for name in _INPUT_COLUMNS}
            )
            high, low = pdf["high_price"], pdf["low_price"]
            previous_close = pdf["close_price"].groupby(group_ids).shift()
            true_range = np.fmax(high, previous_close) - np.fmin(low, previous_close)
            row_number = pdf.groupby(group_ids).cumcount() + 1
            atr_seed = (true_range.groupby(group_ids).cumsum() / span).where(
                row_number == span
            )
            atr_input = true_range.where(row_number > span, atr_seed)
            yield pd.DataFrame(
                {
                    "symbol": batch["symbol"].values[group_ids],
                    "open_time": pdf["open_time"],
                    "true_range": true_range,
                    "vol_ema": _grouped_ema(
                        pdf["volatility"], group_ids, 2 / (span + 1)
                    ),
                    "ran_ema": _grouped_ema(high - low, group_ids, 2 / (span + 1)),
                    f"atr_{span}": _grouped_ema(atr_input, group_ids, 1 / span),
                }
            )

    return collect_series(sessions, *_INPUT_COLUMNS).mapInPandas(
        compute_indicators, f"{_OUTPUT_SCHEMA}, atr_{span} double"
    )


def _grouped_ema(values: pd.Series, group_ids: np.ndarray, alpha: float) -> np.ndarray:
    return values.groupby(group_ids).ewm(alpha=alpha, adjust=False).mean().to_numpy()
