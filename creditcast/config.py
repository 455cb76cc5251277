"""Settings shared by every job.

Defaults describe the lender's observed window (August to November 2016, the
last month being the one that is scored) and the encodings of its files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class CreditConfig:
    # First and last observed month; every month in between is in the panel.
    first_month: date = date(2016, 8, 1)
    last_month: date = date(2016, 11, 1)
    # Money columns are stored as log_base(amount + offset).
    amount_base: float = 5.0
    amount_offset: float = 1.0
    # Purchases are kept when 0 < net < this quantile of all nets.
    outlier_quantile: float = 0.999
    # Month whose summed loans are replaced by the reported totals.
    totals_month: date = date(2016, 11, 1)
    # active_year is counted from this year.
    activation_base_year: int = 2015
    # Weekend days (Monday = 0) used for next month's workday counts.
    weekend_days: tuple[int, ...] = (6, 0)
    # Threshold used when zeroing small predictions.
    small_prediction_threshold: float = 2.0
    # Ranges that distributed ranking sorts rows into; None leaves it to Spark.
    rank_buckets: int | None = None
    seed: int = 42

    @property
    def n_months(self) -> int:
        return (
            (self.last_month.year - self.first_month.year) * 12
            + self.last_month.month
            - self.first_month.month
            + 1
        )

    def months(self) -> list[date]:
        out = []
        y, m = self.first_month.year, self.first_month.month
        for _ in range(self.n_months):
            out.append(date(y, m, 1))
            m += 1
            if m > 12:
                y, m = y + 1, 1
        return out

    @property
    def training_months(self) -> list[date]:
        return self.months()[:-1]

    @property
    def window_end(self) -> date:
        """First day after the observed window."""
        last = self.last_month
        return date(last.year + (last.month == 12), last.month % 12 + 1, 1)


DEFAULT = CreditConfig()
