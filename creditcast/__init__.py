"""Consumer-credit feature and forecasting library on Spark DataFrames.

Raw lender tables (users, loans, reported loan totals, purchases and app
clicks) become one feature row per user and month; MLlib tree ensembles then
forecast each user's borrowing in the following month, and the predictions of
several models are scored, compared and blended.
"""

from creditcast.config import CreditConfig

__all__ = ["CreditConfig"]
