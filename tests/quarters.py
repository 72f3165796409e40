"""The quarter hours of three months, for made-up readings."""

import pandas as pd

QUARTERS = pd.date_range("2025-10-05", "2026-01-05", freq="15min").to_pydatetime().tolist()
