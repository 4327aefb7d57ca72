"""Run parameters shared by the jobs.

Jobs that depend on "now" (invoice dates, due dates, upload stamps, the year
of the week text) take an explicit ``as_of`` so that a rerun reproduces the
same output.  The defaults below are the day after the last sale in the
sample extracts and a first invoice number of 1.
"""

from __future__ import annotations

import datetime as dt

AS_OF_DATE = dt.date(2025, 6, 30)
AS_OF_TIME = dt.datetime(2025, 6, 30, 0, 0, 0)
LAST_ID = 0

# Sales tax included in on-site gross sales (14%).
ONSITE_VAT = 1.14
