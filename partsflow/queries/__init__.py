"""Every job and report as a function of a session and a folder of source tables.

They use the reporting year below, and those that publish do so to a new scratch schema. Beside
each module, ``<module>_sql`` states the same results in plain DuckDB SQL, which the tests compare with.
"""

from datetime import date, datetime, timezone

from partsflow.functions.dates import year_end
from partsflow.plans.market_job import REPORTING_YEAR

YEAR = REPORTING_YEAR
AS_OF = year_end(YEAR)
FIRST_YEAR = 2020
CLOSED_AT = datetime(2026, 1, 10, tzinfo=timezone.utc)
RELEASE_CUTOFFS = tuple(
    date(YEAR + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(1, 7)
)
