"""Default partner keyword and reporting period for the named queries."""

from datetime import date

from gapsight.functions.dates import DayRange

KEYWORD = "PARTNER"

# The run date. A daily report covers the previous day.
AS_OF = date(2024, 3, 1)

PERIOD = DayRange(date(2023, 12, 1), date(2024, 2, 29))

# The initial load splits historical data into batches at the start of each of these load dates.
BATCH_BOUNDARIES = (date(2024, 2, 1),)
