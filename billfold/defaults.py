"""Default dates for the named queries. Jobs do not use these defaults."""

from datetime import UTC, date, datetime

# Reporting date.
AS_OF = date(2024, 3, 15)
# Custom time range for the dashboard.
CHART_FROM = datetime(2024, 1, 10, 15, 30, tzinfo=UTC)
CHART_TO = datetime(2024, 2, 29, 8, tzinfo=UTC)
# Scheduled date processed by a daily run.
RUN_DATE = date(2024, 3, 5)
# Audit timestamp for rows written by a load.
RUN_TIME = datetime(2024, 4, 10, 2, tzinfo=UTC)
# Deliveries at or after this time restate previously loaded data.
RESTATED_FROM = datetime(2024, 3, 4, tzinfo=UTC)
# Time of the month-end close.
CLOSED_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)
# Models are trained on data before this cutoff and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
# Last day of training data for forecasts.
FORECAST_FROM = date(2024, 3, 6)
