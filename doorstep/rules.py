"""Business constants shared by the batch, streaming and ML jobs."""

from datetime import timedelta

# A delivery is late when pick-up to hand-over takes strictly longer than this.
LATE_THRESHOLD_MINUTES = 45

EARTH_RADIUS_KM = 6371.0

# Order statuses in their expected sequence, and the subset that provides the order's timestamps.
LIFECYCLE = ("placed", "cooking", "picked", "delivered")
MILESTONES = ("placed", "picked", "delivered")

ORDER_TYPES = ("Meal", "Snack", "Drinks", "Buffet")

# An order times out if it receives no events for longer than this.
IDLE_TIMEOUT = timedelta(hours=2)

# Maximum allowed difference between event time and the broker timestamp.
MAX_EVENT_TIME_SKEW = timedelta(hours=2)

# Training and prediction are limited to trips up to MAX_MODEL_DISTANCE_KM. Distances above
# IMPLAUSIBLE_DISTANCE_KM can only result from invalid coordinates.
MAX_MODEL_DISTANCE_KM = 20
IMPLAUSIBLE_DISTANCE_KM = 500

# Dispatchers' ETA heuristic: travel at city speed, plus a fixed time to park and find the address.
# Deviations within the relative tolerance are attributed to traffic and weather.
CITY_SPEED_KMH = 18
HANDOVER_MINUTES = 5
ETA_RELATIVE_TOLERANCE = 0.25

# Declared widths of the warehouse's text columns, in characters.
MAX_TEXT_LENGTH = 50
MAX_WEEKDAY_LENGTH = 10
