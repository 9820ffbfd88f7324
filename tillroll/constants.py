"""Values shared by every report."""

# Default report parameters: ten rows, sale dates 1999-08-01 to 2000-12-15 as
# Julian day numbers, both ends inclusive.
DEFAULT_K = 10
DEFAULT_START = 2451392
DEFAULT_END = 2451894

# Julian day number of 1970-01-01; date key d is that day plus (d - this).
UNIX_EPOCH_DAY_KEY = 2440588

# The five fixed sales periods: a date key below the n-th bound falls in
# period n, keys at or above the last bound fall in period 4.
PERIOD_BOUNDS = (2451485, 2451547, 2451759, 2451851)
# Label of each period, in period order 0 to 4.
PERIOD_LABELS = ("medium sales", "high sales", "low sales", "medium sales", "high sales")
