"""Default settings shared across the plan packages."""

from datetime import date

# Default run date for jobs: the last crawl date in the sample tables. The command line passes
# today's date instead.
RUN_DATE = date(2018, 12, 18)
# Size of every top-k list: neighbors, recommendations and word clouds.
TOP_K = 10
SEED = 42
