"""String comparison helpers for the relational tables. Documents use exact comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, regexp_replace

# Ignores case, accents and trailing spaces.
RELATIONAL_COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(text: Column | str) -> Column:
    """Collate text so comparison, grouping and sorting ignore case, accents and trailing spaces."""
    return collate(text, RELATIONAL_COLLATION)


def digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9, preserving leading zeros."""
    return regexp_replace(text, "[^0-9]+", "")
