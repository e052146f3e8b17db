"""Column expressions for hashing and tokenizing review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of `text`, or null for null input. Replaces text in shuffles that only test equality."""
    return F.unhex(F.sha2(text, 256))


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase runs of Unicode letters, in order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
