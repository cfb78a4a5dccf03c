"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words() -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``."""
    return F.size(words()).cast("long")


def text_key() -> Column:
    """Hash ``text`` to a 16-byte key, to avoid shuffling the full text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1), so task retries give the same result."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
