"""String normalisation and comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. Spark's default trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_DIGEST_LENGTH = 64


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Nulls are preserved and blank strings become empty."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming by character set is slow, so skip the common case of visible ASCII at both ends.
    is_trimmed = (
        (text >= "!") & (text <= "~") & F.substring(text, -1, 1).between("!", "~")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def tidy_lower(text: Column | str) -> Column:
    """Trim and lowercase a string, preserving accents and inner whitespace."""
    return F.lower(strip(text))


def tidy_upper(text: Column | str) -> Column:
    """Trim and uppercase a string, preserving accents and inner whitespace."""
    return F.upper(strip(text))


def stand_in(text: Column) -> Column:
    """Return a compact comparison key: the string itself if short, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
