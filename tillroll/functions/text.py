"""String cleaning and row fingerprints."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, isnull, lit, xxhash64

# Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_WHITESPACE_LAST_BYTES = bytes(sorted({char.encode()[-1] for char in WHITESPACE}))

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip_whitespace(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column; blank strings become empty.

    Trimming by a character set is slow, so it is skipped when the first and last bytes cannot be
    whitespace.
    """
    column = quoted(name)
    start_is_clean = f"{column} >= '!' AND {column} < '~'"
    end_is_clean = f"NOT contains(X'{_WHITESPACE_LAST_BYTES.hex()}', substring(binary({column}), -1))"
    return expr(
        f"IF({start_is_clean} AND {end_is_clean}, {column}, btrim({column}, '{WHITESPACE}'))"
    )


def fingerprint(
    text_columns: Iterable[Column | str], other_columns: Sequence[str] = ()
) -> list[Column]:
    """Return a 128-bit hash of the given columns as the two ``FINGERPRINT_COLUMNS``.

    Spark's hash skips nulls, so null strings are replaced with a sentinel byte that is invalid in
    UTF-8, and a null indicator is also hashed for each of ``other_columns``.
    """
    null_sentinel = lit(b"\xff").cast("string")
    hash_inputs = [
        array(*[coalesce(column, null_sentinel) for column in text_columns]),
        *other_columns,
    ]
    hash_inputs += map(isnull, other_columns)
    return [
        xxhash64(lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
