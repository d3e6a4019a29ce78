"""Hash keys, and hash diffs for change detection.

A hash is the lowercase hex MD5 of its parts, each trimmed of leading and trailing spaces (U+0020
only) and uppercased using full Unicode case mapping. Differences in case or space padding therefore
never produce a new key or version, but tabs and non-breaking spaces do. Numbers and dates are
hashed as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vaultwright.functions.columns import ColumnOrName

# Null placeholder and delimiter for hash inputs. Changing either invalidates stored hashes.
NULL_TOKEN = "<NULL>"
SEPARATOR = "^^"

EMPTY_KEY_MESSAGE = "a hash key needs at least one part"

HASH_PATTERN = r"\A[0-9a-f]{32}\z"
HASH_BYTES = 16


def normalize_text(column: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert to uppercase, preserving nulls."""
    return F.upper(F.trim(column))


def build_hash_input(*parts: ColumnOrName) -> Column:
    """Build the normalized, non-null string to hash.

    Grouping by this string is equivalent to grouping by the hash, but cheaper.
    """
    if not parts:
        raise ValueError(EMPTY_KEY_MESSAGE)
    null_token = F.lit(NULL_TOKEN)
    tokens = [F.coalesce(normalize_text(part), null_token) for part in parts]
    return F.concat_ws(SEPARATOR, *tokens) if len(tokens) > 1 else tokens[0]


def hash_key(*parts: ColumnOrName) -> Column:
    """Compute a non-null, 32-character hash of one or more values. Argument order matters."""
    return F.md5(build_hash_input(*parts))


def pack_hash(column: str) -> Column:
    """Encode a hex hash as 16 bytes. Other strings are padded beyond that to avoid collisions."""
    padded = F.concat(F.lit(bytes(HASH_BYTES + 1)), F.col(column).cast("binary"))
    return F.when(F.col(column).rlike(HASH_PATTERN), F.unhex(column)).otherwise(padded)


def unpack_hash(column: ColumnOrName) -> Column:
    """Decode the output of `pack_hash` back to the original string."""
    unpadded = F.substr(column, F.lit(HASH_BYTES + 2)).cast("string")
    return F.when(F.length(column) == HASH_BYTES, F.lower(F.hex(column))).otherwise(
        unpadded
    )


def create_hash_functions(spark: SparkSession, schema: str) -> None:
    """Offer `generate_hash_key(text)` and `generate_composite_hash_key(array)` to SQL users.

    Both are SQL functions, which Spark inlines into the calling query.
    """
    token_sql = f"coalesce(upper(trim(part)), '{NULL_TOKEN}')"
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {schema}.generate_hash_key(part STRING) RETURNS STRING
        COMMENT 'Hash key of one business key'
        RETURN md5({token_sql})
    """)
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {schema}.generate_composite_hash_key(parts ARRAY<STRING>)
        RETURNS STRING
        COMMENT 'Hash key of several values, in the given order'
        RETURN CASE
            WHEN size(parts) > 0
            THEN md5(array_join(transform(parts, part -> {token_sql}), '{SEPARATOR}'))
            ELSE raise_error('{EMPTY_KEY_MESSAGE}')
        END
    """)
