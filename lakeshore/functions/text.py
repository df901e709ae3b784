"""String column functions: token parsing, normalisation and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only (tabs stay)."""
    return F.btrim(_col(c), F.lit(" "))


def split_token(c, index: int, sep: str = ",") -> Column:
    """Zero-based ``index``-th token of ``c`` split on ``sep``, spaces trimmed.

    NULL when the text has fewer tokens or is NULL; ``get`` never throws
    under ANSI mode, unlike ``[]``.
    """
    return trim_spaces(F.get(F.split(_col(c), sep, -1), index))


def has_token(c, index: int, sep: str = ",") -> Column:
    """True when the text has a token at ``index``; false for NULL text."""
    return F.coalesce(F.size(F.split(_col(c), sep, -1)) > index, F.lit(False))


def normalize_key(c) -> Column:
    """Match key for free text: surrounding spaces removed, then lower-cased."""
    return F.lower(trim_spaces(c))


def normalized_hash(c) -> Column:
    """MD5 hex digest of the normalised text; NULL for NULL."""
    return F.md5(normalize_key(c))


def md5_hex(c) -> Column:
    """MD5 hex digest of the UTF-8 bytes of the text exactly as stored."""
    return F.md5(_col(c))


def is_plain_integer(c) -> Column:
    """True when the text is a plain decimal integer such as ``42`` or ``-7``."""
    return _col(c).rlike(r"^-?[0-9]+$")
