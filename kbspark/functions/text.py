"""Text, path and naming expressions for objects in the article buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as the body of a Java regex character class:
# tab, LF, VT, FF, CR, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. U+200B and U+FEFF are not white space.
UNICODE_WHITESPACE = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# Cut lengths in code points: the classifier prompt, the warehouse preview and log lines.
PROMPT_CHARS = 1000
PREVIEW_CHARS = 500
LOG_CHARS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content: Column | str) -> Column:
    """Whole object bytes as UTF-8 text; NULL or invalid bytes give ``''``. Nothing else changes."""
    return F.coalesce(F.try_validate_utf8(_col(content).cast("string")), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """True for NULL, ``''`` or text made only of Unicode white space (Python's ``isspace``)."""
    t = _col(text)
    return t.isNull() | ~t.rlike(f"[^{UNICODE_WHITESPACE}]")


def strip_whitespace(text: Column | str) -> Column:
    """Remove Unicode white space from both ends, like Python's ``str.strip()``."""
    ws = UNICODE_WHITESPACE
    return F.regexp_replace(_col(text), f"^[{ws}]+|[{ws}]+$", "")


def text_prefix(text: Column | str, n: int) -> Column:
    """The first ``n`` code points; a cut never splits a code point."""
    return F.substring(_col(text), 1, n)


def basename(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def has_prefix(path: Column | str, prefix: str) -> Column:
    """Plain string prefix, as object listings apply it: ``bronze`` also matches ``bronze_old/``."""
    return _col(path).startswith(prefix)


def has_suffix(path: Column | str, suffix: str, ignore_case: bool = True) -> Column:
    """Suffix test, case-blind by default."""
    p = _col(path)
    if ignore_case:
        return F.lower(p).endswith(suffix.lower())
    return p.endswith(suffix)


def url_slug(link: Column | str) -> Column:
    """Keep only letters, digits, ``-`` and ``_`` of a link, case kept. Different links can collide."""
    return F.regexp_replace(_col(link), "[^\\p{L}\\p{N}_-]", "")


def bronze_path(slug: Column | str) -> Column:
    """``bronze/{slug}/{slug}.html``."""
    s = _col(slug)
    return F.concat(F.lit("bronze/"), s, F.lit("/"), s, F.lit(".html"))


def silver_path(blob_path: Column | str) -> Column:
    """Drop the last 5 characters (the ``.html`` suffix) and all folders, then ``silver/{stem}.txt``."""
    p = _col(blob_path)
    stem = F.substring_index(F.substring(p, F.lit(1), F.length(p) - 5), "/", -1)
    return F.concat(F.lit("silver/"), stem, F.lit(".txt"))
