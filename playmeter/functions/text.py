"""String helpers for name normalization, surrogate keys and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmeter.functions.columns import ColumnOrName
from playmeter.functions.exact import truncated_div

# The ampersand must come first to avoid double-escaping the other two entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and keep only a-z and 0-9, so comparisons ignore case and punctuation."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")


def name_join_key(name: ColumnOrName) -> Column:
    """Build a join key with ``normalize_name``. Empty keys become null so they never match."""
    return F.nullif(normalize_name(name), F.lit(""))


def surrogate_id(namespace: str, *natural_key: ColumnOrName) -> Column:
    """Hash a natural key into a 32-character surrogate key that is stable across retries and reruns."""
    return F.md5(F.concat_ws("|", F.lit(namespace), *natural_key))


def escape_html(text: ColumnOrName) -> Column:
    """Escape ``&``, ``<`` and ``>`` as HTML entities."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_decimal(value: Column) -> Column:
    """Format a decimal without trailing zeros, e.g. '95' or '104.8'. Null becomes 'inconnue'."""
    return F.coalesce(
        F.regexp_replace(value.cast("string"), r"(\.\d*[1-9])0+$|\.0+$", "$1"),
        F.lit("inconnue"),
    )


def format_duration(minutes: Column) -> Column:
    """Format whole minutes as '42 min' below two hours and as '6 h 05' otherwise."""
    hours_text = F.format_string("%d h %02d", truncated_div(minutes, 60), minutes % 60)
    return F.when(minutes >= 120, hours_text).otherwise(
        F.concat(minutes, F.lit(" min"))
    )
