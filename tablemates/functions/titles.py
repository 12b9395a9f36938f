"""Helpers for ticket titles in the format ``<date label> - <event name> - <ticket name>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemates.functions.text import as_column

SEPARATOR = " - "
# Matches a single line with at least two separators and no hyphen before the first one.
VALID_TITLE_PATTERN = r"\A([^-\n]* - [^\n]*) - [^\n]*\z"


def is_valid_title(title: Column | str) -> Column:
    """Check whether the title has all three parts. Never returns null."""
    return F.coalesce(as_column(title).rlike(VALID_TITLE_PATTERN), F.lit(False))


def parse_title(title: Column | str, is_valid: Column) -> dict[str, Column]:
    """Split a title into ``date_label``, ``event_name`` and ``ticket_name``, each null unless ``is_valid``.

    The event name is everything between the first and last separators, so it may itself contain a separator.
    """
    label = F.substring_index(title, SEPARATOR, 1)
    ticket_name = F.substring_index(title, SEPARATOR, -1)
    prefix_length = F.length(label) + len(SEPARATOR)
    name_length = (
        F.length(title) - prefix_length - F.length(ticket_name) - len(SEPARATOR)
    )
    parts = {
        "date_label": label,
        "event_name": F.substr(title, prefix_length + 1, name_length),
        "ticket_name": ticket_name,
    }
    return {name: F.when(is_valid, part) for name, part in parts.items()}


def title_event_key(title: Column | str) -> Column:
    """Extract the event join key (the title without its ticket name), or an empty string if the title is invalid."""
    return F.regexp_extract(title, VALID_TITLE_PATTERN, 1)


def event_key(label: Column | str, event_name: Column | str) -> Column:
    """Build an event's join key, the common prefix of its ticket titles. Return null if either part is null."""
    return F.concat(label, F.lit(SEPARATOR), event_name)


def concat_titles(titles: Column | str) -> Column:
    """Concatenate an order's non-null titles with commas in line-item order, or return an empty string if none."""
    return F.concat_ws(", ", titles)
