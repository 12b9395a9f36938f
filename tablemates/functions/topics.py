"""Parsing for the survey's topics answer, a delimited string of selected options and write-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The answer delimiter, the topic column prefix, and the topic that nearly every respondent selects,
# which makes it uninformative as a feature.
TOPIC_SEPARATOR = ", "
TOPIC_PREFIX = "Topic: "
UNIVERSAL_TOPIC = "Online risk"


def topic_tokens(answer: Column | str) -> Column:
    """Split an answer into distinct, non-empty tokens sorted by code point. Null yields an empty array."""
    tokens = F.split(F.coalesce(answer, F.lit("")), TOPIC_SEPARATOR)
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))


def extract_topic_tokens(answer: Column | str) -> Column:
    """Return the answer's tokens, excluding ``UNIVERSAL_TOPIC``."""
    return F.array_remove(topic_tokens(answer), UNIVERSAL_TOPIC)
