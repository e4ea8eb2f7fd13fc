"""MQTT topic and topic filter helpers. ``+`` matches one level and ``#`` matches all remaining levels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    equal_null,
    get,
    lit,
    rlike,
    split,
    substring_index,
    when,
)

# Wildcards must occupy a whole level, and "#" must be last. This regex behaves the same in Java and Python.
_TOPIC_FILTER_PATTERN = r"(?s)\A(?=.)(?:(?:\+|[^/+#]*+)/)*+(?:[+#]|[^/+#]*+)(?!.)"


def split_topic(topic: Column | str) -> Column:
    """Split a topic or filter into its levels, including empty ones."""
    return split(topic, "/")


def get_topic_level(topic: Column | str, index: int) -> Column:
    """Return the topic level at a zero-based index, or null if it is out of range."""
    return get(split_topic(topic), index)


def is_valid_filter(topic_filter: Column | str) -> Column:
    """Return whether a column contains a well-formed topic filter."""
    return rlike(topic_filter, lit(_TOPIC_FILTER_PATTERN))


def topic_matches(topic: Column | str, topic_filter: str) -> Column:
    """Return whether a topic matches a constant filter. A leading wildcard never matches ``$`` system topics."""
    if not re.match(_TOPIC_FILTER_PATTERN, topic_filter):
        raise ValueError(f"malformed topic filter: {topic_filter!r}")
    levels = topic_filter.split("/")
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level)
        for level in levels
        if level != "#"
    )
    if levels[-1] == "#":
        pattern += "(?:/.*)?" if len(levels) > 1 else ".*"
    if levels[0] in ("+", "#"):
        pattern = rf"(?!\$){pattern}"
    return rlike(topic, lit(rf"(?s)\A{pattern}\z"))


def extract_topic_device(topic: Column | str, template: str) -> Column:
    """Extract the level at the template's ``{device}`` placeholder, or return null if the topic does not match."""
    prefix, suffix = template.split("{device}")
    device = substring_index(
        substring_index(topic, "/", prefix.count("/") + 1), "/", -1
    )
    return when(equal_null(concat(lit(prefix), device, lit(suffix)), topic), device)
