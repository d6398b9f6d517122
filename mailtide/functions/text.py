"""Column expressions for parsing campaign subjects and links."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    translate,
    when,
)

# The mailing segments (general news and city newsletters) and the subject tag that identifies a city newsletter.
NEWS, CITY = SEGMENTS = ("ACTU", "VILLE")
CITY_TAG = "contact.VILLE"

_TEMPLATE_TAG = r"(?s)\{\{.*?\}\}"
_WORD = r"[\p{L}\p{M}]+"
_URL_PATTERN = r"(?i)\Ahttps?://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def segment(subject: Column, tag: str = CITY_TAG) -> Column:
    """Return the city segment if `subject` contains `tag` (ASCII case-insensitive), otherwise the news segment."""
    return when(ascii_lower(subject).contains(ascii_lower(lit(tag))), CITY).otherwise(
        NEWS
    )


def subject_words(subject: Column) -> Column:
    """Return the distinct lowercase words in `subject`, excluding `{{ template tags }}`."""
    words = regexp_extract_all(
        regexp_replace(subject, _TEMPLATE_TAG, " "), lit(_WORD), 0
    )
    return array_distinct(transform(words, lambda word: lower(word)))


def link_host(link: Column) -> Column:
    """Extract the lowercase host and port of an HTTP(S) URL; null for other links."""
    return when(
        link.rlike(_URL_PATTERN), ascii_lower(regexp_extract(link, _URL_PATTERN, 1))
    )


def link_path(link: Column) -> Column:
    """Extract the path of an HTTP(S) URL without query, fragment or trailing slashes; null for other links."""
    return when(
        link.rlike(_URL_PATTERN), rtrim(regexp_extract(link, _URL_PATTERN, 2), lit("/"))
    )
