"""Column functions for parsing and resolving URLs and extracting redirects from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip them; the capture group holds link and meta tags.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from after the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return lower_ascii(_extract_url_part(url, 1))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Return the path, from after the host up to `?` or `#`; empty if there is no `://`."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize `url` to its host, path and query, dropping the scheme and fragment. Null if there is no host."""
    return concat(
        nullif(host(url), lit("")),
        lit("/"),
        substr(path(url), lit(2)),
        _extract_url_part(url, 3),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def extract_alias_targets(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta-refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html, lit(_HEAD_TAGS), 1)
    return F.filter(transform(tags, extract_target), lambda target: target != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to an absolute URL; null if it does not refer to a web resource."""

    def extract_base_prefix(pattern: str) -> Column:
        return nullif(regexp_extract(base, pattern, 0), lit(""))

    base_dir = concat(regexp_extract(path(base), "^(.*)/", 1), lit("/"))
    reference_path = regexp_extract(reference, "^[^?#]*", 0)
    absolute_path = when(reference.startswith("/"), reference_path).otherwise(
        concat(base_dir, reference_path)
    )
    query_and_fragment = regexp_extract(reference, "[?#].*", 0)
    return (
        when(
            reference.rlike("(?i)^[a-z][a-z0-9+.-]*:"),
            when(reference.rlike("^[^:]*://"), reference),
        )
        .when(
            reference.startswith("//"),
            concat(extract_base_prefix("^[^/]*:"), reference),
        )
        .when(
            reference.startswith("?"), concat(extract_base_prefix("^[^?#]*"), reference)
        )
        .when(
            reference.startswith("#"), concat(extract_base_prefix("^[^#]*"), reference)
        )
        .otherwise(
            concat(
                extract_base_prefix("^[^/]*//[^/?#]*"),
                _remove_dot_segments(absolute_path),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = when(segment == ".", acc).otherwise(concat(acc, lit("/"), segment))
        return when(segment == "..", regexp_extract(acc, "^(.*)/", 1)).otherwise(
            appended
        )

    terminated_path = regexp_replace(absolute_path, r"/\.\.?$", "$0/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
