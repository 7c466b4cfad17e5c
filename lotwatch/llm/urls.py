"""Column expressions for parsing and canonicalising URLs. All accept arbitrary text."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# User info, a leading www, a trailing dot and a default port do not affect host identity.
_HOST_STRIP_PATTERN = r"(?s)\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_\w+|fbclid|gclid|msclkid)(=|\z)"

# Percent-encoded letters, digits and -._~, which are safe to decode (RFC 3986, 2.3).
_UNRESERVED_ESCAPE_PATTERN = r"(?i)\A(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the text after the first :// up to /, ? or #, with A-Z lowercased; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ? or #."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal; return null if it has no host.

    Strips the scheme, user info, www, default port, fragment and tracking parameters. Resolves
    empty and dot path segments, normalises percent-encoding and sorts the query parameters.
    """
    host = F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    segments = F.split(_normalise_percent_encoding(extract_path(url)), "/")
    cleaned_segments = F.array_remove(F.array_remove(segments, ""), ".")
    path = F.array_join(_evaluate_once(cleaned_segments, _resolve_dot_segments), "/")
    params = F.split(_normalise_percent_encoding(_extract_url_part(url, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.array_sort(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat_ws("/", host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.nvl(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a one-element array so that ``value`` is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _resolve_dot_segments(segments: Column) -> Column:
    """Remove each ".." together with the segment that it cancels.

    A sequential fold would copy the path at every step. Instead, segments are sorted by the depth
    that they push or pop, derived from the number of preceding pushes and pops. A segment is kept
    if it is the last operation at its depth.
    """

    def build_stack_ops(
        is_pop: bool, depth_fn: Callable[[Column, Column], Column]
    ) -> Column:
        steps = F.transform(
            segments, lambda name, pos: F.struct(pos.alias("at"), name.alias("name"))
        )
        return F.transform(
            F.filter(steps, lambda step: (step["name"] == "..") == is_pop),
            lambda step, i: F.struct(
                depth_fn(step["at"], i).alias("depth"), step.alias("step")
            ),
        )

    def keep_last_per_depth(sorted_ops: Column) -> Column:
        return F.filter(
            sorted_ops,
            lambda op, i: ~op["depth"].eqNullSafe(F.get(sorted_ops, i + 1)["depth"]),
        )

    pushes = build_stack_ops(
        False, lambda pos, prior_pushes: 2 * prior_pushes + 1 - pos
    )
    pops = build_stack_ops(True, lambda pos, prior_pops: pos - 2 * prior_pops)
    last_ops = _evaluate_once(F.sort_array(F.concat(pushes, pops)), keep_last_per_depth)
    resolved_segments = F.array_remove(last_ops["step"]["name"], "..")
    return F.when(F.array_contains(segments, ".."), resolved_segments).otherwise(
        segments
    )


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column, index: Column) -> Column:
        hex_code = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike(r"\A\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), rest),
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalise_escape), "")
