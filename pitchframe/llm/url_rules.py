"""Allow and block URLs using rule lists of any size.

A token is a sequence of the letters a to z and digits. Each rule is indexed by the rarest token that every
matching URL must contain. An equi-join on a URL's tokens retrieves its candidate rules, and regular
expressions are evaluated only for those candidates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.llm.steps import (
    aggregate_by_key,
    save_step,
    save_step_observing,
    pack_rows,
)
from pitchframe.operators.lookup import Lookup
from pitchframe.schemas import quote_identifier

ACTIONS = ("allow", "block")

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "pattern")
_TOKEN_BOUNDARY = "(?:(?<![a-z0-9])|(?![a-z0-9]))"


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _escape_regex(expr: str, punctuation: str = r"\p{Punct}") -> str:
    return rf"regexp_replace({expr}, r'({punctuation})', r'\\$1')"


def _extract_complete_tokens(pattern: str) -> str:
    """Return SQL for a pattern's tokens that are delimited on both sides. Others may be substrings of a URL token."""
    return f"regexp_extract_all({_lower(pattern)}, '(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])', 0)"


def _extract_url_part(group: int) -> str:
    return f"coalesce(regexp_extract(url, '://([^/?#]*+)([^?#]*+)', {group}), '')"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of `action`, `host` and `path`.

    A rule matches the host and all its subdomains when the URL's path starts with `path`. Host matching is
    case-insensitive and path matching is case-sensitive. A null path is treated as empty, and rows without a
    host are dropped.
    """
    valid_sites = sites.filter("host <> ''").selectExpr(
        "action", f"{_lower('host')} AS host", "coalesce(path, '') AS path"
    )
    return valid_sites.selectExpr(
        "host || path AS rule",
        "action",
        "true AS is_site",
        rf"r'\A(?:[^/]*\.)?' || {_escape_regex('host')} || r'(?=/|\z)' || {_escape_regex('path')} AS regex",
        _extract_complete_tokens("'^' || host || '^' || path") + " AS tokens",
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build case-insensitive rules that match anywhere in a URL from rows of `action` and `pattern`.

    `*` matches any text and `^` matches a token boundary: `^bets^` matches `free-bets.net` but not `alphabets.net`.
    Rows with a null or empty pattern are dropped.
    """
    escaped = _escape_regex(_lower("pattern"), r"[\p{Punct}&&[^*^]]")
    # Atomic groups match each segment once, in order, so many wildcards cannot cause catastrophic backtracking.
    regex = rf"r'(?s)\A(?>.*?' || replace(replace({escaped}, '*', ')(?>.*?'), '^', '{_TOKEN_BOUNDARY}') || ')'"
    return patterns.filter("pattern <> ''").selectExpr(
        "pattern AS rule",
        "action",
        "false AS is_site",
        f"{regex} AS regex",
        f"{_extract_complete_tokens('pattern')} AS tokens",
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest `token`: the one in the fewest URLs, then in the fewest rules.

    A rule without a complete token is indexed by the empty token, which is added to every URL.
    """
    rule_tokens = rules.selectExpr(
        "*", "explode(IF(size(tokens) > 0, array_distinct(tokens), array(''))) AS token"
    )
    url_counts = aggregate(_with_tokens(urls.select("url")), ["token"], urls="count(*)")
    token_counts = save_step(
        aggregate(rule_tokens, ["token"], rules="count(*)").join(
            url_counts, "token", "left"
        ),
        "tokens",
    )
    rarest_token = "min_by(token, struct(coalesce(urls, 0), rules, token))"
    return aggregate(
        rule_tokens.join(token_counts, "token"),
        ["rule", "action", "is_site", "regex"],
        token=rarest_token,
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict` and `pattern` columns based on each row's `url`.

    `rules` is the output of `build_site_rules`, `build_pattern_rules` or a union of both. `rule` is the longest
    matching site rule and `pattern` the longest matching pattern, or null if there is none. The verdict comes
    from the site rule, falling back to the pattern and then to `default`. Ties on length go to a blocking rule,
    then to the rule that sorts last by name.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the path
    follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`. Each distinct URL is
    evaluated once.
    """
    urls = pages.select("url").filter("url IS NOT NULL").distinct()
    is_invalid_action = f"(action IN {ACTIONS}) IS NOT TRUE"
    indexed_rules, invalid_count = save_step_observing(
        index_rules(rules, urls), "url-rules", f"count_if({is_invalid_action})"
    )
    if invalid_count or default not in ACTIONS:
        raise ValueError(f"An action must be one of {ACTIONS}.")

    url_parts = {"host": _lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    candidates = Lookup.measure(indexed_rules).join_spread(
        _with_tokens(urls), ["token"], "hash(url) & 63"
    )
    matches = with_columns(candidates, **url_parts).filter(
        f"IF(is_site, host || path, {_lower('url')}) RLIKE regex"
    )
    longest_rule = "max(struct(length(rule), action, rule))"
    best_matches = aggregate_by_key(
        matches,
        "url",
        site=f"{longest_rule} FILTER (WHERE is_site)",
        other=f"{longest_rule} FILTER (WHERE NOT is_site)",
    )

    passthrough_columns = [
        f"whole.{quote_identifier(name)}"
        for name in pages.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    verdict = f"coalesce(site.action, other.action, '{default}')"
    joined = pack_rows(pages, "url").join(best_matches, "url", "left")
    return with_columns(
        joined, **url_parts, rule="site.rule", verdict=verdict, pattern="other.rule"
    ).select(*passthrough_columns, *_OUTPUT_COLUMNS)


def _with_tokens(urls: DataFrame) -> DataFrame:
    tokens = (
        f"array_union(regexp_extract_all({_lower('url')}, '[a-z0-9]+', 0), array(''))"
    )
    return urls.selectExpr("*", f"explode({tokens}) AS token")
