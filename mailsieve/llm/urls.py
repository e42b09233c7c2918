"""Apply URL allow and block rules to web pages, and propagate blocks to their aliases.

Redirects and canonical links mark two URLs as aliases of the same page. A block on any URL in an
alias group, even one that was never crawled, applies to the whole group. Only a page's own allow
rule takes precedence, so a page cannot unblock its aliases by pointing at an allowed site.

Only DataFrame functions are used. The HTML is read once and never shuffled.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from mailsieve.llm.components import connected_components
from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TAG = r"""(?is)^link(?=\s).*?\srel\s*=\s*["']?canonical\b"""
_REFRESH_TAG = r"""(?is)^meta(?=\s).*?\shttp-equiv\s*=\s*["']?refresh\b"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)
_TRACKING_PARAMETER = r"^(utm_\w*|gclid|fbclid|msclkid)(=|$)|^$"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self} needs the verdict allow or block, a host, and a path from the root"
            )

    @property
    def name(self) -> str:
        """The ASCII-lowercased host followed by the path."""
        return self.host.encode().lower().decode() + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return a verdict for every row of ``pages`` (``page_id``, ``url``, ``html``), including duplicates.

    ``rule`` is the longest rule matching the page's own URL, with allow winning ties, and determines
    ``verdict``. An unmatched page is blocked if any alias is, and otherwise allowed. ``blocked_by``
    names the blocking rule (the lexicographic minimum if there are several), and ``alias_group`` is
    the group's minimum normalised URL. Aliases come from canonical links, meta refresh tags, and the
    ``url`` and ``target`` columns of a crawler's ``redirects``. A null URL, or one without a host,
    is allowed and has no aliases.
    """
    parsed = checkpoint_to_shared_folder(
        pages.select(
            "page_id", "url", _extract_link_targets(col("html")).alias("targets")
        )
    )
    links = parsed.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = checkpoint_to_shared_folder(
        links.withColumn("target", _resolved(col("url"), col("target")))
    )
    aliases = connected_components(
        links.select(
            *(_normalise_url(col(name)).alias(name) for name in ("url", "target"))
        )
    )

    def with_rule_and_alias_group(df: DataFrame) -> DataFrame:
        url = col("url")
        df = df.withColumns(
            {"host": url_host(url), "path": url_path(url), "node": _normalise_url(url)}
        )
        df = lookup(df.withColumn("own", _match_longest_rule(rules)), aliases, ["node"])
        return df.withColumn("alias_group", coalesce("component", "node"))

    urls = parsed.select("url").union(links.select(explode(array("url", "target"))))
    blocked_groups = (
        with_rule_and_alias_group(urls)
        .filter("NOT own.allows")
        .groupBy("alias_group")
        .agg(F.min("own.rule").alias("group_rule"))
    )
    blocked_by = expr(
        "CASE WHEN own IS NULL THEN group_rule WHEN NOT own.allows THEN own.rule END"
    )
    return lookup(
        with_rule_and_alias_group(parsed.drop("targets")),
        checkpoint_to_shared_folder(blocked_groups),
        ["alias_group"],
    ).select(
        "page_id",
        "host",
        "path",
        "own.rule",
        when(blocked_by.isNull(), ALLOW).otherwise(BLOCK).alias("verdict"),
        blocked_by.alias("blocked_by"),
        "alias_group",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest rule matching ``host`` and ``path``.

    Rules with the same host label count, path length and verdict share a single set lookup.
    """
    rule_groups = defaultdict(list)
    for rule in rules:
        rule_groups[
            rule.host.count(".") + 1, len(rule.path), rule.verdict == ALLOW
        ].append(rule.name)
    matches = [lit(None).cast("struct<size: int, allows: boolean, rule: string>")] * 2
    for (n_labels, path_length, allows), names in rule_groups.items():
        name = concat(
            substring_index("host", ".", -n_labels), substring("path", 1, path_length)
        )
        candidate = struct(
            length(name).alias("size"), lit(allows).alias("allows"), name.alias("rule")
        )
        matches.append(when(name.isin(names), candidate))
    return greatest(*matches)


def _extract_link_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_TAG), regexp_extract(tag, _CANONICAL_TARGET, 1)
        )
        raw_target = canonical.when(
            tag.rlike(_REFRESH_TAG), regexp_extract(tag, _REFRESH_TARGET, 1)
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = transform(regexp_extract_all(html, lit(_HEAD_TAGS), 1), extract_target)
    return array_distinct(F.filter(targets, lambda target: target != ""))


def _resolved(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""

    def prepend_base(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base_url, prefix_pattern, 0), link)

    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base(r"^[^:/?#]*:"))
        .when(link.startswith("/"), prepend_base(r"^[^?#]*?://[^/?#]*"))
        .when(link.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(link.startswith("#"), base_url)
        .when(
            url_path(base_url) == "",
            concat(regexp_extract(base_url, r"^[^?#]*", 0), lit("/"), link),
        )
        .otherwise(prepend_base(r"^[^?#]*/"))
    )


def _normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent forms compare equal; return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, dot segments, trailing slash, tracking
    parameters and fragment.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*$", "")
        child = concat_ws("/", acc, segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin(".", ""), acc)
            .otherwise(child)
        )

    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = url_path(url)
    path = when(
        path.contains("/."), aggregate(split(path, "/"), lit(""), resolve_segment)
    ).otherwise(path)
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)),
        "&",
    )
    normalised = concat(nullif(host, lit("")), rtrim(path, lit("/")), lit("?"), query)
    return rtrim(normalised, lit("?"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
