"""URL filtering against allowlists and blocklists of any size.

A blocked Bloom filter rules out most pages map-side. Only candidate matches go on to an exact hash
join, which removes the filter's false positives. No Python runs on the executors.
"""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import materialize, with_columns_evaluated_once
from holdfast.llm.bloom import BloomFilter
from holdfast.llm.corpus import unpack_struct
from holdfast.operators.joins import salted_left_join

RULE_SCHEMA = "host string, path string, verdict string"
# Larger lists use a shuffle join with salting for hot keys.
BROADCAST_BYTES = 16 * 1024 * 1024

_ENTRY_OVERHEAD_BYTES = 96
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, credentials, ``www.``, default ports, index page, trailing slashes,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.rtrim(F.regexp_replace(url_path(url), r"/index\.html?\z", ""), F.lit("/"))
    params = F.split(_url_part(url, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to pages with a ``url``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule sets the verdict, ``allow`` or ``block``; ties resolve to ``block``. If
    none matches, ``rule`` is null and the page is blocked if it is ``listed``, meaning that its
    canonical URL matches that of a ``url`` in ``blocklist``.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Rows are
    evaluated independently, regardless of id, length or duplicates. Existing columns with the
    output names are overwritten; others pass through. Rules and blocklist entries are deduplicated,
    and those without a host are ignored. Any input may be empty.
    """
    entries = materialize(_build_lookup_entries(rules, blocklist))
    stats = entries.agg(
        F.count("*").alias("entries"),
        F.count("host").alias("rules"),
        F.count_if(F.expr("host IS NOT NULL AND blocks IS NULL")).alias("unclear"),
        F.sum(2 * F.octet_length("key") + _ENTRY_OVERHEAD_BYTES).alias("bytes"),
        F.collect_set(F.array_size(F.split("host", r"\."))).alias("host_depths"),
        F.collect_set(F.length("rule") - F.length("host")).alias("path_lengths"),
    ).first()
    if stats.unclear:
        raise DataError(f"{stats.unclear:,} rules say neither allow nor block.")
    hosts = entries.filter("host IS NOT NULL").select(
        _lookup_key("host", F.col("host"))
    )
    bloom = BloomFilter.of(
        entries.select("key").union(hosts), stats.entries + stats.rules
    )

    url = F.col("url").cast("string")
    parsed = with_columns_evaluated_once(
        pages.select(F.struct("*").alias("page"), url),
        host=url_host(url),
        path=url_path(url),
        url_key=_lookup_key("url", canonical_url(url)),
    )
    domains = [F.substring_index("host", ".", -depth) for depth in stats.host_depths]
    probe_keys = [
        F.col("url_key"),
        *(_lookup_key("host", domain) for domain in domains),
    ]
    is_candidate = reduce(or_, map(bloom.might_contain, probe_keys))
    candidate_pages = parsed.filter(is_candidate)

    keys = F.concat(
        F.array("url_key"),
        *(_candidate_rule_keys(d, stats.path_lengths) for d in domains),
    )
    candidate_keys = candidate_pages.select("url", F.explode(keys).alias("key"))
    matches = _verify_candidate_matches(
        candidate_keys.filter(bloom.might_contain(F.col("key"))), entries, stats.bytes
    )
    candidate_pages = candidate_pages.withColumn(
        "spread", F.hash(F.col("page").cast("string"))
    )
    annotated = salted_left_join(candidate_pages, matches, "url", "spread")
    annotated = annotated.unionByName(
        parsed.filter(~is_candidate), allowMissingColumns=True
    )

    is_blocked = F.coalesce("best.blocks", "listed")
    return unpack_struct(
        annotated,
        "page",
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.when(is_blocked, "block").otherwise("allow"),
        listed=F.coalesce("listed", F.lit(False)),
    )


def _url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _lookup_key(kind: str, *parts: Column) -> Column:
    return F.concat(F.lit(f"{kind} "), *parts).alias("key")


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build one row per ``key``: a rule with ``host`` and ``blocks``, or a blocklisted URL."""
    host = _ascii_lower(F.col("host"))
    rule = F.concat(host, F.coalesce("path", F.lit("")))
    blocks = F.expr(
        "CASE verdict WHEN 'block' THEN true WHEN 'allow' THEN false END AS blocks"
    )
    entries = rules.filter(host != "")
    entries = entries.select(
        _lookup_key("rule", rule), host.alias("host"), rule.alias("rule"), blocks
    )
    if blocklist is not None:
        url_key = _lookup_key("url", canonical_url(F.col("url").cast("string")))
        urls = (
            with_columns_evaluated_once(blocklist.select("url"), key=url_key)
            .select("key")
            .dropna()
        )
        entries = entries.unionByName(urls, allowMissingColumns=True)
    return entries.groupBy("key", "host", "rule").agg(F.max("blocks").alias("blocks"))


def _candidate_rule_keys(domain: Column, path_lengths: list[int]) -> Column:
    """Return the keys of all rules for ``domain`` that could match a page's path."""
    lengths = F.lit(path_lengths).cast("array<int>")
    prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))
    return F.transform(
        prefix_lengths,
        lambda length: _lookup_key("rule", domain, F.left("path", length)),
    )


def _verify_candidate_matches(
    candidate_keys: DataFrame, entries: DataFrame, entry_bytes: int | None
) -> DataFrame:
    """Return the ``best`` rule and ``listed`` flag for each ``url`` with an exact key match."""
    entries = entries.select("key", "rule", "blocks", F.isnull("rule").alias("listed"))
    if (entry_bytes or 0) <= BROADCAST_BYTES:
        matches = candidate_keys.join(F.broadcast(entries), "key")
    else:
        matches = salted_left_join(
            candidate_keys, entries.hint("shuffle_hash"), "key", "url"
        ).dropna(subset="listed")
    rule_priority = F.when(
        ~F.col("listed"), F.struct(F.length("rule"), "blocks", "rule")
    )
    return matches.groupBy("url").agg(
        F.max(rule_priority).alias("best"), F.max("listed").alias("listed")
    )
