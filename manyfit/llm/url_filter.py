"""Allow or block pages by URL, and propagate blocks to the aliases of blocked URLs.

Redirects and canonical links indicate that two URLs serve the same page. URLs in the same connected component of these
links are aliases, and if a rule blocks one of them, the whole component is blocked. A rule matching a page's own URL
always takes precedence, so an explicitly allowed page stays allowed regardless of its aliases. Allow rules do not
propagate, since any page could otherwise unblock its component by declaring an allowed URL as canonical.
"""

import html
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.llm.components import connected_components
from manyfit.llm.frames import PassthroughColumns, scratch_tables
from manyfit.operators.partitioning import build_lookup_table_with_metrics
from manyfit.storage import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"

# Comments and scripts are matched without capturing, so that tags inside them are ignored.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule for URLs on `host` or any of its subdomains whose path starts with `path`."""

    action: str
    host: str
    path: str = "/"


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    return spark.createDataFrame(list(rules), "action string, host string, path string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the `keep` columns, `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page (`url`, `html`).

    `rules` has the `UrlRule` schema and may be of any size; rows with an unknown action or no host are ignored. The
    longest matching rule wins, and allow wins a tie. A URL with no matching rule is allowed unless one of its aliases
    is blocked, in which case `blocked_alias` holds that alias. Aliases come from the canonical links and meta refresh
    tags in `html` and from `redirects` (`url`, `target`), and need not appear in `pages`.

    A URL that is null or has no '://' has an empty host and path, no rule and no aliases. Null `html` has no links.
    Duplicate rows are preserved and ids are ignored. Result columns overwrite `keep` columns of the same name.
    """
    passthrough = PassthroughColumns(keep)
    with scratch_tables(pages.sparkSession, "url-filter") as checkpoint:
        parsed_pages = checkpoint(
            pages.select(
                *passthrough.columns(), "url", _extract_link_targets().alias("targets")
            )
        )
        links = parsed_pages.select("url", F.explode("targets").alias("target"))
        links = (
            links
            if redirects is None
            else links.union(redirects.select("url", "target"))
        )
        links = checkpoint(
            links.dropna().mapInArrow(
                _resolve_relative_urls, "url string, target string"
            )
        )

        urls = (
            parsed_pages.select("url")
            .union(links.select(F.explode(F.array("url", "target"))))
            .distinct()
        )
        matches = checkpoint(_match_rules(urls, rules))
        components = connected_components(
            links.select(_normalize_url("url"), _normalize_url("target")), checkpoint
        )

        def with_component(df: DataFrame) -> DataFrame:
            joined = df.withColumn("node", _normalize_url("url")).join(
                components, "node", "left"
            )
            return joined.withColumn("component", F.coalesce("component", "node"))

        blocked = (
            with_component(matches.filter("action = 'block'"))
            .groupBy("component")
            .agg(F.min("url").alias("alias"))
        )
        enriched = (
            with_component(parsed_pages)
            .join(checkpoint(blocked), "component", "left")
            .join(matches, "url", "left")
        )
        result_cols = {
            "host": _extract_host("url"),
            "path": _path("url"),
            "rule": F.col("rule"),
            "verdict": F.expr("coalesce(action, nvl2(alias, 'block', 'allow'))"),
            "blocked_alias": F.expr("if(action IS NULL, alias, NULL)"),
        }
        return materialize(
            passthrough.restore(enriched.withColumns(result_cols), *result_cols)
        )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_host(url: str) -> Column:
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    )


def _path(url: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def _normalize_url(url: str) -> Column:
    """Strip the scheme, fragment and tracking parameters, which never change the page. Return null without a host."""
    query = F.regexp_replace(
        F.regexp_replace(
            F.regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
        ),
        r"[?&]\z",
        "",
    )
    return F.when(
        _extract_host(url) != "",
        F.concat(_extract_host(url), F.regexp_replace(_path(url), r"^\z", "/"), query),
    )


def _extract_link_targets() -> Column:
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_TAG_PATTERN)), "")
    targets = F.transform(
        tags,
        lambda tag: F.concat(
            *(
                F.regexp_extract(tag, p, 1)
                for p in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        ),
    )
    return F.array_remove(targets, "")


def _resolve_relative_urls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def resolve_url(base_url: str, target: str) -> str | None:
        try:
            return urljoin(base_url, html.unescape(target) if ";" in target else target)
        except ValueError:
            return None

    for batch in batches:
        targets = map(
            resolve_url, batch["url"].to_pylist(), batch["target"].to_pylist()
        )
        yield batch.set_column(1, "target", pa.array(targets, pa.string()))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `action` for each URL that matches a rule, using each host suffix as a join key."""
    rules = rules.filter("action IN ('allow', 'block') AND host != ''").select(
        "action",
        _ascii_lower("host").alias("suffix"),
        F.coalesce("path", F.lit("")).alias("start"),
    )
    rules, metrics = build_lookup_table_with_metrics(
        rules, r"nvl(max(size(split(suffix, '\\.'))), 1) AS n_labels"
    )
    suffixes = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, metrics["n_labels"] + 1)
    ]
    matches = (
        urls.select(
            "url", _extract_host("url").alias("host"), _path("url").alias("path")
        )
        .withColumn("suffix", F.explode(F.array_distinct(F.array(*suffixes))))
        .join(rules, "suffix")
        .filter(F.startswith("path", "start"))
        .withColumn("rule", F.concat("suffix", "start"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("action") == "allow", F.length("suffix")
    )
    best_matches = matches.groupBy("url").agg(
        F.max_by(F.struct("rule", "action"), precedence).alias("best")
    )
    return best_matches.select("url", "best.*")
