"""Main text extraction from web pages, using per-host voting on container paths.

Scoring a single page is unreliable: a long comment thread can outscore a short article. However, a host has few
layouts, and scoring is correct on most of its pages. Each page therefore votes for the path of its highest-scoring
container, the votes are counted per host, and a second pass extracts the text using the top paths.

Votes are pre-aggregated before the shuffle and the top paths are broadcast when small enough, so pages are usually
not shuffled. Otherwise skewed hosts are salted.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.html_blocks import ROOT, Page
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def top_paths_per_host(
    pages: DataFrame, max_paths: int = 4, min_votes: int = 2
) -> DataFrame:
    """Return up to ``max_paths`` container ``paths`` for each ``host``, in descending order of page votes.

    Ties are broken by path. Pages with no host, or whose text is outside any container, do not vote.
    """
    page_paths = select_columns(
        pages,
        host=_extract_host(),
        path=arrow_udf(_find_best_paths, "string")(empty_if_null("html")),
    )
    vote_counts = aggregate_by(
        page_paths.filter("host IS NOT NULL"),
        "host",
        "path",
        votes=count_if(col("path") != ROOT),
    )
    eligible_paths = vote_counts.filter(col("votes") >= min_votes)
    ranked = top_n_per_group(
        eligible_paths, ["host"], [desc("votes"), "path"], max_paths, "rank"
    )
    return aggregate_by(
        ranked, "host", paths=sort_array(collect_list(struct("rank", "path"))).path
    )


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` extracted from the full ``html``, and container ``path``.

    A page uses one of its host's top paths if it contains any, and falls back to its own best container. ``winners``
    holds the top paths per host and may come from an earlier crawl. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments are removed. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line.

    Null or textless HTML gives an empty string, and a page with a null or hostless URL is scored on its own. Duplicate
    rows each vote and are each returned. Other columns are ignored, and empty input gives empty output.
    """
    winners = materialize(top_paths_per_host(pages)) if winners is None else winners
    pages_with_host = select_columns(
        pages, "page_id", "url", html=empty_if_null("html"), host=_extract_host()
    )
    pages_with_paths = lookup_join(
        pages_with_host, winners, "host", spread_by="page_id"
    )
    main_text = arrow_udf(_extract_main_texts, "struct<text: string, path: string>")(
        "html", "paths"
    )
    return select_columns(pages_with_paths, "page_id", "url", main=main_text).select(
        "page_id", "url", "main.*"
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _find_best_paths(htmls: pa.Array) -> pa.Array:
    return pa.array([Page(html.as_py()).best_path() for html in htmls], pa.string())


def _extract_main_texts(htmls: pa.Array, winners: pa.Array) -> pa.Array:
    extracted = []
    for html, paths in zip(htmls, winners.to_pylist()):
        page = Page(html.as_py())
        path = page.choose(paths or ())
        extracted.append((page.text(path), path))
    return pa.array(extracted, pa.struct({"text": pa.string(), "path": pa.string()}))
