"""Stored timeline responses: JSON pages holding an HTML fragment of post elements.

Decoding the JSON and every later step are built-in Spark expressions. Only
the HTML walk runs in Python, in a function with the standard
library's ``html.parser``: Spark has no HTML parser, and its XPath functions
reject HTML that is not well-formed XML. Pages are parsed where they are
stored, a few at a time, with no shuffle.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import WHITE_SPACE_RE2

# Ship this module's parser with the task, so Python workers need no install
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = ("items_html STRING, min_position STRING, has_more_items BOOLEAN, "
               "new_latent_count INT")

# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def scan_timeline_pages(raw: DataFrame) -> DataFrame:
    """Pages whose JSON decodes and whose ``items_html`` is not blank."""
    page = F.from_json(F.col("body"), PAGE_SCHEMA)
    return (raw.select("page_id", "account", "fetched_at", page.alias("p"))
            .where(F.col("p").isNotNull()
                   & (F.length(F.regexp_replace(F.col("p.items_html"), r"(?U)\s+", "")) > 0))
            .select("page_id", "account", "fetched_at",
                    F.col("p.items_html").alias("items_html"),
                    F.col("p.min_position").alias("min_position")))


class _PostParser(HTMLParser):
    """Collects the fields of each ``div.js-stream-tweet`` that is not withheld."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.posts: list[dict] = []
        self.stack: list[tuple[str, set[str]]] = []
        self.post: dict | None = None
        self.post_depth = -1
        self.text_depth = -1
        self.user_depth = -1
        self.user_b_depth = -1
        self.count_kind: str | None = None
        self.count_depth = -1

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        classes = set(a.get("class", "").split())
        depth = len(self.stack)
        if tag not in VOID_TAGS:
            self.stack.append((tag, classes))
        if self.post is None:
            if tag == "div" and "js-stream-tweet" in classes and "withheld-tweet" not in classes:
                self.post = {"post_id": a.get("data-tweet-id"), "path": a.get("data-permalink-path"),
                             "username": None, "author_id": None, "epoch": None,
                             "retweets_raw": None, "favorites_raw": None, "text": None,
                             "geo": "", "urls": []}
                self.post_depth = depth
            return
        p = self.post
        if "data-expanded-url" in a:
            p["urls"].append(a["data-expanded-url"])
        if tag == "a" and "js-user-profile-link" in classes and p["author_id"] is None:
            p["author_id"] = a.get("data-user-id")
        elif tag == "span" and "username" in classes and p["username"] is None and self.user_depth < 0:
            self.user_depth = depth
        elif tag == "b" and self.user_depth >= 0 and p["username"] is None:
            self.user_b_depth = depth
            p["username"] = ""
        elif tag == "p" and "js-tweet-text" in classes and p["text"] is None:
            self.text_depth = depth
            p["text"] = ""
        elif tag == "span" and "js-short-timestamp" in classes and p["epoch"] is None:
            p["epoch"] = a.get("data-time")
        elif tag == "span" and "Tweet-geo" in classes:
            p["geo"] = a.get("title", "")
        elif tag == "span" and "ProfileTweet-action--retweet" in classes:
            self.count_kind, self.count_depth = "retweets_raw", depth
        elif tag == "span" and "ProfileTweet-action--favorite" in classes:
            self.count_kind, self.count_depth = "favorites_raw", depth
        elif tag == "span" and "ProfileTweet-actionCount" in classes and self.count_kind:
            if p[self.count_kind] is None:
                p[self.count_kind] = a.get("data-tweet-stat-count")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        idx = None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                idx = i
                break
        if idx is None:
            return
        del self.stack[idx:]
        depth = idx
        if self.text_depth >= 0 and depth <= self.text_depth:
            self.text_depth = -1
        if self.user_b_depth >= 0 and depth <= self.user_b_depth:
            self.user_b_depth = -1
            self.user_depth = -1
        if self.user_depth >= 0 and depth <= self.user_depth:
            self.user_depth = -1
        if self.count_kind and depth <= self.count_depth:
            self.count_kind, self.count_depth = None, -1
        if self.post is not None and depth <= self.post_depth:
            self.posts.append(self.post)
            self.post, self.post_depth = None, -1
            self.text_depth = self.user_depth = self.user_b_depth = -1
            self.count_kind, self.count_depth = None, -1

    def handle_data(self, data):
        if self.post is None:
            return
        if self.text_depth >= 0:
            self.post["text"] += data
        if self.user_b_depth >= 0:
            self.post["username"] += data

    def finish(self) -> list[dict]:
        self.close()
        if self.post is not None:
            self.posts.append(self.post)
            self.post = None
        return self.posts


def parse_post_elements(html: str) -> list[dict]:
    """Fields of every non-withheld post element of one HTML fragment."""
    parser = _PostParser()
    parser.feed(html or "")
    return parser.finish()


def _to_int(value):
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


POST_SCHEMA = ("post_id STRING, username STRING, author_id BIGINT, epoch BIGINT, retweets_raw STRING, "
               "favorites_raw STRING, text STRING, path STRING, geo STRING, urls ARRAY<STRING>")
EXTRACTED_SCHEMA = f"page_id BIGINT, {POST_SCHEMA}"


def _posts_of(html: str) -> list[dict]:
    return [p | {"author_id": _to_int(p["author_id"]), "epoch": _to_int(p["epoch"])} for p in parse_post_elements(html)]


def extract_posts(pages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per page and non-withheld post element, fields as written in the HTML.

    ``carry`` names page columns (such as ``account``, ``fetched_at``) copied
    onto each post row.
    """
    # Spark hands rows to a plain function about a hundred at a time, but to one on Arrow data up to
    # 10,000, which are many large pages. Nondeterministic: never called twice for a page.
    posts = F.udf(_posts_of, f"array<struct<{POST_SCHEMA}>>", useArrow=False).asNondeterministic()
    return (pages.select("page_id", posts("items_html").alias("_posts"), *carry)
            .select("page_id", F.inline("_posts"), *carry))


def typed_fields(host: str = "https://posts.example") -> dict:
    """Typed post columns computed from the raw extracted fields, by name."""
    def count(c):
        cleaned = F.replace(F.col(c), F.lit(","), F.lit(""))
        return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("int"))

    ts = F.timestamp_seconds(F.col("epoch"))
    return {
        "retweets": count("retweets_raw"),
        "favorites": count("favorites_raw"),
        "ts": ts,
        "permalink": F.concat(F.lit(host), F.col("path")),
        "urls_joined": F.array_join(F.col("urls"), ","),
        "date": F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("epoch") / 86400).cast("int")),
        "formatted_date": F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "EEE MMM dd HH:mm:ss '+0000' yyyy"),
    }


def post_fields(extracted: DataFrame, host: str = "https://posts.example") -> DataFrame:
    """Integer counts without thousands commas, UTC time, link, joined URLs and long date."""
    typed = typed_fields(host)
    return extracted.select("page_id", "post_id", *[c.alias(n) for n, c in typed.items() if n != "date"])


# Reference SQL (DuckDB): decoded pages whose items_html is not blank.
TIMELINE_PAGES_SQL = f"""
WITH j AS (
  SELECT page_id, account, fetched_at, json_extract_string(body, '$.items_html') AS items_html,
         json_extract_string(body, '$.min_position') AS min_position
  FROM timeline_pages WHERE json_valid(body)
)
SELECT * FROM j WHERE length(regexp_replace(items_html, '{WHITE_SPACE_RE2}', '', 'g')) > 0
"""
