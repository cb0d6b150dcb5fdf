"""The HTML walk of stored timeline pages."""

from __future__ import annotations

import json

from tickerlens.sources.timeline import parse_post_elements, scan_timeline_pages

# A stored page made up for the test: one normal post with a nested tag,
# entities, a link and a place; one withheld post; one post with a count of
# 1,234 and no place.
HTML = (
    '<li><div class="tweet js-stream-tweet" data-tweet-id="11" data-permalink-path="/ann/status/11">'
    '<a class="js-user-profile-link" data-user-id="77"><span class="username u-dir">@<b>ann</b></span></a>'
    '<small class="time"><span class="_timestamp js-short-timestamp" data-time="1500000000">x</span></small>'
    '<span class="Tweet-geo" title="Birchton, QX"></span>'
    '<p class="js-tweet-text">Up &amp; away <a href="/h" data-expanded-url="https://x.example/1"><s>#</s><b>go</b></a><br>now</p>'
    '<span class="ProfileTweet-action--retweet"><span class="ProfileTweet-actionCount" data-tweet-stat-count="3">3</span></span>'
    '<span class="ProfileTweet-action--favorite"><span class="ProfileTweet-actionCount" data-tweet-stat-count="4">4</span></span>'
    '</div></li>'
    '<li><div class="tweet withheld-tweet" data-tweet-id="12"><p class="js-tweet-text">hidden</p></div></li>'
    '<li><div class="tweet js-stream-tweet" data-tweet-id="13" data-permalink-path="/bo/status/13">'
    '<a class="js-user-profile-link" data-user-id="78"><span class="username"><b>bo</b></span></a>'
    '<p class="js-tweet-text">plain</p>'
    '<span class="ProfileTweet-action--retweet"><span class="ProfileTweet-actionCount" data-tweet-stat-count="1,234">x</span></span>'
    '</div></li>'
)


def test_parse_post_elements():
    posts = parse_post_elements(HTML)
    assert [p["post_id"] for p in posts] == ["11", "13"]
    a, b = posts
    assert a["username"] == "ann" and a["author_id"] == "77" and a["epoch"] == "1500000000"
    assert a["text"] == "Up & away #gonow" and a["urls"] == ["https://x.example/1"]
    assert a["geo"] == "Birchton, QX" and a["retweets_raw"] == "3" and a["favorites_raw"] == "4"
    assert b["geo"] == "" and b["retweets_raw"] == "1,234" and b["favorites_raw"] is None


def test_blank_and_broken_pages_are_skipped(spark):
    bodies = [json.dumps({"items_html": HTML, "min_position": "a"}),
              json.dumps({"items_html": "  \n ", "min_position": "b"}),
              "not json"]
    raw = spark.createDataFrame([(i + 1, "ann", None, b) for i, b in enumerate(bodies)],
                                "page_id BIGINT, account STRING, fetched_at TIMESTAMP, body STRING")
    assert [r.page_id for r in scan_timeline_pages(raw).collect()] == [1]


def test_post_fields_types(spark):
    from tickerlens.sources.timeline import EXTRACTED_SCHEMA, post_fields
    # Extracted fields made up for the test.
    rows = [(1, "11", "ann", 77, 1500000000, "1,234", "x", "t", "/ann/status/11", "", ["u1", "u2"]),
            (1, "12", "bo", 78, 0, "", "5", "t", "/bo/status/12", "", [])]
    got = {r.post_id: r for r in post_fields(spark.createDataFrame(rows, EXTRACTED_SCHEMA)).collect()}
    assert got["11"].retweets == 1234 and got["11"].favorites is None
    assert got["11"].permalink == "https://posts.example/ann/status/11"
    assert got["11"].urls_joined == "u1,u2" and got["12"].urls_joined == ""
    assert got["11"].formatted_date == "Fri Jul 14 02:40:00 +0000 2017"
    assert got["12"].retweets is None and got["12"].favorites == 5
