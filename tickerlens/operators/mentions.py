"""Which texts mention which listed stocks.

Keywords come from the listings. Two match rules are offered:

- ``substring``: the text contains a keyword as a case-sensitive substring, so
  ``QI`` also matches inside ``QUIQIX``.
- ``token``: the keyword's words occur consecutively among the text's words.

Both work the same way at every size. Each keyword is filed under one of its
pieces: the first few characters of a word, or a whole word, and one that few other
keywords share, so 'First Velmora' is not looked for in every text with a
'First'. A text gives only those pieces that may file a keyword, told by a bit
table of fixed size; they are joined to the keywords by equality and confirmed on
the whole text. Texts without such a piece take no part in the join, so Spark
may broadcast or shuffle the keywords as their size demands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.sources.headlines import VALID_HEADLINES_SQL
from tickerlens.sources.listings import LISTINGS_SQL
from tickerlens.sources.posts import VALID_POSTS_SQL
from tickerlens.sources.watchlist import WATCHLIST_SQL

# Characters of a substring keyword that are looked up before the whole keyword is compared. Long pieces come
# first: thousands of companies share the first letters of their names, but few share twelve.
PIECE_LENGTHS = (12, 6, 3)
# Pieces that more keywords share are avoided: the most shared ones, up to a number.
SHARED_BY, MOST_SHARED = 3, 1000
# Size of the bit table of keyword pieces; a full table lets more pieces through but loses none.
PIECE_BITS = 65_536
# Word characters of the token rule: Unicode letters and digits, '^', '.', '&'.
TOKEN_PATTERN = r"[\p{L}\p{N}^.&]+"

KINDS = {"ticker": "ticker", "company": "company", "sector": "sector", "industry": "industry"}


def build_keywords(listings: DataFrame, kinds: tuple[str, ...] = ("ticker", "company")) -> DataFrame:
    """Per trimmed ticker: listing count and the sorted set of non-blank keyword values."""
    values = F.array(*[F.col(KINDS[k]) for k in kinds])
    return (listings.groupBy("ticker")
            .agg(F.count("*").alias("listings"),
                 F.array_sort(F.array_distinct(F.filter(
                     F.flatten(F.collect_list(values)),
                     lambda v: v.isNotNull() & (F.trim(v) != "")))).alias("keywords")))


def ticker_keywords(listings: DataFrame) -> DataFrame:
    """Keywords (ticker and company) of tickers listed exactly once."""
    return (build_keywords(listings).where(F.col("listings") == 1)
            .select("ticker", "keywords"))


def _piece_pattern(length: int) -> str:
    """Pieces of a keyword; they begin where texts seldom do, as texts are mostly lower-case letters and spaces."""
    return rf"(?s)(?=([^\p{{Ll}}\s].{{{length - 1}}}))"


def _piece_bit(piece: Column) -> Column:
    return F.pmod(F.hash(piece), F.lit(PIECE_BITS))


def _may_file(piece: Column, bits: set[int]) -> Column:
    """True for every piece that files a keyword, and rarely for another; ``bits`` are those pieces' bits."""
    longs = [0] * (PIECE_BITS // 64)
    for bit in bits:
        longs[bit // 64] |= 1 << bit % 64
    table = F.lit([v - (1 << 64) if v >> 63 else v for v in longs]).cast("array<bigint>")
    bit = _piece_bit(piece)
    return F.getbit(F.get(table, F.shiftright(bit, 6)), bit % 64) == 1


def _none_of(text: Column, needles: Column, width: int) -> Column:
    """True when ``text`` contains none of the at most ``width`` needles (a compiled test, not a lambda)."""
    cond = F.lit(True)
    for i in range(width):
        cond = cond & F.coalesce(F.instr(text, F.get(needles, i)) == 0, F.lit(True))
    return cond


def _pieces_like(text: Column, letters: dict[int, set[str]]) -> Column:
    """Distinct pieces of ``text``, of each length and from every first character that some keyword's piece has."""
    if not letters:
        return F.lit([]).cast("array<string>")
    chars = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set().union(*letters.values())))
    # The look-ahead consumes nothing, so a piece is found at every position. The text is searched once, for the
    # longest pieces, which begin with the others.
    longest = F.regexp_extract_all(text, F.lit(f"(?s)(?=([{chars}].{{0,{max(letters) - 1}}}))"), 1)
    return F.array_distinct(F.flatten(F.transform(longest, lambda p: F.array(*[F.substring(p, 1, n) for n in sorted(letters)]))))


def text_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _joined(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def filed_keywords(keywords: DataFrame, whole_words: bool) -> DataFrame:
    """Each ``keyword`` of each ``ticker`` with the piece that files it, what to look for in a text, and the keywords before it.

    The first piece that is not among the most shared ones is taken, or the first of all.
    """
    kws = F.col("keywords")
    if whole_words:
        # A keyword without any word becomes two blanks, which no joined text with words holds.
        needles = F.transform(kws, lambda k: _joined(text_words(k)))
        pieces = F.split(F.trim("_needle"), " ")
    else:
        needles = kws
        pieces = F.concat(*[F.regexp_extract_all("_needle", F.lit(_piece_pattern(n)), 1) for n in PIECE_LENGTHS],
                          F.array(F.substring("_needle", 1, PIECE_LENGTHS[-1])))
    each = (keywords.select("ticker", "keywords", needles.alias("_needles"))
            .select("ticker", "keywords", "_needles", F.posexplode("_needles").alias("_pos", "_needle"))
            .select("ticker", F.get("keywords", F.col("_pos")).alias("keyword"), "_needle",
                    F.slice("_needles", F.lit(1), F.col("_pos")).alias("_earlier"), pieces.alias("_pieces")))
    shared = (each.select(F.explode(F.array_distinct("_pieces")).alias("piece")).groupBy("piece").count()
              .where(F.col("count") > SHARED_BY).orderBy(F.col("count").desc(), "piece").limit(MOST_SHARED).collect())
    common = [r["piece"] for r in shared]
    rare = F.get(F.filter("_pieces", lambda p: ~p.isin(common)), F.lit(0)) if common else F.lit(None)
    return each.withColumn("_piece", F.coalesce(rare, F.get("_pieces", F.lit(0)))).drop("_pieces").where(F.col("_piece") != "")


def keyword_hits(texts: DataFrame, keywords: DataFrame, match: str = "substring",
                 first_only: bool = False) -> DataFrame:
    """Rows of ``texts`` joined to each ``ticker`` and ``keyword`` that they contain.

    ``texts`` needs a ``text`` column; ``keywords`` has ``ticker, keywords``.
    Output: all text columns plus ``ticker, keyword``, one row per text and
    keyword. With ``first_only`` it is one row per text and ticker, that of the
    ticker's first matching keyword, found without grouping the texts.
    """
    if match not in ("substring", "token"):
        raise ValueError(f"unknown match rule {match!r}")
    whole_words = match == "token"
    each = filed_keywords(keywords, whole_words)
    found = (each.groupBy(F.least(F.length("_piece"), F.lit(PIECE_LENGTHS[0])).alias("length"))
             .agg(F.collect_set(F.substring("_piece", 1, 1)).alias("firsts"),
                  F.collect_set(_piece_bit(F.col("_piece"))).alias("bits"),
                  F.max(F.size("_earlier")).alias("earlier")).collect())
    bits = {b for r in found for b in r["bits"]}
    if whole_words:
        words = texts.withColumn("_words", text_words(F.col("text")))
        split = words.select(*texts.columns, _joined(F.col("_words")).alias("_in"),
                             F.explode(F.array_distinct("_words")).alias("_piece"))
    else:
        in_text = _pieces_like(F.col("text"), {r["length"]: set(r["firsts"]) for r in found})
        split = texts.select(*texts.columns, F.col("text").alias("_in"), F.explode(in_text).alias("_piece"))
    hit = F.instr(F.col("_in"), F.col("_needle")) > 0
    if first_only:
        hit = hit & _none_of(F.col("_in"), F.col("_earlier"), max((r["earlier"] for r in found), default=0))
    return (split.where(_may_file(F.col("_piece"), bits)).join(each, "_piece").where(hit)
            .select(*texts.columns, "ticker", "keyword"))


def tag_substring(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows of ``texts`` joined to every ticker whose keywords occur as substrings, one per text and ticker."""
    return keyword_hits(texts, keywords, first_only=True).drop("keyword")


def tag_token(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Rows of ``texts`` joined to every ticker of which a keyword occurs as whole consecutive words."""
    return keyword_hits(texts, keywords, "token", first_only=True).drop("keyword")


def tag_mentions(texts: DataFrame, listings: DataFrame, match: str = "substring") -> DataFrame:
    """Tag each text with every singly-listed ticker it mentions.

    ``texts``: ``source, line_id, date, text`` (extra columns are carried).
    Returns ``source, line_id, ticker, date`` plus the extra columns; one row
    per text and ticker, even when several keywords of the ticker match.
    """
    tagged = keyword_hits(texts, ticker_keywords(listings), match, first_only=True).drop("text", "keyword")
    lead = ["source", "line_id", "ticker", "date"]
    return tagged.select(*lead, *[c for c in tagged.columns if c not in lead])


def resolve_tickers(listings: DataFrame, requested: DataFrame) -> DataFrame:
    """Status of each distinct requested symbol: ``ok`` with company, ``unknown`` or ``ambiguous``.

    ``requested`` has a ``ticker`` column. Comparison is exact and case-sensitive.
    """
    req = requested.select("ticker").distinct()
    lst = listings.select(F.col("ticker").alias("_t"), "company", "line_id")
    joined = req.join(lst, req.ticker == lst._t, "left")
    return (joined.groupBy("ticker")
            .agg(F.count("line_id").alias("n"), F.first("company", ignorenulls=True).alias("c"))
            .select("ticker",
                    F.when(F.col("n") == 0, "unknown").when(F.col("n") == 1, "ok")
                    .otherwise("ambiguous").alias("status"),
                    F.when(F.col("n") == 1, F.col("c")).alias("company")))


def mentioning(texts: DataFrame, listings: DataFrame, ticker: str) -> DataFrame:
    """Texts whose text contains the ticker or its listed company (case-sensitive).

    The ticker is resolved against the listings by a join, so only an ``ok``
    ticker selects anything. Output keeps the text columns.
    """
    wanted = texts.sparkSession.createDataFrame([(ticker.strip(),)], "ticker string")
    target = (resolve_tickers(listings, wanted).where(F.col("status") == "ok")
              .select(F.col("ticker").alias("_ticker"), F.col("company").alias("_company")))
    cond = ((F.instr(F.col("text"), F.col("_ticker")) > 0)
            | ((F.col("_company") != "") & (F.instr(F.col("text"), F.col("_company")) > 0)))
    return texts.join(F.broadcast(target), cond, "left_semi")


def keyword_coverage(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per ticker and keyword, the posts and headlines that hold the keyword.

    ``texts`` has ``source, text``; ``keywords`` has ``ticker, keywords``.
    Hits are counted before they are shuffled, without their texts. Keywords
    found nowhere are kept with zero counts.
    """
    hits = (keyword_hits(texts.select("source", "text"), keywords).groupBy("ticker", "keyword")
            .agg(F.count_if(F.col("source") == "post").alias("posts"),
                 F.count_if(F.col("source") == "headline").alias("headlines")))
    return (keywords.select("ticker", F.explode("keywords").alias("keyword"))
            .join(hits, ["ticker", "keyword"], "left")
            .select("ticker", "keyword", F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("headlines", F.lit(0)).alias("headlines")))


# Reference SQL (DuckDB): keyword sets of every listed ticker (ticker and company).
KEYWORDS_SQL = f"""
SELECT ticker, count(*) AS listings,
       list_sort(list_distinct(list_filter(flatten(list([ticker, company])),
                                           lambda v: v IS NOT NULL AND trim(v) <> ''))) AS keywords
FROM ({LISTINGS_SQL}) GROUP BY ticker
"""

# Reference SQL: valid posts and headlines as one text table.
TEXTS_SQL = f"""
SELECT 'post' AS source, line_id, date, text FROM ({VALID_POSTS_SQL})
UNION ALL
SELECT 'headline' AS source, line_id, date, text FROM ({VALID_HEADLINES_SQL})
"""

# Reference SQL: one row per text and singly-listed ticker whose keyword occurs as a substring.
TAG_MENTIONS_SQL = f"""
SELECT t.source, t.line_id, k.ticker, t.date
FROM ({TEXTS_SQL}) t
JOIN (SELECT ticker, keywords FROM ({KEYWORDS_SQL}) WHERE listings = 1) k
  ON len(list_filter(k.keywords, lambda x: contains(t.text, x))) > 0
"""

# Reference SQL: posts and headlines each keyword of a singly-listed ticker occurs in.
KEYWORD_COVERAGE_SQL = f"""
WITH k AS (SELECT ticker, unnest(keywords) AS keyword FROM ({KEYWORDS_SQL}) WHERE listings = 1),
m AS (SELECT k.ticker, k.keyword, t.source FROM ({TEXTS_SQL}) t JOIN k ON contains(t.text, k.keyword))
SELECT k.ticker, k.keyword,
       CAST(count(m.source) FILTER (WHERE m.source = 'post') AS BIGINT) AS posts,
       CAST(count(m.source) FILTER (WHERE m.source = 'headline') AS BIGINT) AS headlines
FROM k LEFT JOIN m ON m.ticker = k.ticker AND m.keyword = k.keyword
GROUP BY k.ticker, k.keyword
"""

# Reference SQL: status of each requested symbol of the watch lists.
RESOLVE_TICKERS_SQL = f"""
WITH req AS (SELECT DISTINCT name AS ticker FROM ({WATCHLIST_SQL}) WHERE kind = 'symbol'),
j AS (
  SELECT r.ticker, count(l.line_id) AS n, min(l.company) AS c
  FROM req r LEFT JOIN ({LISTINGS_SQL}) l ON l.ticker = r.ticker GROUP BY r.ticker
)
SELECT ticker,
  CASE WHEN n = 0 THEN 'unknown' WHEN n = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
  CASE WHEN n = 1 THEN c END AS company
FROM j
"""


# Reference SQL template: the resolution of one requested ticker (``{ticker}``), trimmed.
RESOLVED_SQL = f"""
WITH j AS (
  SELECT count(l.line_id) AS n, min(l.company) AS c
  FROM ({LISTINGS_SQL}) l WHERE l.ticker = trim('{{ticker}}')
)
SELECT trim('{{ticker}}') AS ticker,
  CASE WHEN n = 0 THEN 'unknown' WHEN n = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
  CASE WHEN n = 1 THEN c END AS company
FROM j
"""

# Reference SQL: whole-word tags, keywords tokenised with the same word rule as texts.
TAG_MENTIONS_TOKEN_SQL = f"""
WITH kw AS (SELECT ticker, unnest(keywords) AS k FROM ({KEYWORDS_SQL}) WHERE listings = 1),
kt AS (SELECT ticker, regexp_extract_all(k, '[\\p{{L}}\\p{{N}}^.&]+') AS w FROM kw),
kj AS (SELECT ticker, ' ' || array_to_string(w, ' ') || ' ' AS j FROM kt WHERE len(w) > 0),
t AS (SELECT source, line_id, date,
             ' ' || array_to_string(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}^.&]+'), ' ') || ' ' AS j
      FROM ({TEXTS_SQL}))
SELECT DISTINCT t.source, t.line_id, kj.ticker, t.date FROM t JOIN kj ON contains(t.j, kj.j)
"""
