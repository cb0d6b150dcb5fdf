"""Influence of accounts in the network of who mentions whom.

A reader walks the network: with probability ``follow`` they follow a link of the
current account, chosen in proportion to its weight, else they jump to any account.
Accounts without links are always left by a jump. An account's influence is its
long-run share of visits.

Jumps reach all accounts alike, so the shares are proportional to the one solution
``v`` of ``v = 1 + follow * (shares of links)' v``. That leaves one join and one sum
by account per step, without a total over all accounts. Only two sums and the largest
change reach the driver; the network itself stays in tables. Its joins are merges, as each
of the many steps would otherwise pass a table of accounts through the driver to all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import WHITE_SPACE_RE2, mentions, normalize_text
from tickerlens.operators.posts import DEDUPE_POSTS_SQL

# Steps between two written tables: few enough for a short plan, enough to keep writes rare.
STEPS_PER_TABLE = 4


def account_posts(posts: DataFrame) -> DataFrame:
    """``post_id, account, mentioned``: author and distinct other accounts a post mentions, in lower case.

    ``posts``: deduplicated posts with ``post_id, username, text``. A bare ``@`` names nobody.
    """
    author = F.lower("username")
    names = F.transform(mentions(normalize_text(F.col("text"))), lambda m: F.lower(F.substring(m, 2, 1 << 30)))
    others = F.filter(F.array_distinct(names), lambda n: (n != "") & (n != author))
    return posts.select("post_id", author.alias("account"), others.alias("mentioned"))


def account_links(posts: DataFrame) -> DataFrame:
    """``account, target, weight``: how many posts of ``account`` mention ``target``."""
    return (posts.select("account", F.explode("mentioned").alias("target"))
            .groupBy("account", "target").agg(F.count("*").alias("weight")))


def visit_shares(accounts: DataFrame, links: DataFrame, folder: str, follow: float = 0.85,
                 tolerance: float = 1e-10, max_tables: int = 60) -> DataFrame:
    """``account, influence`` for every row of ``accounts``; influences are above 0 and sum to 1.

    ``accounts`` has distinct ``account``s, which include both ends of every link of
    ``links`` (``account, target, weight``). Steps end when no account's value changes by
    more than ``tolerance`` of itself. Written tables below ``folder`` cut the lineage,
    so a lost executor costs a few steps at most.
    """
    spark = accounts.sparkSession
    out = links.groupBy("account").agg(F.sum("weight").alias("_out"))
    shares = links.join(out.hint("merge"), "account").select("account", "target", (follow * F.col("weight") / F.col("_out")).alias("share"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    start = accounts.select("account", F.lit(1.0).alias("visits"))
    start.write.parquet(f"{folder}/visits-0")
    start = spark.read.parquet(f"{folder}/visits-0")
    linked = links.select("account").distinct().withColumn("_linked", F.lit(True))

    def given(visits: DataFrame) -> DataFrame:
        """What each account gets in one step, in several rows: 1 by jumps, the rest over links."""
        passed = shares.join(visits.hint("merge"), "account").select(F.col("target").alias("account"), (F.col("share") * F.col("visits")).alias("visits"))
        return start.unionByName(passed)

    visits = start
    for i in range(1, max_tables + 1):
        for _ in range(STEPS_PER_TABLE - 1):
            visits = given(visits).groupBy("account").agg(F.sum("visits").alias("visits"))
        # The last step keeps the values before it, which tell the change.
        last = given(visits).withColumn("old", F.lit(0.0)).unionByName(
            visits.select("account", F.lit(0.0).alias("visits"), F.col("visits").alias("old")))
        (last.groupBy("account").agg(F.sum("visits").alias("visits"), F.sum("old").alias("old"))
         .join(linked.hint("merge"), "account", "left").write.parquet(f"{folder}/visits-{i}"))
        table = spark.read.parquet(f"{folder}/visits-{i}")
        total, followed, accounts_, change = table.agg(
            F.sum("visits"), F.sum(F.when(F.col("_linked"), F.col("visits"))), F.count("*"),
            F.max(F.abs(F.col("visits") - F.col("old")) / F.col("visits"))).first()
        if not accounts_ or change <= tolerance:
            break
        # The solution's values sum to accounts + follow * (those of linked accounts). Scaling to that
        # sum removes the part of the error that fades slowest.
        scale = accounts_ / (total - follow * (followed or 0.0))
        visits = table.select("account", (F.col("visits") * scale).alias("visits"))
    else:
        raise RuntimeError(f"visits still change by {change:.1e} of themselves after {max_tables * STEPS_PER_TABLE} steps")
    return table.select("account", (F.col("visits") / F.lit(total)).alias("influence"))


def account_influence(posts: DataFrame, folder: str, follow: float = 0.85) -> DataFrame:
    """Per account that posts or is mentioned: its posts, accounts that mention it, and its influence.

    ``posts``: deduplicated posts with ``post_id, username, text``.
    """
    spark = posts.sparkSession
    account_posts(posts).write.parquet(f"{folder}/posts")
    read = spark.read.parquet(f"{folder}/posts")
    account_links(read).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counts = (read.select("account", one.alias("posts"), none.alias("mentioned_by"))
              .unionByName(links.select(F.col("target").alias("account"), none.alias("posts"), one.alias("mentioned_by")))
              .groupBy("account").agg(F.sum("posts").alias("posts"), F.sum("mentioned_by").alias("mentioned_by")))
    counts.write.parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    return (accounts.join(visit_shares(accounts, links, folder, follow).hint("merge"), "account")
            .select("account", "posts", "mentioned_by", "influence"))


# Reference SQL (DuckDB): links between accounts with their weights, from deduplicated posts.
ACCOUNT_LINKS_SQL = f"""
WITH d AS (SELECT post_id, lower(username) AS account,
                  regexp_replace(replace(replace(text, '# ', '#'), '@ ', '@'), '{WHITE_SPACE_RE2}', ' ', 'g') AS text
           FROM ({DEDUPE_POSTS_SQL})),
m AS (SELECT DISTINCT post_id, account, lower(unnest(regexp_extract_all(text, '@([\\p{{L}}\\p{{N}}_]*)', 1))) AS target FROM d)
SELECT account, target, count(*) AS weight FROM m WHERE target <> '' AND target <> account GROUP BY account, target
"""
