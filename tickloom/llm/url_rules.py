"""URL filtering by listed rules and by association rules mined from labels.

Listed rules name a host and a path start; the longest that fits decides.  The
other URLs are judged by mined rules: FP-growth finds combinations of URL
tokens (host labels, path parts, query names) that are frequent among labelled
pages, and combinations whose pages are almost always labelled bad become
blocking rules, pruned by support, confidence and lift.  A token that is a rule
by itself is not combined further, and a longer rule goes if one with a token
less is right at least as often.  Rules are matched
through an inverted index from their rarest token, then checked in full.

A null URL or one without ``://`` has an empty host and path and is allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import stored

#: Listed rules: verdict, host and path start.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: A mined rule covers at least this number of bad labelled pages, however many there are, and is right at least so often.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8
BAD = "label:bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule`` and ``verdict`` of the longest listed rule that fits; null where none does."""
    longest_first = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)) for _, h, p in longest_first]
    return F.coalesce(
        *(
            F.when(fit, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for fit, (verdict, h, p) in zip(fits, longest_first, strict=True)
        )
    )


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path parts with digits folded, names of query parameters."""
    fold = lambda part: F.regexp_replace(part, "[0-9]+", "0")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    name = lambda pair: F.concat(F.lit("query:"), F.substring_index(pair, "=", 1))
    tokens = F.concat(
        F.transform(F.split(host_of(url), r"\."), lambda part: F.concat(F.lit("host:"), part)),
        F.transform(F.split(path_of(url), "/"), lambda part: F.concat(F.lit("path:"), fold(part))),
        F.transform(F.split(query, "&"), name),
    )
    return F.array_distinct(F.filter(tokens, lambda t: ~F.endswith(t, F.lit(":"))))


def _telling_tokens(pages: DataFrame) -> DataFrame:
    """``token, leader, confidence`` for tokens of enough bad pages to be in a rule, from ``page, tokens, bad``.

    Tokens that all occur on the same pages have the first of them as leader.  Mining sees only leaders: each set of
    tokens that always come together would otherwise be mined in every combination.
    """
    token = F.explode("tokens").alias("token")
    telling = pages.where("bad").select(token).groupBy("token").count().where(F.col("count") >= MIN_PAGES).select("token")
    found = pages.select("page", "bad", token).join(telling, "token").groupBy("token")
    places = found.agg(
        F.count("*").alias("n"),
        F.avg(F.col("bad").cast("int")).alias("confidence"),
        F.expr("bit_xor(xxhash64(page))").alias("places"),
    )
    leaders = places.groupBy("n", "places").agg(F.min("token").alias("leader"))
    return stored(places.join(leaders, ["n", "places"]).select("token", "leader", "confidence"), "url-tokens")


def _without_covered(rules: DataFrame) -> DataFrame:
    """``rules`` without those that a rule of one token less covers with at least the same confidence."""
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    parts = rules.select("mined", "confidence", "tokens", F.explode("tokens").alias("token")).withColumn(
        "part", F.array_remove("tokens", F.col("token"))
    )
    covered = parts.join(shorter, "part").where("part_confidence >= confidence").select("mined")
    return rules.join(covered, "mined", "left_anti")


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Blocking rules from ``tokens`` and ``bad`` (boolean): ``mined, tokens, confidence``.

    What a single token tells is counted directly.  Combinations with it would block no further page, so FP-growth, which
    gathers its frequent tokens in one place, sees only the tokens that need company.
    """
    pages = stored(labelled.select(F.monotonically_increasing_id().alias("page"), "tokens", "bad"), "labelled-urls")
    share = pages.agg(F.avg(F.col("bad").cast("int"))).first()[0]
    telling = _telling_tokens(pages)
    alone = (F.col("confidence") >= MIN_CONFIDENCE) & (F.col("confidence") > F.lit(share))
    single = telling.where(alone).select(F.array("token").alias("tokens"), "confidence")
    partners = telling.where(~alone).select("leader").distinct()
    leaders = pages.select("page", F.explode("tokens").alias("leader")).join(partners, "leader")
    leaders = leaders.groupBy("page").agg(F.collect_list("leader").alias("leaders"))
    mark = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    items = pages.select("page", "bad").join(leaders, "page").select(F.concat("leaders", mark).alias("items"))
    items = stored(items, "url-items")
    # Half a page less, as the share is multiplied by the number of pages again and rounded up.
    support = min(1.0, (MIN_PAGES - 0.5) / max(1, items.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(items)
    several = model.associationRules.where(F.array_contains("consequent", BAD) & (F.size("antecedent") > 1))
    several = several.where(F.col("confidence") > F.lit(share)).select(F.sort_array("antecedent").alias("tokens"), "confidence")
    rules = single.unionByName(several).select(F.array_join("tokens", " ").alias("mined"), "tokens", "confidence")
    return _without_covered(stored(rules, "url-rule-candidates"))


def _rarest_token(rules: DataFrame) -> DataFrame:
    """``rules`` with the inverted index's key: of each rule's tokens (``needs``) the one that fewest rules use."""
    postings = rules.select("mined", F.explode("needs").alias("token"))
    uses = postings.groupBy("token").agg(F.count("*").alias("uses"))
    keys = postings.join(uses, "token").groupBy("mined").agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
    return rules.join(keys, "mined")


def judge_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined`` for every row of ``pages``.

    ``labels`` has ``doc_id`` and ``toxic``, for pages of the same id.
    """
    url = F.col("url")
    bad = labels.groupBy(F.col("doc_id").alias("page_id")).agg((F.max("toxic") == 1).alias("bad")).where("bad is not null")
    rules = stored(mine_rules(pages.select("page_id", url_tokens(url).alias("tokens")).join(bad, "page_id")), "url-rules")
    rows = stored(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            host_of(url).alias("host"),
            path_of(url).alias("path"),
            url_tokens(url).alias("tokens"),
        ).withColumn("listed", listed_rule(F.col("host"), F.col("path"))),
        "url-parts",
    )
    needs = rules.withColumnRenamed("tokens", "needs")
    # Stored, so that its size is known: Spark broadcasts it if it is small and shuffles it by token if not.
    index = stored(_rarest_token(needs), "url-rule-index")
    hits = (
        rows.where("listed is null")
        .select("row", "tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("needs", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max_by("mined", F.struct("confidence", "mined")).alias("mined"))
    )
    verdict = F.coalesce("listed.verdict", F.when(F.col("mined").isNotNull(), "block"), F.lit("allow"))
    return rows.join(hits, "row", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), "mined"
    )


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL judged by the listed rules, else by rules mined from the labelled pages."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
