"""URL filtering by rules and, where none fits, gradient-boosted trees.

Rules name a host and the start of a path and cover all subdomains.  URLs that
a rule decides are the labelled examples; boosted trees learned from their
lexical features judge the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, host and path start) of the standard list.
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
#: Labelled URLs of each verdict used for training, on average.
SAMPLE_PER_VERDICT = 20_000
TREES, DEPTH = 10, 4
#: Parts of the pages; a page's suffix statistics come from the other parts.
PARTS = 5

FEATURES = (
    "url_length", "host_length", "depth", "labels", "digit_ratio", "entropy",
    "parameters", "path_length", "suffix_block_rate", "suffix_pages",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host has A-Z in lower case; both are '' without '://'."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as struct (verdict, rule), else null."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    n = F.char_length(text)
    kinds = F.array_distinct(F.split(text, ""))
    shares = F.transform(kinds, lambda c: (n - F.char_length(F.replace(text, c))) / n)
    bits = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return F.when(n > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that the URL's own text gives, and its host's last label."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.char_length(url)
    columns = {
        "url_length": length,
        "host_length": F.char_length(host),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "labels": F.regexp_count(host, F.lit(r"[^.]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#]")),
        "path_length": F.char_length(path),
    }
    return urls.withColumns({k: v.cast("double") for k, v in columns.items()} | {"suffix": F.substring_index(host, ".", -1)})


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """(suffix, part, suffix_block_rate, suffix_pages) over all pages of the other parts.

    A page's own label thus never tells its rate.  One pseudo-page of each
    kind steadies rare suffixes.
    """
    counts = urls.groupBy("suffix", "part").agg(
        F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"), F.count("label").alias("labelled"), F.count("*").alias("pages")
    )
    every = Window.partitionBy("suffix")
    blocked, labelled, pages = (F.sum(c).over(every) - F.col(c) for c in ("blocked", "labelled", "pages"))
    return counts.select(
        "suffix", "part", ((blocked + 1) / (labelled + 2)).alias("suffix_block_rate"), F.log1p(pages).alias("suffix_pages")
    )


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_chance) for every page.

    The longest rule that fits decides; else the trees do, blocking from a
    chance of one half.  A null URL has an empty host and path.  If the rules
    do not label both kinds, the kind they do label, or allow, is taken.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = lexical_features(split.withColumn("decided", rule_for(F.col("host"), F.col("path"), rules)))
    blocked = (F.col("decided.verdict") == BLOCK).cast("double")
    urls = urls.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)))
    rows = urls.join(suffix_statistics(urls.withColumn("label", blocked)), ["suffix", "part"]).withColumn("label", blocked)
    counts = {r["label"]: r["count"] for r in rows.where("label is not null").groupBy("label").count().collect()}
    if len(counts) == 2:
        wanted = [F.when(F.col("label") == k, F.lit(min(1.0, SAMPLE_PER_VERDICT / n))) for k, n in counts.items()]
        chance = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) / 1_000_000
        labelled = rows.where(chance < reduce(lambda a, b: F.coalesce(a, b), wanted)).select("label", *FEATURES)
        trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=5)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(labelled)
        judged = model.transform(rows).withColumn("block_chance", vector_to_array("probability")[1])
    else:
        judged = rows.withColumn("block_chance", F.lit(float(max(counts, default=0.0))))
    learned = F.when(F.col("block_chance") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", learned).alias("verdict"), "block_chance",
    )
