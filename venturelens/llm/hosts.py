"""Judge URLs by fixed rules and by the reputation of their hosts.

Few hosts have enough labelled pages to be judged on their own. A host's share
of good pages is therefore shrunk towards that of its registered domain, which
is shrunk towards its suffix, and that towards the whole. How strongly follows
from how much the shares at each level differ (empirical Bayes, beta-binomial).
A page is allowed if its host's share is above a limit with enough certainty.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelens.llm import jobs
from venturelens.sources.tables import table_path

#: (verdict, host and path prefix).
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
#: Suffixes of two parts under which names are registered; others have one part.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp",
                 "ne.jp", "or.jp", "co.kr", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.za")
LEAST_GOOD = 0.6
DEVIATIONS = 1.64
LINE_WORDS = 8
SHRINKING = (1.0, 1000.0)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for null or without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = None
    for decision, text in sorted(rules, key=lambda r: -len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    return (rule, verdict) if rules else (F.lit(None).cast("string"),) * 2


def parents(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host name, without its port."""
    name = F.regexp_replace(host, r":\d*$", "")
    suffix = F.when(F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(name, ".", -2)) \
        .otherwise(F.substring_index(name, ".", -1))
    domain = F.when(F.substring_index(name, ".", -2) == suffix, F.substring_index(name, ".", -3)) \
        .otherwise(F.substring_index(name, ".", -2))
    return domain, suffix


def _shrink(level: DataFrame, above: DataFrame, parent: str) -> DataFrame:
    """Add `mean` and `strength` of each row's beta prior, taken from its parent.

    The strength comes from the spread of the rows' shares around their parents',
    beyond what chance gives for their number of pages (method of moments).
    """
    joined = level.join(above.select(parent, F.col("share").alias("mean")), parent)
    excess = F.sum((F.col("good") - F.col("pages") * F.col("mean")) ** 2
                   - F.col("pages") * F.col("mean") * (1 - F.col("mean")))
    scale = F.sum(F.col("pages") * (F.col("pages") - 1) * F.col("mean") * (1 - F.col("mean")))
    spread = joined.agg(F.coalesce(F.try_divide(excess, scale), F.lit(0.0)).alias("spread"))
    low, high = SHRINKING
    strength = F.when(F.col("spread") <= 0, high).otherwise(
        F.least(F.lit(high), F.greatest(F.lit(low), 1 / F.col("spread") - 1)))
    return joined.crossJoin(F.broadcast(spread)).withColumn("strength", strength).withColumn(
        "share", (F.col("good") + F.col("strength") * F.col("mean")) / (F.col("pages") + F.col("strength")))


def reputations(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Shrunk shares of good pages by host, domain and suffix, from rows (host, good 0 or 1)."""
    domain, suffix = parents(F.col("host"))
    hosts = (outcomes.where("host is not null and good is not null").groupBy("host")
             .agg(F.sum("good").cast("double").alias("good"), F.count("*").alias("pages"))
             .withColumns({"domain": domain, "suffix": suffix, "all": F.lit(1)}))
    total = lambda df, *keys: df.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
    domains = total(hosts, "domain", "suffix", "all")
    suffixes = total(domains, "suffix", "all")
    # One page of each outcome keeps the share of a small sample from 0 and 1.
    overall = total(suffixes, "all").withColumn("share", (F.col("good") + 1) / (F.col("pages") + 2))
    suffixes = _shrink(suffixes, overall, "all")
    domains = _shrink(domains, suffixes.select("suffix", "share"), "suffix")
    hosts = _shrink(hosts, domains.select("domain", "share"), "domain")
    return hosts, domains, suffixes


def lower_bound(good: Column, pages: Column, mean: Column, strength: Column,
                deviations: float = DEVIATIONS) -> Column:
    """Posterior mean of the share less some posterior standard deviations."""
    total = pages + strength
    share = (good + strength * mean) / total
    return share - deviations * F.sqrt(share * (1 - share) / (total + 1))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
          least_good: float = LEAST_GOOD, id_column: str = "page_id") -> DataFrame:
    """One row per page: id, host, path, the rule that fits, verdict, and the share behind it.

    `outcomes` has rows (host, good) of labelled pages. Without a rule, a page is
    blocked if the lower bound of its host's share of good pages is under
    `least_good`. Hosts without labelled pages are judged by what their domain,
    suffix or the whole leads to expect, without the margin for chance; with no
    labelled page at all, pages without a rule are allowed. Null and malformed
    URLs have an empty host and path and no share, and are allowed too. Repeated
    rows are judged alike.
    """
    host, path = split_url(pages["url"])
    urls = pages.select(pages[id_column].alias("id"), host.alias("host"), path.alias("path"))
    domain, suffix = parents(F.col("host"))
    hosts, domains, suffixes = reputations(outcomes)
    known = hosts.select("host", "share", lower_bound(
        F.col("good"), F.col("pages"), F.col("mean"), F.col("strength")).alias("bound"))
    names = (urls.select("host").distinct().withColumns({"domain": domain, "suffix": suffix})
             .join(known, "host", "left")
             .join(domains.select("domain", F.col("share").alias("domain_share")), "domain", "left")
             .join(suffixes.select("suffix", F.col("share").alias("suffix_share")), "suffix", "left")
             .select("host", F.coalesce("share", "domain_share", "suffix_share").alias("good_share"),
                     F.coalesce("bound", "domain_share", "suffix_share").alias("bound")))
    rule, decision = match_rule(F.col("host"), F.col("path"), rules)
    return urls.join(names, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", rule.alias("rule"),
        F.coalesce(decision, F.when(F.col("bound") < least_good, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("host") != "", F.col("good_share")).alias("good_share"))


def _passages(text: Column) -> Column:
    """Keys of the lines of at least LINE_WORDS words, in words separated by single spaces."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.transform(F.filter(lines, lambda line: F.regexp_count(line, F.lit(" ")) >= LINE_WORDS - 1),
                       lambda line: F.xxhash64(line))


def visible_text(html: Column) -> Column:
    """The text of a page's paragraphs and headings, one to a line."""
    out = F.regexp_replace(html, r"(?s)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->", "\n")
    out = F.regexp_replace(out, r"<(?!/?[bi]>)[^>]*>", "\n")
    out = F.regexp_replace(out, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def labelled_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, good) of the pages that carry a passage of a labelled document.

    A document is good if it is of high quality and not toxic. A page is good if
    its passages come from good documents more often than not, each passage
    counting once with the mean of the documents that hold it.
    """
    good = ((F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    # Keys of passages, not whole texts, are shuffled to meet their labels.
    judged = (documents.select("doc_id", F.explode(_passages(F.col("text"))).alias("passage"))
              .join(labels.select("doc_id", good.alias("good")), "doc_id")
              .groupBy("passage").agg(F.avg("good").alias("good")))
    found = pages.select("page_id", split_url(F.col("url"))[0].alias("host"),
                         F.explode(_passages(visible_text(F.col("html")))).alias("passage"))
    return (found.join(judged, "passage").groupBy("page_id", "host").agg(F.avg("good").alias("good"))
            .select("host", (F.col("good") > 0.5).cast("int").alias("good")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all landed pages, with the document labels that reach pages by shared passages."""
    pages, documents, labels = (spark.read.parquet(table_path(data_dir, name))
                                for name in ("pages", "documents", "labels"))
    return judge(pages, jobs.keep(labelled_pages(pages, documents, labels), "labelled-pages"))
