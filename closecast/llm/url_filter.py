"""URL filters: listed rules first, and a learned judgement of everything they leave open.

The judgement is a logistic regression on hashed letter runs of host and path.
All of it, training included, runs on DataFrame functions and MLlib in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.labelled_urls import ALLOWED, BLOCKED
from closecast.llm.tables import corpus_table

ALLOW, BLOCK = "allow", "block"

#: Letters in the runs that are counted, and the number of hashed features.
RUN_LENGTHS = (3, 4, 5)
FEATURES = 1 << 14

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """What to do with the URLs of a host and its subdomains whose path begins with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Whole top-level domains with exceptions, to show how rules nest.
EXAMPLE_RULES = (Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, with A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, or null; of equally long ones that of the longer host, then a block."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.verdict == BLOCK)):
        own = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.when(own & path.startswith(rule.path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def letter_runs(host: Column, path: Column) -> Column:
    """All runs of 3 to 5 letters of host and path, told apart by a first letter.

    ^ and $ mark the ends, and all digits count as 0, as page numbers say nothing.
    """

    def runs(text: Column, mark: str, size: int) -> Column:
        text = F.translate(text, "123456789", "000000000")
        last = F.greatest(F.length(text) - size + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))

    parts = ((F.concat(F.lit("^"), host, F.lit("$")), "h"), (F.concat(F.lit("^"), path, F.lit("$")), "p"))
    return F.flatten(F.array(*(runs(text, mark, size) for text, mark in parts for size in RUN_LENGTHS)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The library's own small table of (url, verdict)."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(v).alias("verdict")) for v, urls in ((BLOCK, BLOCKED), (ALLOW, ALLOWED)) for u in urls.split()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def learn_urls(labelled: DataFrame) -> PipelineModel:
    """A model of which URLs to block, from (url, verdict) rows; the table needs both verdicts."""
    rows = labelled.select(letter_runs(url_host(F.col("url")), url_path(F.col("url"))).alias("runs"), (F.col("verdict") == BLOCK).cast("double").alias("label"))
    counts = HashingTF(inputCol="runs", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[counts, LogisticRegression(regParam=0.01, standardization=False)]).fit(rows)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: PipelineModel) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages`, which has page_id and url.

    The longest rule that fits decides, and the model does where none fits
    (`rule` is null then).  `rules` become part of the query plan, so they are
    for lists of some hundred entries.  A null URL or one without `://` has an
    empty host and path and is allowed; repeated rows are judged each.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.select("*", first_rule(F.col("host"), F.col("path"), rules).alias("found"), letter_runs(F.col("host"), F.col("path")).alias("runs"))
    judged = F.when((F.col("prediction") == 1) & ((F.col("host") != "") | (F.col("path") != "")), BLOCK).otherwise(ALLOW)
    return model.transform(ruled).select("page_id", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page, by the example rules and a model of the library's labelled URLs."""
    return judge_urls(corpus_table(spark, base_dir, "pages"), EXAMPLE_RULES, learn_urls(labelled_urls(spark)))
