"""URL rules, and a classifier for the URLs that no rule judges.

A rule names a host, which includes its subdomains, and a path's beginning.
Other URLs are judged by logistic regression on the character sequences of
host and path.  Everything runs as Spark SQL and Spark ML expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAMS = (3, 4, 5)
FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path; A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, PARTS, 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def character_grams(text: Column, mark: str) -> Column:
    """The character sequences of a text, marked so that host and path stay apart."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.concat(*[of(n) for n in GRAMS])


def with_grams(df: DataFrame, url: str) -> DataFrame:
    parts = df.withColumn("_host", url_host(F.col(url))).withColumn("_path", url_path(F.col(url)))
    return parts.withColumn(
        "_grams", F.concat(character_grams(F.col("_host"), "h"), character_grams(F.col("_path"), "p"))
    )


def fit_urls(labelled: DataFrame, url: str, blocked: str) -> PipelineModel:
    """Fit the classifier on a small table of URLs labelled 1 (block) or 0 (allow).

    Both labels weigh the same in total, so that a host with few known
    sequences is not judged by which label is more common.
    """
    rows = with_grams(labelled.filter(F.col(blocked).isNotNull()), url)
    label = F.col(blocked).cast("double")
    share = rows.agg(F.avg(label)).first()[0] or 0.0
    weight = F.when(label == 1, 0.5 / (share or 1.0)).otherwise(0.5 / (1.0 - share or 1.0))
    stages = [
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_chance",
            rawPredictionCol="_raw", predictionCol="_class", regParam=0.01, standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(rows.withColumn("_label", label).withColumn("_weight", weight))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    ``rules`` is a short list of (verdict, rule), such as ("block", "example.com/de/").
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_urls(
    df: DataFrame, key: str, url: str, model: PipelineModel, rules: list[tuple[str, str]]
) -> DataFrame:
    """key, host, path, rule, verdict (allow or block) and the classifier's score.

    The rule's verdict counts where one fits, else the classifier's.  A null
    URL, or one without ``://``, has an empty host and path and is judged too.
    """
    scored = model.transform(with_grams(df.select(key, url), url))
    score = vector_to_array("_chance")[1]
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    return scored.select(
        key,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        rule.alias("rule"),
        F.coalesce(verdict, F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )
