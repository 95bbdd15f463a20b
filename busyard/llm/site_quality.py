"""Classify documents by their text and by the company they keep.

A logistic regression on hashed words and a few shares judges each text by
itself.  Sites add what a single text cannot show: the mean judgement of a
host, shrunk toward the mean of all hosts, and of each path below it, shrunk
toward its host.  How strongly to shrink follows from how much the means
really differ (empirical Bayes), so a sparse site says little and a large one
speaks for itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.tables import saved
from busyard.llm.words import words

#: Labelled documents the classifier is fitted on, at most.
MAX_LABELLED = 20_000
FEATURES = 1 << 14


def _features(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    share = lambda n, of: F.coalesce(n / F.nullif(of, F.lit(0)), F.lit(0.0)).cast("double")
    return docs.withColumn("_words", words(F.col("text"))).withColumns({
        "_distinct": share(F.size(F.array_distinct("_words")), F.size("_words")),
        "_symbols": share(F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.length(text)),
        "_capitals": share(F.regexp_count(text, F.lit(r"\p{Lu}")), F.length(text)),
    })


def text_evidence(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``evidence``: the log-odds that a text is good, by its words alone.

    ``labels`` has ``doc_id`` and ``good`` (1 or 0).  The model is fitted on at
    most ``max_labelled`` of them, chosen by hash.  Labels of one class only
    teach nothing; all evidence is then 0.
    """
    sample = labels.select("doc_id", F.col("good").cast("double").alias("_good")).where("doc_id is not null and good is not null")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    to_terms = HashingTF(inputCol="_words", outputCol="_terms", numFeatures=FEATURES, binary=True)
    to_vector = VectorAssembler(inputCols=["_terms", "_distinct", "_symbols", "_capitals"], outputCol="_features")
    assembled = lambda rows: to_vector.transform(to_terms.transform(_features(rows)))
    training = saved(assembled(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("_good", "_features"), "labelled")
    if training.select("_good").distinct().count() < 2:
        return docs.withColumn("evidence", F.lit(0.0))
    model = LogisticRegression(featuresCol="_features", labelCol="_good", regParam=0.01, maxIter=40, rawPredictionCol="_raw", probabilityCol="", predictionCol="").fit(training)
    margin = vector_to_array(F.col("_raw"))
    judged = model.transform(assembled(docs)).withColumn("evidence", F.get(margin, F.lit(1)))
    return judged.select(*docs.columns, "evidence")


def _strength(groups: DataFrame, n: str, mean: str, around: Column, prior: float) -> float:
    """Pseudo-observations with which group means are shrunk toward ``around``.

    The spread of the means beyond what chance explains gives the variance of
    a beta prior.  No such spread means strong shrinking.
    """
    chance = prior * (1 - prior)
    found = groups.agg(
        F.sum(F.col(n) * F.pow(F.col(mean) - around, 2)).alias("spread"), F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(F.pow(n, 2.0)).alias("n2")
    ).first()
    if not found.k or found.k < 2:
        return 1e4
    excess = (found.spread - (found.k - 1) * chance) / max(found.n - found.n2 / found.n, 1.0)
    return min(max(chance / excess - 1, 1.0), 1e4) if excess > 0 else 1e4


def site_posteriors(judged: DataFrame) -> DataFrame:
    """``(host, path, host_share, path_share, all_share)``: expected shares of good documents.

    ``judged`` has ``host``, ``path`` and ``good``, the probability that the
    document is good.  NULL hosts and paths are sites of their own.
    """
    paths = saved(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("sum")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum"))
    total = paths.agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).first()
    overall = ((total["sum"] or 0.0) + 0.5) / ((total["n"] or 0) + 1)
    host_mean = F.col("host_sum") / F.col("host_n")
    k_host = _strength(hosts.withColumn("mean", host_mean), "host_n", "mean", F.lit(overall), overall)
    shrunk = hosts.withColumn("host_share", (F.col("host_sum") + k_host * overall) / (F.col("host_n") + k_host))
    shrunk = shrunk.select(F.col("host").alias("_host"), "host_share")
    both = paths.join(shrunk, F.col("host").eqNullSafe(F.col("_host"))).drop("_host").withColumn("mean", F.col("sum") / F.col("n"))
    k_path = _strength(both, "n", "mean", F.col("host_share"), overall)
    share = (F.col("sum") + k_path * F.col("host_share")) / (F.col("n") + k_path)
    return both.select("host", "path", "host_share", share.alias("path_share"), F.lit(overall).alias("all_share"))


def classify_by_site(docs: DataFrame, labels: DataFrame, host: Column, path: Column, *, min_good: float = 0.5) -> DataFrame:
    """Judge every document by its text and its site.

    Returns ``doc_id``, ``host``, ``path``, ``evidence``, ``host_share``,
    ``path_share``, ``good`` (probability) and ``kept`` for every input row.
    """
    read = docs.select("doc_id", "text", host.alias("host"), path.alias("path"))
    judged = saved(text_evidence(read, labels).drop("text"), "evidence")
    chance = lambda log_odds: 1 / (1 + F.exp(-log_odds))
    sites = site_posteriors(judged.withColumn("good", chance(F.col("evidence")))).withColumnsRenamed({"host": "_host", "path": "_path"})
    log_odds = lambda share: F.log(F.col(share) / (1 - F.col(share)))
    here = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    good = chance(F.col("evidence") + log_odds("path_share") - log_odds("all_share"))
    return judged.join(sites, here).withColumn("good", good).select(
        "doc_id", "host", "path", "evidence", "host_share", "path_share", "good", (F.col("good") >= min_good).alias("kept")
    )
