"""Quality rules: word counts, repetition, and closeness to a trusted corpus.

A document passes when its words look more like the trusted texts than like
the corpus at large.  Both are modelled as multinomials over hashed one- and
two-word terms; a document's score is the mean log-likelihood ratio of its
terms, so length does not matter, and every document is held to one threshold.

Only built-in DataFrame functions are used.  The only data shared with all
tasks is one weight per hash bucket; larger corpora get more of them.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.words import let, words

SYMBOLS = r"[#*$%&|<>]"
#: Hash buckets of the two multinomials per cube root of the text's bytes: 16,384 for 0.1 GB, two million for 100 TB.
BUCKETS_PER_ROOT = 35
#: Occurrences that a bucket needs before its weight says much.
PRIOR = 5.0
#: Lowest mean log-likelihood ratio (nats per term) of an accepted document.
MIN_SCORE = -0.1
#: Labelled documents that the trusted model is fitted on, at most.
MAX_TRUSTED = 20_000


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _pairs(left: Column, right: Column) -> Column:
    """Hashes of ``left[i]`` with ``right[i]``, as far as the shorter array goes."""
    return F.zip_with(F.slice(left, 1, F.size(right)), right, lambda a, b: F.xxhash64(a, b))


def _from(values: Column, start: int) -> Column:
    return F.slice(values, start, F.greatest(F.size(values) - (start - 1), F.lit(0)))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur twice or more; sorting brings equal windows together."""
    windows = _pairs(_pairs(hashes, _from(hashes, 2)), _from(hashes, 3))
    keys = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))

    def repeated(k: Column) -> Column:
        equal_next = F.zip_with(F.slice(k, 1, F.size(k) - 1), _from(k, 2), lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(equal_next, lambda pair: pair.isNotNull()))))

    def covered(p: Column) -> Column:
        steps = F.zip_with(F.slice(p, 1, F.size(p) - 1), _from(p, 2), lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(F.size(p) > 0, F.aggregate(steps, F.lit(3), lambda total, step: total + step)).otherwise(0)

    return let(keys, lambda k: F.when(F.size(k) > 1, let(repeated(k), covered)).otherwise(0)).cast("long")


def _stats(docs: DataFrame) -> DataFrame:
    """Add ``_stats`` (word counts) and ``_hashes`` (one 64-bit hash per word)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.withColumn("_words", words(F.col("text")))
    hashed = split.withColumns({
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "_n_words": F.size("_words").cast("long"),
        "_word_chars": F.length(F.array_join("_words", "")).cast("long"),
    }).drop("_words")
    return hashed.withColumn("_stats", F.struct(
        F.col("_n_words").alias("n_words"),
        F.col("_word_chars").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.col("_hashes"), _repeated_words).alias("n_repeat_words"),
    )).drop("_n_words", "_word_chars")


def _terms(hashes: Column, buckets: int) -> Column:
    """Hash buckets of the one- and two-word terms of a text."""
    return F.transform(F.concat(hashes, _pairs(hashes, _from(hashes, 2))), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def bucket_count(docs: DataFrame) -> int:
    """Hash buckets for a corpus of this size, a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(10, ceil(log2(1 + BUCKETS_PER_ROOT * size ** (1 / 3))))


def term_weights(docs: DataFrame, trusted: DataFrame, buckets: int, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """Per hash bucket, log P(trusted) - log P(corpus), drawn toward 0 where little is known.

    The corpus counts cover every document.  The trusted model is fitted on at
    most ``max_trusted`` documents, chosen by hash, so their ids fit in every
    task.  Only one pair of counts per bucket reaches the Spark driver.  A
    bucket's trusted count is compared with the one that the corpus predicts,
    both raised by ``PRIOR``; so rare terms, and few trusted documents, give
    weights near 0.  Without any trusted document all weights are 0.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("is_trusted", F.lit(1))), "doc_id", "left")
    counts = (
        marked.select("is_trusted", F.explode(let(_hashes(F.col("text")), lambda h: _terms(h, buckets))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n_all"), F.count("is_trusted").alias("n_trusted"))
    )
    seen = {row.bucket: (row.n_all, row.n_trusted) for row in counts.collect()}
    corpus, good = (sum(pair[k] for pair in seen.values()) for k in (0, 1))
    if not good:
        return [0.0] * buckets
    pairs = (seen.get(b, (0, 0)) for b in range(buckets))
    return [log((t + PRIOR) / (n * good / corpus + PRIOR)) for n, t in pairs]


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    min_score: float = MIN_SCORE,
    buckets: int | None = None,
) -> DataFrame:
    """Add the struct column ``verdict`` to every document; nothing is dropped.

    Its fields are ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in three-word windows found more than once;
    ``base_failed`` (too few words, or too many of them in repeated windows);
    ``score``, the mean log-likelihood ratio per term; and ``kept``.  A NULL or
    empty text has zeros and fails.  ``trusted`` holds the ``doc_id`` of known
    good documents.  A ``verdict`` column of the input is replaced.
    """
    # One foldable array: Spark computes it once and every task looks terms up in it.
    buckets = buckets or bucket_count(docs)
    weights = F.split(F.lit(",".join(f"{w:.4g}" for w in term_weights(docs, trusted, buckets))), ",").cast("array<double>")
    total = lambda terms: F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + F.get(weights, t))
    score = let(_terms(F.col("_hashes"), buckets), lambda t: F.when(F.size(t) > 0, total(t) / F.size(t)).otherwise(0.0))
    n_words, n_repeat = F.col("_stats.n_words"), F.col("_stats.n_repeat_words")
    failed = (n_words < min_words) | (n_repeat > max_repeat_share * n_words)
    scored = _stats(docs).withColumn("_score", score).drop("_hashes")
    verdict = F.struct("_stats.*", failed.alias("base_failed"), F.col("_score").alias("score"), (~failed & (F.col("_score") >= min_score)).alias("kept"))
    return scored.withColumn("verdict", verdict).drop("_stats", "_score")


def keep_accepted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, columns unchanged."""
    judged = quality_rules(docs, trusted)
    # A plain filter would be pushed down and repeat the word work for every
    # column it uses; exploding no or one element keeps it computed once.
    passed = F.explode(F.filter(F.array("verdict.kept"), lambda kept: kept))
    return judged.withColumn("_passed", passed).select(docs.columns)
