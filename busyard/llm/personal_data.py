"""Find personal data and secrets in texts.

E-mail and IP addresses, card and phone numbers have strict patterns with
their own checks.  What those miss is judged by weak supervision: three
labelers (a pattern, a list of known prefixes or cue names, the words before)
vote on every wider candidate.  Expectation-maximisation over the counts of
vote combinations estimates how reliable each labeler is, and its posteriors
train a naive Bayes classifier over votes and shape that makes the decision.

Only built-in DataFrame functions touch the texts.  What reaches the Spark
driver is one count per combination of votes and shape, a few hundred at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.words import let, pieces, running_totals

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_LOCAL = "A-Za-z0-9._%+-"

#: Kinds in the order in which spans at one place are listed.  Possessive
#: quantifiers and the look-behinds keep very long runs linear; \G allows a
#: match right after the last one.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]

#: Wider candidates for the labelers.
CANDIDATES = {
    "phone": r"(?<![0-9+])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?:(?<![A-Za-z0-9_/+-])|\G)[A-Za-z0-9_/+-]{16,}+",
}
#: Formats that only numbers or keys of that kind have.
FORMATS = {"phone": r"^\(?[2-9][0-9]{2}\)?.[2-9][0-9]{2}.", "secret": r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{32,128})$"}
#: Known beginnings: toll-free and fictitious exchanges; prefixes of issued keys and mixed hexadecimal.
GAZETTEERS = {"phone": r"^\(?(?:800|833|844|855|866|877|888)|^.{4,6}555", "secret": r"^(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)|^(?=.*[0-9].*[0-9])(?=.*[a-f])[0-9a-f]+$"}
#: Words just before the candidate.
CONTEXTS = {"phone": r"(?i)\b(?:tel|phone|call|fax|mobile|cell)\b[^\n]{0,12}$", "secret": r"(?i)(?:password|passwd|pwd|token|secret|api_?key|access_?key)[\x20\"':=]{1,5}$"}
_BEFORE = 30


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str, described: Callable[[Column, Column], Column] = lambda match, before: match) -> Column:
    """``(start, kind index, end, match)`` of all matches; positions in code points.

    ``described`` makes the last field from the match and the characters before it.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def placed(matches: Column, gaps: Column, ends: Column) -> Column:
        # What stands before a match is the gap since the last one, and that one.
        before = lambda i: F.right(F.concat(F.coalesce(F.get(matches, i - 1), F.lit("")), F.get(gaps, i)), F.lit(_BEFORE))
        return F.transform(matches, lambda match, i: F.struct(
            (F.get(ends, i) - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), F.get(ends, i).alias("end"),
            described(match, before(i)).alias("match"),
        ))

    def spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match))
        return let(running_totals(lengths), lambda ends: placed(matches, gaps, ends))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda gaps: spans(m, gaps))).otherwise(none))


def _base(text: Column) -> Column:
    valid = lambda kind: lambda span: _valid(kind, span["match"])
    return F.sort_array(F.concat(*(F.filter(_found(text, kind, pattern), valid(kind)) for kind, pattern in PATTERNS.items())))


def _candidates(text: Column, base: Column) -> Column:
    """Wider matches that touch no strict one, each with its votes and shape as a key."""

    def described(kind: str, match: Column, before: Column) -> Column:
        votes = [match.rlike(FORMATS[kind]), match.rlike(GAZETTEERS[kind]), before.rlike(CONTEXTS[kind])]
        share = F.floor(F.length(F.regexp_replace(match, "[^0-9]", "")) * 4 / F.length(match))
        size = F.least(F.floor(F.length(match) / 8), F.lit(8))
        return F.concat_ws("|", F.lit(kind), F.concat(*(v.cast("int").cast("string") for v in votes)), share.cast("string"), size.cast("string"))

    describe = lambda kind: lambda match, before: described(kind, match, before)
    wider = F.concat(*(_found(text, kind, pattern, describe(kind)) for kind, pattern in CANDIDATES.items()))
    # ``base`` is sorted by start, so a run of it spans from its first start to its last end.
    bounds = lambda run: F.struct(run[0]["start"].alias("start"), F.array_max(F.transform(run, lambda b: b["end"])).alias("end"), run.alias("run"))
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = lambda runs: lambda s: ~F.exists(runs, lambda r: touch(r, s) & F.exists(r["run"], lambda b: touch(b, s)))
    apart = lambda found: let(F.transform(pieces(base), bounds), lambda runs: F.filter(found, free(runs)))
    return let(wider, lambda found: F.when(F.size(found) > 0, apart(found)).otherwise(found))


def labeler_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[dict[tuple[int, ...], float], list[tuple[float, float]]]:
    """Posterior of every vote combination, and each labeler's hit and false-alarm rate.

    Expectation-maximisation of a two-class model in which labelers err
    independently, started from labelers that are mostly right.
    """
    total, width = sum(counts.values()), len(next(iter(counts)))
    prior, rates = 0.5, [(0.7, 0.1)] * width
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = prior, 1 - prior
            for vote, (hit, false) in zip(votes, rates):
                yes *= hit if vote else 1 - hit
                no *= false if vote else 1 - false
            posterior[votes] = yes / (yes + no)
        positive = sum(n * posterior[v] for v, n in counts.items())
        prior = (positive + 1) / (total + 2)
        rates = [(
            (sum(n * posterior[v] * v[i] for v, n in counts.items()) + 0.7) / (positive + 1),
            (sum(n * (1 - posterior[v]) * v[i] for v, n in counts.items()) + 0.1) / (total - positive + 1),
        ) for i in range(width)]
    return posterior, rates


def accepted_keys(counts: dict[str, int]) -> list[str]:
    """Train the span classifier on vote-and-shape counts; the keys it accepts.

    A candidate that no labeler votes for is never accepted.
    """
    accepted = []
    for kind in CANDIDATES:
        rows = [(key, tuple(map(int, key.split("|")[1])), key.split("|")[2:], n) for key, n in counts.items() if key.startswith(kind + "|")]
        if not rows:
            continue
        patterns: dict[tuple[int, ...], int] = defaultdict(int)
        for _, votes, _, n in rows:
            patterns[votes] += n
        posterior, rates = labeler_reliability(patterns)
        mass = [sum(n * (p if side else 1 - p) for _, v, _, n in rows for p in [posterior[v]]) for side in (0, 1)]
        odds: dict[tuple[int, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
        for _, votes, shape, n in rows:
            for feature in enumerate(shape):
                odds[feature][1] += n * posterior[votes]
                odds[feature][0] += n * (1 - posterior[votes])
        for key, votes, shape, _ in rows:
            score = log((mass[1] + 1) / (mass[0] + 1))
            score += sum(log(hit / false) if v else log((1 - hit) / (1 - false)) for v, (hit, false) in zip(votes, rates))
            score += sum(log(odds[f][1] / (mass[1] + 2)) - log(odds[f][0] / (mass[0] + 2)) for f in enumerate(shape))
            if any(votes) and score > 0:
                accepted.append(key)
    return sorted(accepted)


def personal_data(docs: DataFrame) -> DataFrame:
    """Add the personal data of every text; a NULL text has none.

    ``base`` holds the strict matches and ``found`` these and the classifier's,
    both arrays of ``(start, kind, end, match)`` sorted by start and kind.
    ``kind`` indexes ``KINDS``; positions count code points, ``end`` exclusive;
    ``match`` is the text, or the classifier's key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    extra = docs.select(let(_base(text), lambda base: _candidates(text, base)).alias("extra"))
    counts = extra.select(F.explode("extra.match").alias("key")).groupBy("key").count().collect()
    keys = accepted_keys({row["key"]: row["count"] for row in counts})
    wanted = (lambda s: s["match"].isin(keys)) if keys else (lambda s: F.lit(False))
    return docs.withColumn("base", _base(text)).withColumn(
        "found", let(F.col("base"), lambda base: F.sort_array(F.concat(base, F.filter(_candidates(text, base), wanted))))
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
