"""Mix documents so that domains reach target shares of the tokens.

A document may belong to several domains.  A naive Bayes classifier, fitted on labelled
documents, gives its share in each.  Projected gradient descent then finds a rate for
every document, the number of times it should appear on average, so that the expected
tokens of each domain match the targets (least squares) while rates stay near one and
never fall below ``least``.  A round needs one number per domain from the cluster: the
tokens its current rates give.

All work is DataFrame expressions.  Word features are hashed into ``BUCKETS`` buckets, so
the model joined to every word has a fixed size.

Null or empty texts hold no tokens and get a rate of one.  Labelled rows of other or null
domains are ignored.  Rows with an equal ``doc_id`` are classified together and share a
rate.  A domain without tokens cannot be reached and is left out of the targets.  An
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslag.session import materialize

BUCKETS = 4096
LABELLED_ROWS = 20_000
EVIDENCE = 12.0  # a text's words count as at most so many independent ones, which keeps memberships soft
ROUNDS = 40
PULL = 1e-3  # weight of staying near a rate of one
CLOSE = 1e-4
SAVE_EVERY = 5


def _words(text: str) -> Column:
    return F.filter(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   "), " "), lambda w: w != "")


def _features() -> Column:
    """Hash buckets of the words and of the source's name."""
    source = F.array(F.concat(F.lit("source "), F.coalesce("source", F.lit(""))))
    return F.explode(F.concat(_words("text"), source))


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def fit(labelled: DataFrame, domains: list[str], rows: int = LABELLED_ROWS) -> DataFrame:
    """``bucket`` and ``w0, w1, ...``: log chance of the bucket in each domain.

    Fits on about ``rows`` labelled documents (``doc_id, text, source, domain``), chosen by a hash.
    """
    labelled = labelled.filter(F.col("domain").isin(domains))
    share = min(1.0, rows / max(labelled.count(), 1))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    seen = (chosen.select("domain", _features().alias("word")).groupBy(_bucket("word").alias("bucket"))
            .agg(*(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains))))
    counts = (labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
              .join(seen, "bucket", "left").fillna(0))
    totals = counts.agg(*(F.sum(f"n{k}") for k in range(len(domains)))).first()
    return materialize(counts.select("bucket", *(
        F.log((F.col(f"n{k}") + 0.5) / F.lit((totals[k] or 0) + 0.5 * BUCKETS)).alias(f"w{k}") for k in range(len(domains)))))


def memberships(documents: DataFrame, model: DataFrame, n_domains: int) -> DataFrame:
    """``doc_id, tokens`` and ``p0, p1, ...``, each document's share in every domain."""
    words = documents.select("doc_id", _features().alias("word"))
    # The model has BUCKETS rows.  Sums are taken before the shuffle, so one row per document moves.
    scores = (words.select("doc_id", _bucket("word").alias("bucket")).join(F.broadcast(model), "bucket").groupBy("doc_id")
              .agg(F.count("*").alias("n"), *(F.sum(f"w{k}").alias(f"s{k}") for k in range(n_domains))))
    best = F.greatest(*(F.col(f"s{k}") for k in range(n_domains)), F.lit(float("-inf")))
    odds = [F.exp((F.col(f"s{k}") - best) * F.least(F.lit(1.0), EVIDENCE / F.col("n"))) for k in range(n_domains)]
    total = reduce(add, odds)
    tokens = documents.groupBy("doc_id").agg(F.sum(F.size(_words("text"))).alias("tokens"))
    return scores.join(tokens, "doc_id").select(
        "doc_id", "tokens", *((o / total).alias(f"p{k}") for k, o in enumerate(odds)))


def smoothed_targets(tokens: list[float], power: float = 0.7) -> list[float]:
    """Token totals whose shares follow the present ones to ``power``, which lifts small domains.

    The totals are the smallest that ask no domain to shrink, so no document has to go.
    """
    raised = [t ** power if t > 0 else 0.0 for t in tokens]
    scale = max((t / r for t, r in zip(tokens, raised) if r), default=0.0)
    return [r * scale for r in raised]


def rates(members: DataFrame, n_domains: int, targets=smoothed_targets, least: float = 1.0) -> DataFrame:
    """``members`` with ``rate`` (at least ``least``) and ``copies``, a whole number with that mean.

    ``targets`` turns the domains' present token totals into the wanted ones.
    """
    members = materialize(members.withColumn("rate", F.lit(1.0)))
    names = [f"p{k}" for k in range(n_domains)]

    def totals(rate: Column) -> list[float]:
        sums = members.agg(*(F.sum(rate * F.col("tokens") * F.col(p)) for p in names)).first()
        return [s or 0.0 for s in sums]

    rate = F.col("rate")
    now = start = totals(rate)
    wanted = targets(start)
    step = 1 / (1 + PULL)
    for turn in range(1, ROUNDS + 1):
        # Misses are relative to each domain's own tokens: the steepest direction then has slope one.
        miss = [(n - w) / s if s else 0.0 for n, w, s in zip(now, wanted, start)]
        if max(map(abs, miss), default=0.0) < CLOSE:
            break
        slope = reduce(add, (F.col(p) * m for p, m in zip(names, miss)))
        rate = F.greatest(F.lit(float(least)), rate * (1 - step * PULL) + step * PULL - slope * step)
        if turn % SAVE_EVERY == 0:  # keeps the expression short
            members, rate = materialize(members.withColumn("rate", rate)), F.col("rate")
        before, now = now, totals(rate)
        if all(abs(a - b) <= CLOSE / 10 * s for a, b, s in zip(before, now, start)):
            break  # the lowest rate keeps the rest of the way barred
    rated = materialize(members.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(F.lit(1.0))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    whole = F.floor("rate")
    return rated.withColumn("copies", (whole + (chance < F.col("rate") - whole).cast("long")).cast("int"))


def mix(documents: DataFrame, labelled: DataFrame, domains: list[str], targets=smoothed_targets,
        least: float = 1.0) -> DataFrame:
    """``doc_id, tokens, p0.., rate, copies`` for every document."""
    model = fit(labelled, domains)
    return rates(memberships(documents, model, len(domains)), len(domains), targets, least)


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """Each document as many times as ``copies`` says."""
    times = mixed.select("doc_id", "copies").filter("copies != 1")
    n = F.coalesce("copies", F.lit(1))
    return (documents.join(times, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n)))
            .select(*documents.columns))
