"""Mixing sources to target weights by soft membership.

A table of labels teaches a classifier, which gives each document a probability
of belonging to each domain. Projected gradient descent then finds a rate of use
for every document, never below 0, so that the expected tokens of each domain
match the target weights. The shares of ``LIMITED`` domains are upper limits:
where their text is rarer, all of it is used and the mixture gets no smaller for
it. Everything is a DataFrame expression; what reaches the
driver are sums with a few numbers for each domain.

Rates follow from the residuals so far: the rate of a document is a fold over
them, weighted with its memberships. No rate is ever stored or joined, and a
round costs one pass over the tokens of each different membership.

Defined results: a null or empty text has no tokens and the domains' overall
shares as membership; repeated rows count as often as they occur; without labels
there are no domains and every rate is 1; a domain without tokens can't meet a
target and is left out of the error; columns named like the added ones are
replaced.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.session import reuse

#: Documents with labels that the classifier learns from, at most about so many, the same number for each domain.
SAMPLE = 10_000
BUCKETS = 1 << 16
#: So many features count: those whose share in a domain is most standard errors from their overall share.
FEATURES = 300
#: And only if so large a share of one domain's texts has them, and ``FEW`` texts at least.
FREQUENT = 0.005
FEW = 3
#: Memberships are rounded, so that documents with the same one count together.
DIGITS = 3
#: A mixture without repeats is this much larger, so that nearly pure documents are still used in full.
ROOM = 1.05
ROUNDS = 25
TOLERANCE = 5e-3

#: Share of the tokens of each domain in the mixture.
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
#: Domains that nobody wants more of: their share may fall short of the target.
LIMITED = ("poor", "toxic")


@dataclass(frozen=True)
class DomainModel:
    """``weights`` has a row for each domain: 0, then what each of ``features`` adds to its score.

    ``bases`` holds the score of each domain for a text without any feature, and
    ``shares`` how common the domain is.
    """

    names: tuple[str, ...]
    shares: tuple[float, ...]
    bases: tuple[float, ...]
    features: tuple[int, ...]
    weights: tuple[tuple[float, ...], ...]


def _array(values, kind: str) -> Column:
    """A constant array; Spark reads it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _replaced(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_replaced(text, "\t\n\v\f\r", " "), " "), "")


def _with_features(table: DataFrame, text: str) -> DataFrame:
    """``table`` with ``__n``, the number of words, and ``__found``, the distinct features of a text.

    Features are the hashed words in lower case, and in which tenth of its scale
    each of three ratios lies: different words, exclamation marks and other
    marks, for each word.
    """

    def tenth(i: int, count: Column) -> Column:
        ratio = F.coalesce(F.try_divide(count, F.col("__n")), F.lit(0.0))
        return (F.floor(F.least(ratio, F.lit(0.95)) * 10) + BUCKETS + 10 * i).cast("int")

    def marks(which: str) -> Column:
        return F.length("__text") - F.length(_replaced(F.col("__text"), which, ""))

    hashed = F.transform("__words", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    return (
        table.withColumn("__text", F.lower(F.coalesce(F.col(text), F.lit(""))))
        .withColumn("__words", _words(F.col("__text")))
        .withColumns({"__n": F.size("__words"), "__found": F.array_distinct(hashed)})
        .drop("__words")
        .withColumn("__ratios", F.array(tenth(0, F.size("__found")), tenth(1, marks("!")), tenth(2, marks("#*$%&|<>"))))
        .withColumn("__found", F.concat("__found", "__ratios"))
        .drop("__ratios", "__text")
    )


def fit_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", sizes_of_all: dict[str, int] | None = None) -> DomainModel:
    """Logistic regression over the features that tell domains apart best, from rows with a text and a domain.

    Repeated texts of a domain count once. ``sizes_of_all`` tells how many labels
    each domain has, if ``labelled`` holds more of some domains than of others.
    """
    known = labelled.where(F.col(domain).isNotNull()).select(F.col(domain).alias("__domain"), text).distinct()
    rows = reuse(_with_features(known, text).select("__domain", "__found"))
    sizes = dict(sorted(rows.groupBy("__domain").count().collect()))
    names, total = tuple(sizes), sum(sizes.values())
    of_each = [F.count(F.when(F.col("__domain") == n, 1)).alias(f"n{i}") for i, n in enumerate(names)]
    often = F.lit(False)
    for i, size in enumerate(sizes.values()):
        often |= F.col(f"n{i}") >= max(FEW, FREQUENT * size)
    found = rows.select("__domain", F.explode("__found").alias("feature")).groupBy("feature").agg(F.lit(0), *of_each).where(often).collect()
    counts = {feature: of_domains for feature, _, *of_domains in found}

    def distance(feature: int) -> float:
        share = sum(counts[feature]) / total
        return max(abs(n - size * share) / math.sqrt(size * share) for n, size in zip(counts[feature], sizes.values()))

    chosen = sorted(sorted(counts), key=distance, reverse=True)[:FEATURES]
    whole = {n: (sizes_of_all or sizes)[n] for n in names}
    shares = tuple(size / sum(whole.values()) for size in whole.values())
    if len(names) < 2 or not chosen:
        rows.unpersist()
        return DomainModel(names, shares, tuple(map(math.log, shares)), (), ((0.0,),) * len(names))
    label = F.array_position(F.lit(list(names)), F.col("__domain")) - 1
    terms = rows.select(label.cast("double").alias("label"), F.col("__found").cast("array<string>").alias("terms"))
    vectors = CountVectorizerModel.from_vocabulary([str(f) for f in chosen], "terms", "features").setBinary(True)
    data = reuse(vectors.transform(terms).select("label", "features"))
    fitted = LogisticRegression(family="multinomial", regParam=0.003, maxIter=25).fit(data)
    data.unpersist()
    rows.unpersist()
    weights = fitted.coefficientMatrix.toArray().tolist()
    # the sample may have other shares than the labels, which moves every score of a domain alike
    bases = [b + math.log(share * total / sizes[n]) for b, share, n in zip(fitted.interceptVector.toArray().tolist(), shares, names)]
    return DomainModel(names, shares, tuple(bases), tuple(chosen), tuple((0.0, *w) for w in weights))


def _rows(features: tuple[int, ...]) -> Column:
    known = _array(features, "array<int>")
    return F.transform(F.array_intersect("__found", known), lambda f: F.array_position(known, f).cast("int"))


def _vote(base: float, weights: tuple[float, ...]) -> Column:
    table = _array(weights, "array<double>")
    return F.aggregate("__rows", F.lit(base), lambda a, row: a + F.get(table, row))


def add_membership(table: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """``table`` with ``n_tokens`` and ``membership``, a probability for each of ``model.names``."""
    table = _with_features(table, text).withColumn("n_tokens", F.col("__n").cast("long"))
    if not model.names:
        return table.withColumn("membership", F.array().cast("array<double>")).drop("__n", "__found")
    votes = F.array(*[_vote(base, weights) for base, weights in zip(model.bases, model.weights)])
    shares = F.transform("__votes", lambda v: F.exp(v - F.array_max("__votes")))
    whole = F.aggregate("__shares", F.lit(0.0), lambda a, x: a + x)
    return (
        table.withColumn("__rows", _rows(model.features))
        .withColumn("__votes", votes)
        .withColumn("__shares", shares)
        .withColumn("__shares", F.when(F.col("n_tokens") > 0, F.col("__shares")).otherwise(_array(model.shares, "array<double>")))
        .withColumn("membership", F.transform("__shares", lambda s: F.round(s / whole, DIGITS)))
        .drop("__n", "__found", "__rows", "__votes", "__shares")
    )


def _dot(membership: Column, values: Column) -> Column:
    return F.aggregate(F.zip_with(membership, values, lambda m, v: m * v), F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))


def rate(residuals: list[list[float]]) -> Column:
    """A document's rate after these rounds: each takes its share of the residuals off, but never goes below 0.

    Every round starts a little ahead (``ahead``), in the direction of the last
    move, which speeds up the descent. How far is the last number of a round.
    """
    if not residuals:
        return F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))

    def move(now: Column, step: Column) -> Column:
        new = F.greatest(F.lit(0.0), now["ahead"] - _dot(F.col("membership"), step))
        return F.struct(new.alias("rate"), (new + F.get(step, F.size("membership")) * (new - now["rate"])).alias("ahead"))

    return F.aggregate(_array(residuals, "array<array<double>>"), F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead")), move)


def goals(have: list[float], share: list[float], limited: list[bool], repeat: bool = False) -> list[tuple[float, float]]:
    """The fewest and the most tokens of each domain in the mixture, from its tokens in the corpus.

    The mixture is as large as the corpus with ``repeat``, or else as large as it
    can be without using a wanted domain more than once. A limited domain with
    fewer tokens than its share lies between these and the share. Without tokens
    of a wanted domain, limited ones count as wanted.
    """
    if not any(h and s for h, s, few in zip(have, share, limited) if not few):
        limited = [False] * len(have)
    wanted = [s if h and not few else 0.0 for h, s, few in zip(have, share, limited)]
    if not sum(wanted):
        return [(h, h) for h in have]

    def rare(size: float) -> float:
        return sum(min(h, s * size) for h, s, few in zip(have, share, limited) if few)

    if repeat:
        size = sum(have)
        unit = (size - rare(size)) / sum(wanted)
    else:
        unit = ROOM * min(h / w for h, w in zip(have, wanted) if w)
        size = unit * sum(share)
        for _ in range(ROUNDS):  # limited domains that fall short make the whole smaller, and so the limits
            size = unit * sum(wanted) + rare(size)
    return [(min(h, s * size), s * size) if few else (unit * w, unit * w) for h, s, w, few in zip(have, share, wanted, limited)]


def fit_rates(documents: DataFrame, names: tuple[str, ...], targets: dict[str, float], repeat: bool = False, limited: tuple[str, ...] = LIMITED) -> list[list[float]]:
    """Residuals of every round, from ``n_tokens`` and ``membership``; :func:`rate` turns them into rates.

    The squared error is weighted with one over a domain's tokens. With the
    documents weighted by their tokens, a step of length 1 then always descends.
    """

    def totals(of: str) -> list[float]:
        sums = [F.sum(F.col("n_tokens") * F.col("now")[of] * F.get("membership", F.lit(i))) for i in range(len(names))]
        return [x or 0.0 for x in documents.withColumn("now", rate(residuals)).agg(*sums).first()]

    residuals: list[list[float]] = []
    have = totals("rate") if names else []
    whole = sum(targets.get(n, 0.0) for n in names)
    if not whole or not sum(have):
        return []
    share = [targets.get(n, 0.0) / whole for n in names]
    ends = goals(have, share, [n in limited for n in names], repeat)
    for k in range(ROUNDS):
        used = totals("ahead")
        step = [(u - min(max(u, low), high)) / h if h else 0.0 for u, (low, high), h in zip(used, ends, have)]
        if max(map(abs, step)) < TOLERANCE:
            break
        residuals.append([*step, k / (k + 3)])
    return residuals


def draw(table: DataFrame, key: str = "doc_id", repeat: bool = False) -> DataFrame:
    """Each row as often as its ``rate`` says, but once at most without ``repeat``.

    A fraction is decided by a hash of ``key``.
    """
    part = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    if not repeat:
        return table.where(F.col("rate") + part >= 1)
    times = F.floor(F.col("rate") + part).cast("int")
    return table.where(times > 0).withColumn("__times", F.explode(F.array_repeat(F.lit(0), times))).drop("__times")


def mix(
    documents: DataFrame,
    labels: DataFrame,
    targets: dict[str, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    repeat: bool = False,
    keep_text: bool = True,
    limited: tuple[str, ...] = LIMITED,
) -> tuple[DataFrame, DomainModel]:
    """``documents`` with n_tokens, membership and rate; ``labels`` has ``key`` and ``domain``.

    The targets of ``limited`` domains are upper limits.

    Without ``keep_text`` the result has no text, and the memberships are worked
    out once and kept in the executors' storage.
    """
    known = labels.where("domain IS NOT NULL").select(F.col(key).alias("__key"), F.col("domain").alias("__domain"))
    sizes = dict(known.groupBy("__domain").count().collect())  # a row for each domain
    part = F.lit(1_000_000)
    for name, size in sizes.items():
        part = F.when(F.col("__domain") == name, min(1_000_000, SAMPLE * 1_000_000 // (len(sizes) * size))).otherwise(part)
    few = known.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < part)
    learned = documents.select(key, text).join(F.broadcast(few), F.col(key) == F.col("__key"))  # at most about SAMPLE rows
    model = fit_domains(learned, text, "__domain", sizes)
    found = add_membership(documents, model, text)
    if not keep_text:
        found = reuse(found.drop(text))
    counted = reuse(found.groupBy("membership").agg(F.sum("n_tokens").alias("n_tokens")))
    residuals = fit_rates(counted, model.names, targets or TARGETS, repeat, limited)
    counted.unpersist()
    # a filter on the rate would otherwise be moved below it, with a copy of all that leads to it
    unmoved = F.rand(0) * 0
    return found.withColumn("rate", rate(residuals)["rate"] + unmoved), model


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxic marks: toxic, else good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships and rate of every document, for the mixture that ``TARGETS`` describes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = label_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    mixed, model = mix(docs, labels, keep_text=False)
    return mixed.select("doc_id", "n_tokens", *[F.get("membership", F.lit(i)).alias(f"p_{n}") for i, n in enumerate(model.names)], "rate")
