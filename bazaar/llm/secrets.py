"""Secrets in texts: known forms, and tokens that pass for random.

Assignments to password-like names, cloud access keys and long hex strings have
a fixed form. Other secrets show only by their randomness. Every token of
LEAST_LENGTH characters or more is put to three tests under the encoding its characters suggest
(hex, base32, letters of one case with digits, base62 or base64): are all symbols of the alphabet about equally frequent
(chi-squared), do high and low symbols alternate as often as by chance (runs),
and is a symbol unrelated to the one before it (serial correlation)? Words and
paths fail; the combined p-values say how surely. A token is dismissed as text
only within a false-discovery rate: among tokens of similar length, at most
that share of the dismissed ones would be random. All others are reported.

Everything is one pass of SQL expressions over the texts, plus a histogram of
p-values per length class, which has a bounded number of rows.

Edge cases: a null text is an empty one; spans count code points, their end
exclusive; repeated rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

# Kind, pattern, the group whose length counts, and its least length, in the order of the listing.
FORMS = [
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
]
LEAST_LENGTH = 24
TOKEN = r"([A-Za-z0-9+/_-]{%d,})" % LEAST_LENGTH
RATE = 0.01  # false-discovery rate of dismissing a token as text
BINS, BIN = 400, 4.0  # p-values in steps of exp(-1 / BIN)
CLASSES = 12  # of length, each twice the one before
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# By the characters of a token; of several that fit, the last. Lower-case letters alone are rather words than keys.
ALPHABETS = {
    "[A-Za-z0-9]+": UPPER + LOWER + DIGITS,
    "(?=.*[0-9])[a-z0-9]+": LOWER + DIGITS,
    "(?=.*[0-9])[A-Z0-9]+": UPPER + DIGITS,
    "(?=.*[2-7])[a-z2-7]+": LOWER + "234567",
    "[A-Z2-7]+": UPPER + "234567",
    "[0-9a-f]+": DIGITS + "abcdef",
    "[0-9A-F]+": DIGITS + "ABCDEF",
}
BASE64 = UPPER + LOWER + DIGITS + "+/"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def find(text: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """(start, rank, end, token) of the matches of ``pattern`` whose ``group`` has ``least`` characters.

    The texts between matches, whose lengths sum up to the positions, come from splitting at them.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("token"))
    found = F.filter(found, lambda m: m["match"].isNotNull())

    def span(at: Column, m: Column) -> Column:
        start = at + F.length(m["gap"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(m["match"])).alias("end"), m["token"].alias("token"))

    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,token:string>>")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(state: Column, m: Column) -> Column:
        return _let(span(state["at"], m), lambda s: F.struct(
            s["end"].alias("at"),
            F.when(F.length(s["token"]) >= least, F.array_append(state["spans"], s)).otherwise(state["spans"]).alias("spans")))

    matched = F.aggregate(found, begin, step)["spans"]
    return F.when(F.col(text).rlike(pattern), matched).otherwise(nothing)


def _normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z`` (within -30 to 30), by a logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(token: Column) -> Column:
    """The chance that random symbols of the token's encoding look as uneven as ``token``.

    Each step is computed once and handed to the next.
    """

    def symbols(t: Column) -> Column:
        alphabet = F.lit(BASE64)
        for pattern, letters in ALPHABETS.items():
            alphabet = F.when(t.rlike(f"^{pattern}$"), F.lit(letters)).otherwise(alphabet)
        return F.struct(alphabet.alias("alphabet"), F.translate(t, "-_", "+/").alias("plain"), F.length(t).cast("double").alias("n"))

    def counts(x: Column) -> Column:
        squares = F.aggregate(F.array_distinct(F.split(x["plain"], "")), F.lit(0.0), lambda total, c: total + F.pow(
            x["n"] - F.length(F.replace(x["plain"], c, F.lit(""))), F.lit(2.0)))
        k = F.length(x["alphabet"]).cast("double")
        values = F.transform(F.split(x["plain"], ""), lambda c: F.instr(x["alphabet"], c) - (k + 1) / 2)
        return F.struct(x["n"].alias("n"), k.alias("k"), squares.alias("squares"), values.alias("values"))

    def neighbours(x: Column) -> Column:
        """Products of each symbol with the next; they are negative where high and low symbols alternate."""
        following = F.slice(x["values"], F.lit(2), F.size(x["values"]))
        products = F.zip_with(F.slice(x["values"], F.lit(1), F.size(x["values"]) - 1), following, lambda a, b: a * b)
        return F.struct(x["n"].alias("n"), x["k"].alias("k"), x["squares"].alias("squares"), products.alias("products"))

    def scores(x: Column) -> Column:
        """Standard normal scores for random symbols: unevenness, alternation and serial correlation."""
        freedom, pairs = x["k"] - 1, x["n"] - 1
        spread = 2 / (9 * freedom)
        chi = x["squares"] * x["k"] / x["n"] - x["n"]
        uneven = (F.pow(F.greatest(F.lit(0.0), chi) / freedom, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
        turns = F.size(F.filter(x["products"], lambda p: p < 0))
        total = F.aggregate(x["products"], F.lit(0.0), lambda total, p: total + p)
        variance = (x["k"] * x["k"] - 1) / 12
        return F.array(uneven, F.abs(pairs - 2 * turns) / F.sqrt(pairs), F.abs(total) / (variance * F.sqrt(pairs)))

    def fisher(z: Column) -> Column:
        """Minus the sum of the logarithms of the three chances; the last two scores are two-sided."""
        bounded = F.transform(z, lambda v: F.greatest(F.lit(-30.0), F.least(F.lit(30.0), v)))
        return F.aggregate(bounded, F.lit(-2 * math.log(2)), lambda total, v: total - F.log(F.greatest(_normal_tail(v), F.lit(1e-40))))

    value = token
    for step in (symbols, counts, neighbours, scores, fisher):
        value = _let(value, step)
    # The tail of chi-squared with six degrees of freedom.
    return _let(F.greatest(F.lit(0.0), value), lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _bin(p: Column) -> Column:
    return F.least(F.lit(BINS), F.floor(-F.log(F.greatest(p, F.lit(1e-60))) * BIN)).cast("int")


def _length_class(n: Column) -> Column:
    return F.least(F.lit(CLASSES), F.floor(F.log2(n / LEAST_LENGTH))).cast("int")


def dismissal_bins(tokens: DataFrame, rate: float = RATE) -> DataFrame:
    """Per length class, the least bin whose tokens are dismissed as text; ``tokens`` has (class, bin).

    This is the step-up rule on binned p-values: the largest p for which p times the
    number of tokens is at most ``rate`` times the number of tokens at or below p.
    """
    counts = tokens.groupBy("class", "bin").count()
    below = Window.partitionBy("class").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("below", F.sum("count").over(below)).withColumn("all", F.sum("count").over(Window.partitionBy("class")))
    allowed = F.exp(-F.col("bin") / BIN) * F.col("all") <= rate * F.col("below")
    return ranked.where(allowed).groupBy("class").agg(F.min("bin").alias("bin"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``base`` and ``spans``: (start, rank, end) in order.

    A rank is the place of a kind in FORMS; the one after those is a token found by its randomness.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(*[find("text", i, pattern, group, least) for i, (_, pattern, group, least) in enumerate(FORMS)])
    tested = F.transform(find("text", len(FORMS), TOKEN, 1, LEAST_LENGTH), lambda t: F.struct(
        t["start"].alias("start"), t["rank"].alias("rank"), t["end"].alias("end"),
        _length_class(F.length(t["token"])).alias("class"), _bin(randomness(t["token"])).alias("bin")))

    def bare(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"))

    found = checkpointed(rows.select("doc_id", F.array_sort(F.transform(base, bare)).alias("base"), tested.alias("tokens")))
    limits = dismissal_bins(found.select(F.inline("tokens")).select("class", "bin"))
    # At most CLASSES + 1 entries.
    limit = {r["class"]: r["bin"] for r in limits.collect()}
    table = F.array(*[F.lit(limit.get(c, BINS + 1)) for c in range(CLASSES + 1)])
    random = F.filter("tokens", lambda t: t["bin"] < F.get(table, t["class"]))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", F.transform(random, bare))).alias("spans"))


def listing(spans: str) -> Column:
    """kind:start:end of every span, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in FORMS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many of each known form, a digest of those, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(FORMS)],
                        F.sha2(listing("base"), 256).alias("base_sha256"), listing("spans").alias("spans"))
