"""Fingerprints by consistent weighted sampling, in built-in functions only.

For each sample, every term draws two gamma variates from its hash and makes a bid that falls as its
weight rises (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010). Two
documents have the same lowest bid with a probability equal to their generalised Jaccard similarity:
the sum of the terms' smaller weights over the sum of their larger ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.reuse import let
from riskframe.llm.documents import words

SAMPLES = 64
# Hexadecimal digits kept of each sample. Different bids agree in all four once in 65,536 times.
DIGITS = 4

# So many samples are the columns of one aggregation, which keeps its generated code small.
_BAND = 8
# The lowest bid times the total weight is exponentially distributed, and exceeds this twice in a
# billion samples. Bids that are sure to be higher are not worked out.
_PRUNING_LIMIT = 20.0


def word_counts(text: Column | str = "text") -> Column:
    """A text's lower-cased words as an array of (``term`` hash, ``weight``), counted in the row."""

    def weighted(terms: Column, lasts: Column, last: Column, number: Column) -> Column:
        weight = last - F.coalesce(F.get(lasts, number - 1), F.lit(-1))
        return F.struct(F.get(terms, last).alias("term"), weight.alias("weight"))

    # Once sorted, equal terms are neighbours, and their count is the step to the last of them.
    def count(terms: Column) -> Column:
        places = F.transform(terms, lambda _, place: place)
        lasts = F.filter(
            places, lambda at: ~F.get(terms, at).eqNullSafe(F.get(terms, at + 1))
        )
        return let(
            lasts, lambda known: F.transform(known, partial(weighted, terms, known))
        )

    hashes = F.transform(words(text), lambda word: F.xxhash64(F.lower(word)))
    return let(F.sort_array(hashes), count)


def _uniform_pair(bits: Column) -> list[Column]:
    """Two independent numbers between 0 and 1, exclusive, from a 64-bit hash."""
    halves = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1)
    return [(half + 0.5) * 2.0**-32 for half in halves]


def _weighted_minhash_value(bits: Column, weight: Column, limit: Column) -> Column:
    """A term's bid by its random bits, or null where a bound without logarithms exceeds ``limit``.

    The logarithm of the weight is rounded up to a random grid, and the bid is a Gamma(2, 1) variate
    over the rounded weight. The grid's points next to zero lie ``-ln(up)`` above and ``-ln(down)``
    below it, which makes its step another Gamma(2, 1) variate and its offset uniform.
    """
    (up, down), (first, second) = _uniform_pair(bits), _uniform_pair(F.xxhash64(bits))
    step = -F.ln(up * down)
    gamma = -F.ln(first * second)
    in_first_cell = F.when((weight >= down) & (weight * up < 1), up)
    further_steps = F.floor(F.ln(weight * up) / step) + 1
    bid = gamma * in_first_cell.otherwise(up * F.exp(-step * further_steps))
    at_least = (1 - first * second) * in_first_cell.otherwise(up * down / weight)
    return F.when(at_least < limit, bid)


def fingerprint_terms(
    rows: DataFrame, keys: Sequence[str], terms: Column, samples: int = SAMPLES
) -> DataFrame:
    """The ``keys`` and a ``fingerprint`` of ``terms``, an array of distinct (``term``, ``weight``).

    Weights are any positive numbers. Rows without terms all get one fingerprint, unlike any other.
    Rows that share their keys give one result, for the largest weight of each term among them.
    Only each row's lowest bids are shuffled, and nothing if the rows are partitioned by a key.
    """
    if samples <= 0 or samples % _BAND:
        raise ValueError(
            f"the number of samples must be a positive multiple of {_BAND}"
        )
    names = [f"key_{number}" for number in range(len(keys))]
    total = F.aggregate(
        "terms.weight", F.lit(0.0), lambda so_far, weight: so_far + weight
    )

    # A bid is a function of the term and its grid cell, so the lowest stands for both.
    def digits(place: int) -> Column:
        bits = F.xxhash64(F.col("seed").bitwiseXOR(F.col("band") + place))
        lowest = F.min(_weighted_minhash_value(bits, F.col("weight"), F.col("limit")))
        return F.lpad(
            F.hex(F.shiftrightunsigned(F.xxhash64(lowest), 64 - 4 * DIGITS)),
            DIGITS,
            "0",
        )

    in_order = F.sort_array(F.collect_list(F.struct("band", "digits")))["digits"]
    return (
        rows.select(*keys, terms)
        .toDF(*names, "terms")
        .withColumn(
            "limit", _PRUNING_LIMIT / F.when(F.size("terms") > 0, total).otherwise(1.0)
        )
        .select(*names, "limit", F.inline_outer("terms"))
        .withColumns(
            {"seed": F.xxhash64("term"), "weight": F.coalesce("weight", F.lit(1.0))}
        )
        .withColumn("band", F.explode(F.lit(list(range(0, samples, _BAND)))))
        .groupBy(*names, "band")
        .agg(F.concat(*map(digits, range(_BAND))).alias("digits"))
        .groupBy(*names)
        .agg(F.lower(F.array_join(in_order, "")))
        .toDF(*keys, "fingerprint")
    )


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """The ``keys`` and a ``fingerprint`` of each whole text's words, weighted by their counts.

    Equal texts have equal fingerprints, and so have null, empty and blank ones. There is one result
    for each distinct value of the keys, null included, so repeated rows give one. Other columns are
    ignored.
    """
    return fingerprint_terms(docs, keys, word_counts(), samples)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """The share of equal samples in two fingerprints: their estimated generalised Jaccard."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(DIGITS))
    width = F.lit(DIGITS)
    equal = F.filter(
        starts, lambda at: left.substr(at, width) == right.substr(at, width)
    )
    return F.size(equal) / F.size(starts)
