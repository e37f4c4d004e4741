"""Exact top-k cosine similarity between sparse count profiles.

Every pair of documents has to be scored for an exact answer, so the work is
quadratic in the number of documents; what must not grow with it is any single
task.  Documents are hashed into blocks of about ``block_size``; each pair of
blocks is one group, scored in memory with NumPy, and only each document's best
``k`` partners leave the group.  A document's vector is sent to as many groups
as there are blocks, and a group holds at most two blocks, so a task's memory is
bounded by the block size, not by the corpus.  Vectors hold numbers in place of
terms, and leave out terms that only one document has: these count for its
length alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import numbered, top_k_per_group
from loglens.sources.scratch import checkpoint_root

_OUT_SCHEMA = "doc string, other string, similarity double"
#: Terms that are multiplied at once as a dense matrix.
_TERM_CHUNK = 2048
#: A term goes into a dense matrix if at least one in so many pairs of documents has it in common.
_DENSE_PAIRS = 100
#: Products of rarer terms that are added up at once.
_PRODUCTS = 4_000_000


class _Side:
    """Vectors of some documents as entries (row, term, weight), sorted by term."""

    def __init__(self, pdf: pd.DataFrame):
        terms, weights = np.concatenate(pdf["terms"].to_numpy()), np.concatenate(pdf["weights"].to_numpy())
        order = np.argsort(terms, kind="stable")
        self.n = len(pdf)
        self.rows = np.repeat(np.arange(self.n), pdf["terms"].map(len).to_numpy())[order]
        self.terms, self.weights = terms[order], weights[order]

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """A matrix of the weights of ``terms``, which are sorted."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        own = terms[at] == self.terms
        matrix = np.zeros((self.n, len(terms)))
        matrix[self.rows[own], at[own]] = self.weights[own]
        return matrix


def _dots(a: _Side, b: _Side) -> np.ndarray:
    """The scalar product of each vector of ``a`` with each of ``b``."""
    dots = np.zeros((a.n, b.n))
    width = 1 + max(a.terms.max(initial=-1), b.terms.max(initial=-1))
    in_a, in_b = np.bincount(a.terms, minlength=width), np.bincount(b.terms, minlength=width)
    is_dense = in_a * in_b * _DENSE_PAIRS >= a.n * b.n
    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), _TERM_CHUNK):
        terms = dense[start : start + _TERM_CHUNK]
        dots += a.dense(terms) @ b.dense(terms).T
    # Each entry of a rarer term meets the entries of the other side with that term.
    entries = np.flatnonzero(~is_dense[a.terms] & (in_b[a.terms] > 0))
    begins, counts = np.r_[0, np.cumsum(in_b)], in_b[a.terms[entries]]
    done = np.r_[0, np.cumsum(counts)]
    cuts = np.unique(np.searchsorted(done, np.arange(0, done[-1] + _PRODUCTS, _PRODUCTS)))
    for low, high in zip(cuts, np.minimum(cuts[1:], len(entries))):
        own = np.repeat(entries[low:high], counts[low:high])
        other = begins[a.terms[own]] + np.arange(done[low], done[high]) - np.repeat(done[low:high], counts[low:high])
        place = a.rows[own] * b.n + b.rows[other]
        dots += np.bincount(place, a.weights[own] * b.weights[other], a.n * b.n).reshape(dots.shape)
    return dots


def _best(similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of each row's ``k`` largest values, of equal ones the first; negative ones don't count."""
    n = similarity.shape[1]
    least = np.partition(similarity, n - k, axis=1)[:, n - k, None] if n > k else 0
    row, column = np.nonzero((similarity >= least) & (similarity >= 0))
    order = np.lexsort((column, -similarity[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _score_pair(k: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("doc")
        first = pdf["block"] == pdf["lo"]
        low = pdf[first]
        high = low if pdf["lo"].iloc[0] == pdf["hi"].iloc[0] else pdf[~first]
        if low.empty or high.empty:
            return pd.DataFrame(columns=["doc", "other", "similarity"])
        a = _Side(low)
        similarity = _dots(a, a if high is low else _Side(high)) / np.sqrt(np.outer(low["square"], high["square"]))
        sides = [(low, high, similarity), (high, low, similarity.T)]
        if high is low:
            np.fill_diagonal(similarity, -1)
            sides = sides[:1]
        out = []
        for docs, others, values in sides:
            row, column = _best(values, k)
            found = {"doc": docs["doc"].to_numpy()[row], "other": others["doc"].to_numpy()[column], "similarity": values[row, column]}
            out.append(pd.DataFrame(found))
        return pd.concat(out)

    return score


def top_similar(profiles: DataFrame, k: int = 5, block_size: int = 2048) -> DataFrame:
    """(doc, rank, other, similarity): each document's ``k`` most cosine-similar other documents.

    ``profiles`` has (doc, term, weight) with positive weights.  Documents with
    an empty profile get no rows and are never partners.  Ties go to the
    smaller ``other``.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.where(F.col("weight") > 0).select("doc", "term", F.col("weight").cast("double").alias("weight")).checkpoint(eager=True)
    shared = profiles.groupBy("term").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    shared = numbered(shared, [F.desc("docs"), F.asc("term")], "number").select("term", F.col("number").cast("int").alias("number"))
    entry = F.when(F.col("number").isNotNull(), F.struct("number", "weight"))
    vectors = profiles.join(shared, "term", "left").groupBy("doc")
    vectors = vectors.agg(F.sum(F.col("weight") * F.col("weight")).alias("square"), F.sort_array(F.collect_list(entry)).alias("vec"))
    vectors = vectors.select("doc", "square", F.col("vec.number").alias("terms"), F.col("vec.weight").alias("weights")).checkpoint(eager=True)
    n_docs = vectors.count()
    blocks = max(1, math.ceil(n_docs / block_size))
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int"))
    fanned = placed.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "doc",
        "square",
        "terms",
        "weights",
        "block",
        F.least("block", "j").alias("lo"),
        F.greatest("block", "j").alias("hi"),
    )
    scored = fanned.groupBy("lo", "hi").applyInPandas(_score_pair(k), _OUT_SCHEMA)
    return top_k_per_group(scored, ["doc"], k, [F.desc("similarity"), F.asc("other")])
