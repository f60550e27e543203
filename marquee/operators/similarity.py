"""Nearest items by sparse-vector dot product (cosine on unit-length vectors).

Exact top-k over a whole catalog is a sparse matrix product ``Q · Iᵀ`` followed by a
per-row top-k. Joining the two posting tables on ``term`` would emit one row per
co-occurring pair, and a term held by a third of the catalog would put a third of
the catalog squared into one task. Instead the product is blocked:

* every vector is packed into one row, so that copies of it are cheap;
* query items are hashed into query blocks and catalog items into item blocks of tens of
  thousands (block counts are scalar subqueries over the input sizes), so there are few copies;
* each query block meets each item block in one cogroup;
* inside the task, numpy scores a few queries at a time against the whole item block and keeps
  only the top ``k`` of each (ties by ascending id, so zero-score items fill short lists
  exactly as a full ranking would);
* the per-block winners, at most ``k`` per query per item block, are ranked again.

Every group holds at most one query block and one item block, whatever the term
distribution, and only ``k`` rows per query and item block leave a task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import blocks
from marquee.operators.ranking import top_k_per_group
from marquee.operators.topk import best_columns

# The block kernel runs in Python workers; shipping this module by value means the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOUR_SCHEMA = "query_item bigint, item bigint, score double"
# Upper bound on the scores a task holds at once.
PAIR_CHUNK = 4_000_000


def _add_common(row: np.ndarray, terms: list[tuple], k: int) -> None:
    """Add the common terms' products to a row of scores, if possible only where they can matter.

    ``terms`` holds the query's weight of each term with the places and weights of the items that have
    it. Item vectors are no longer than 1, so these terms add at most the length of the query's part. Items
    that stay below the ``k`` best scores so far even with that much are left as they are.
    """
    reach = np.sqrt(sum(w * w for w, _, _ in terms))
    floor = np.partition(row, len(row) - k)[len(row) - k] - reach - 1e-6 if len(row) > k else -np.inf
    near = np.flatnonzero(row >= floor) if floor > 0 else row[:0]
    for w, places, weights in terms:
        if 0 < 8 * len(near) < len(places):
            at = np.minimum(np.searchsorted(places, near), len(places) - 1)
            row[near] += np.where(places[at] == near, w * weights[at], 0.0)
        else:
            row[places] += w * weights


def _block_scores(q: pd.DataFrame, i: pd.DataFrame, k: int, skip_own: bool = True,
                  barred: pd.DataFrame | None = None, max_df: int | None = None) -> pd.DataFrame:
    """Top ``k`` items of each query in one (query block, item block) pair.

    ``q`` and ``i`` hold ``id, term, w`` postings; an item without terms has one row
    with a NULL term or a zero weight, so it still competes with a zero score. ``barred`` holds
    ``id, barred``, lists of items that the query must not get. With ``max_df``, terms that more items
    of the block have are scored last and only for items that can still win (vectors of unit length).
    """
    q_ids, q_pos = np.unique(q["id"].to_numpy(np.int64), return_inverse=True)
    i_ids, i_pos = np.unique(i["id"].to_numpy(np.int64), return_inverse=True)
    nq, ni = len(q_ids), len(i_ids)
    codes, _ = pd.factorize(np.concatenate([q["term"].to_numpy(), i["term"].to_numpy()]))
    qc, ic = codes[:len(q)], codes[len(q):]

    # Items by term; a term that an item has twice counts with the sum.
    order = np.lexsort((i_pos, ic))
    order = order[np.searchsorted(ic[order], 0):]
    ic, i_pos, iw = ic[order], i_pos[order], i["w"].to_numpy(np.float64)[order]
    first = np.flatnonzero(np.r_[True, (np.diff(ic) != 0) | (np.diff(i_pos) != 0)][:len(ic)])
    ic, i_pos, iw = ic[first], i_pos[first], np.add.reduceat(iw, first) if len(first) else iw
    order = np.argsort(q_pos, kind="stable")
    order = order[qc[order] >= 0]
    qc, qw = qc[order], q["w"].to_numpy(np.float64)[order]
    lo, hi = np.searchsorted(ic, qc, "left"), np.searchsorted(ic, qc, "right")
    own = np.searchsorted(q_pos[order], np.arange(nq + 1))

    out = [(q_ids, q_ids)] if skip_own else []
    if barred is not None and len(barred):
        out.append((np.repeat(barred["id"].to_numpy(np.int64), barred["barred"].map(len)),
                    np.concatenate(barred["barred"].to_numpy())))
    b_row, b_item = (np.concatenate(x).astype(np.int64) for x in zip((np.zeros(0), np.zeros(0)), *out))
    b_row, b_at = np.searchsorted(q_ids, b_row), np.minimum(np.searchsorted(i_ids, b_item), ni - 1)
    found = i_ids[b_at] == b_item
    b_row, b_at = b_row[found], b_at[found]
    order = np.argsort(b_row, kind="stable")
    b_at, b_own = b_at[order], np.searchsorted(b_row[order], np.arange(nq + 1))

    parts = []
    step = max(1, PAIR_CHUNK // ni)
    for start in range(0, nq, step):
        stop = min(start + step, nq)
        scores = np.zeros((stop - start, ni))
        for r, row in enumerate(scores, start):
            common = []
            for p in range(own[r], own[r + 1]):
                places, weights = i_pos[lo[p]:hi[p]], iw[lo[p]:hi[p]]
                if max_df is not None and len(places) > max_df:
                    common.append((qw[p], places, weights))
                else:
                    row[places] += qw[p] * weights
            row[b_at[b_own[r]:b_own[r + 1]]] = -np.inf
            if common:
                _add_common(row, common, k)
        best = best_columns(np.round(scores, 6), k)
        rows, cols = np.repeat(np.arange(stop - start), best.shape[1]), best.ravel()
        score = scores[rows, cols]
        ok = np.isfinite(score)
        parts.append(pd.DataFrame({"query_item": q_ids[start + rows[ok]], "item": i_ids[cols[ok]], "score": score[ok]}))
    return pd.concat(parts)


def _packed(ids: DataFrame, vectors: DataFrame) -> DataFrame:
    """``ids`` with ``terms`` and ``ws``, the hashed terms of each vector and their weights.

    An id without a vector has one term of weight zero. Two of a million terms share a 64-bit hash
    with a probability of three in a hundred million.
    """
    rows = vectors.groupBy("id").agg(F.collect_list(F.struct(F.xxhash64("term").alias("t"), F.col("weight").alias("w"))).alias("v"))
    return ids.join(rows, "id", "left").select(*ids.columns, F.coalesce("v.t", F.array(F.lit(0).cast("bigint"))).alias("terms"),
                                               F.coalesce("v.w", F.array(F.lit(0.0))).alias("ws"))


def _postings(rows: pd.DataFrame) -> pd.DataFrame:
    """``id, term, w`` of packed vectors."""
    return pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(np.int64), rows["terms"].map(len)),
                         "term": np.concatenate(rows["terms"].to_numpy()), "w": np.concatenate(rows["ws"].to_numpy())})


def nearest(vectors: DataFrame, query_ids: DataFrame, item_ids: DataFrame, k: int = 10,
            query_block: int = 32768, item_block: int = 65536, within: str | None = None,
            query_vectors: DataFrame | None = None, barred: DataFrame | None = None,
            max_df: int | None = None) -> DataFrame:
    """Top ``k`` items of ``item_ids`` for each id of ``query_ids`` by dot product.

    ``vectors`` holds ``id, term, weight``. A query never returns itself. Scores are
    ranked rounded to 6 decimals, descending, ties by ascending item id; items with
    a zero score fill lists that have too few positive scores. With ``within``, a column of
    both id tables, a query meets only items that have its value there. With
    ``query_vectors`` the queries have vectors and ids of their own. ``barred`` lists items that a
    query must not get, as ``id, item``. For ``max_df`` see :func:`approx_nearest`.
    Returns ``query_item, rank, item, score``.
    """
    key = [within] if within else []
    queries = query_ids.select("id", *key).distinct()
    items = item_ids.select("id", *key).distinct()
    n_ib = blocks.block_count(items, item_block, min_block=item_block)
    n_qb = blocks.block_count(queries, query_block, other=n_ib)
    left = blocks.assign_left(_packed(queries, vectors if query_vectors is None else query_vectors),
                              "id", n_qb, n_ib, "qb", "ib")
    right = blocks.assign_right(_packed(items, vectors), "id", n_qb, n_ib, "qb", "ib")
    # Columns of a name of their own, since both sides may stem from one table.
    right = right.select(*(F.col(c).alias(f"{c}_") for c in right.columns))
    skip_own = query_vectors is None

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_item": pd.Series([], dtype="int64"),
                                 "item": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64")})
        right = right.rename(columns=lambda c: c[:-1])
        lists = left[left["barred"].notna()] if "barred" in left else None
        return _block_scores(_postings(left[left["terms"].notna()]), _postings(right), k, skip_own, lists, max_df)

    if barred is not None:
        # Each list holds the items of one block at most, and travels to that block alone.
        pairs = barred.select("id", "item").distinct().join(queries, "id")
        lists = (blocks.assign_pair(pairs, "id", "item", n_qb, n_ib, "qb", "ib").groupBy("qb", "ib", "id", *key)
                 .agg(F.collect_list("item").alias("barred")))
        left = left.unionByName(lists, allowMissingColumns=True)
    per_block = (left.groupBy("qb", "ib", *key).cogroup(right.groupBy("qb_", "ib_", *(f"{c}_" for c in key)))
                 .applyInPandas(kernel, NEIGHBOUR_SCHEMA))
    order = [F.round("score", 6).desc(), F.col("item").asc()]
    return top_k_per_group(per_block, ["query_item"], order, k).select(
        "query_item", "rank", "item", "score")


def approx_nearest(vectors: DataFrame, query_ids: DataFrame, k: int = 10,
                   max_df: int = 1000) -> DataFrame:
    """Top ``k`` by dot product of unit-length vectors, mostly from rare-term candidates.

    In each block of items, terms held by at most ``max_df`` of its items give the candidates. Common
    terms add at most the length of the query's common-term part, so their products, which are most of
    all, are only formed for candidates within that reach of the best. Where common terms outweigh
    the rare ones every item is scored in full, so ``max_df`` changes the speed but not the result.
    Zero scores never appear.
    Returns ``query_item, rank, item, score``.
    """
    return nearest(vectors, query_ids, vectors.select("id"), k, max_df=max_df).where(F.col("score") > 0)
