"""A bounded sample of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.operators.joins import materialize


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The rows of ``docs`` whose id is among ``rows`` ids of ``labels``, with their other columns.

    Ids are taken in the order of a hash, so reruns agree and no order of the
    table matters; of an id that occurs twice, the row with the highest label
    counts.  The chosen rows are few by construction and are broadcast, so the
    texts are not shuffled.
    """
    others = [c for c in labels.columns if c != "doc_id"]
    one = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).alias(c) for c in others])
    chosen = materialize(one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
