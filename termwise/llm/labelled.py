"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, characters: int | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of the id.

    Each label gets half of the rows where it has that many. Rows without an id or a label are left out. With
    ``characters``, a row is passed over if its text would bring the whole sample above that length.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter("labelled_id IS NOT NULL AND label IN (0, 1)").distinct()
    by_hash = F.xxhash64("labelled_id")
    chosen = [known.filter(F.col("label") == v).orderBy(by_hash, "labelled_id").limit(rows // 2) for v in (0, 1)]
    # At most ``rows`` pairs of numbers, so sending them to every task is safe at any size of the tables.
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text")
    if characters is not None:
        held = texts.join(few, F.col("doc_id") == F.col("labelled_id")).groupBy("labelled_id", "label")
        sized = held.agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")).orderBy(by_hash, "labelled_id", "label")
        kept = []
        for r in sized.collect():
            if r["size"] <= characters:
                characters -= r["size"]
                kept.append((r["labelled_id"], r["label"]))
        few = F.broadcast(docs.sparkSession.createDataFrame(kept, "labelled_id long, label int"))
    return texts.join(few, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
