"""Token counts of whole documents under a public tokenizer.

Every text is encoded in full by the tokenizer's own library; huge texts in overlapping chunks that are spliced where both
agree (see ``library_tokens``), so the counts equal those of one encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.library_tokens import ship_tokenizer, shipped_encoder


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of a table.

    No begin, end or other tokens are added. Special tokens written out in a text count as the library counts them by
    default. A null text counts as empty and has no tokens; rows without an id and repeated rows each give a row; an
    empty table gives an empty result. Other columns are not read.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shipped_encoder(name)
        for batch in batches:
            texts = batch.column(1)
            counts = [sum(map(len, encoder.chunks(texts[i].as_py() or ""))) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_tokens")])
    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), size.alias("n_bytes")).mapInArrow(scan, schema)
