"""Steps of the corpus pipeline on repeated rows and rows without an id."""

import corpus_pipeline
from odd_rows import documents, mixed_rows


def test_every_text_stays_once_whatever_its_id(spark):
    texts = [f"the {w} stone lies in the winter light of a quiet garden by the {w} river" for w in ("red", "old", "wet", "dry")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[0])]
    known = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, known, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert len({r.doc_id for r in kept}) == 4 and {r.doc_id for r in kept if r.text == texts[0]} == {1}


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """Every text that language identification accepts ends up in a sequence, whatever other columns there are."""
    docs = documents(spark, mixed_rows() + [(None, "river stone the light of winter"), (3, "a stone of winter light")])
    docs = docs.selectExpr("*", "'x' AS language", "1 AS label", "2 AS of_doc", "3 AS component_id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(r.offset + r.length <= corpus_pipeline.SEQUENCE_WORDS for r in packed)
    placed = {r.doc_id for r in packed}
    assert {34, 35} <= placed and not {30, 31, 32, 36} & placed  # the long text and one of two copies; no empty ones
