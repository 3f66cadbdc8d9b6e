"""Quality models, language identification and packing."""

import random
from collections import Counter, defaultdict

import pytest

from odd_rows import documents, mixed_rows
from termwise.llm import language, packing, passage_quality, quality_rules
from termwise.llm.labelled import labelled_sample


@pytest.fixture(scope="module")
def judged(spark):
    """Good texts of plain words and bad ones full of signs, made up for the test; odd rows have no label."""
    rng = random.Random(2)
    words = ["river", "stone", "light", "winter", "garden", "quiet", "the", "of", "and", "with"]
    good = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(30, 300)))
    rows = [(1000 + i, good() if i % 2 else good().replace(" ", "$$ %% ")) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in rows[:200]] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    return documents(spark, rows + mixed_rows()), labels, dict(rows[200:])


def test_quality_rules_learn_and_count(judged):
    docs, labels, held_out = judged
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, quality_rules.train_quality(docs, labels)).collect()}
    right = [(found[i].probability >= 0.5) == (i % 2 == 1) for i in held_out]
    assert sum(right) / len(right) > 0.95
    assert found[30].n_words == found[31].n_words == 0 and found[30].base_failed and not found[30].kept
    assert found[35].n_dup_lines == 0 and found[34].n_words == 6000


def test_passage_quality_learns(judged):
    docs, labels, held_out = judged
    weights = passage_quality.train_passage_quality(docs, labels)
    found = {r.doc_id: r for r in passage_quality.score_passage_quality(docs, weights).collect()}
    right = [(found[i].score >= 0.5) == (i % 2 == 1) for i in held_out]
    assert sum(right) / len(right) > 0.95
    assert found[30].score == found[31].score and 0 <= found[30].score <= 1 and found[34].passages == 60


def test_no_labels_give_a_neutral_verdict(spark, judged):
    docs = documents(spark)
    none = judged[1].limit(0)
    assert quality_rules.judge_quality(docs, quality_rules.train_quality(docs, none)).count() == docs.count()
    assert passage_quality.score_passage_quality(docs, passage_quality.train_passage_quality(docs, none)).count() == docs.count()


def test_language_follows_text_and_then_other_evidence(spark):
    rng = random.Random(4)
    words = {"en": ["the", "stone", "with", "light", "of", "winter"], "de": ["der", "stein", "mit", "licht", "und", "schnee"]}
    text = lambda code, n: " ".join(rng.choice(words[code]) for _ in range(n))
    rows = [(i, text(c, 40), c, f"www.{c}.example") for i, c in enumerate(["en", "de"] * 60)]
    odd = [(900, text("de", 40), "en", "www.de.example"), (901, None, "de", None), (902, "", None, None), (903, "12 34 %", "en", "x")]
    texts = spark.createDataFrame(rows + odd, "id long, text string, declared string, host string")
    found = {r.id: r for r in language.identify_language(texts, language.train_language(texts)).collect()}
    assert all(found[i].language == c and found[i].kept for i, _, c, _ in rows)
    assert found[900].language == "de"
    assert [found[i].language for i in (901, 902, 903)] == ["und"] * 3 and not found[901].kept


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "the stone with light", "en", None) for i in range(3000)] + [(5000 + i, "der stein mit licht", "de", None) for i in range(2)]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    assert language.train_language(texts, 20).languages == ["de", "en"]


def test_near_copies_are_one_cluster(spark):
    text = dict(mixed_rows())[34]
    rows = [(1, text), (2, text.replace(" ", "  ")), (None, text + " end"), (4, "another text"), (5, None)]
    found = [r.cluster for r in packing.word_lengths(documents(spark, rows)).orderBy("length").collect()]
    assert found[0] is None and found[1] != found[2] == found[3] == found[4]


def test_packing_is_whole_and_free_of_conflicts(spark):
    rng = random.Random(6)
    rows = [(i, rng.randint(0, 90), "hot" if i % 3 else f"s{i % 7}", i % 40 if i % 2 else None) for i in range(400)]
    rows += [(900, 250, None, None), (901, None, "a", 1), (902, 100, "b", 2)]
    sized = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long")
    pieces = packing.pack_documents(sized, capacity=100).collect()
    units, bins = Counter(), defaultdict(list)
    cluster = {i: c for i, _, _, c in rows}
    for p in pieces:
        units[p.doc_id] += p.length
        bins[p.bin_id].append(p)
    assert units == Counter({i: n or 0 for i, n, _, _ in rows})
    for held in bins.values():
        held.sort(key=lambda p: (p.offset, p.length))
        assert all(a.offset + a.length <= b.offset for a, b in zip(held, held[1:])) and held[-1].offset + held[-1].length <= 100
        known = [cluster[p.doc_id] for p in held if cluster[p.doc_id] is not None]
        assert len(known) == len(set(known))
    assert packing.pack_documents(sized.limit(0)).count() == 0


def test_regional_tags_are_one_language(spark):
    rng = random.Random(9)
    words = {"en": ["the", "stone", "with", "light", "of", "winter"], "de": ["der", "stein", "mit", "licht", "und", "schnee"]}
    tags = ["en", "en-US", "en-GB", "EN"]
    rows = [(i, " ".join(rng.choice(words["en"]) for _ in range(30)), tags[i % 4], None) for i in range(200)]
    rows += [(1000 + i, " ".join(rng.choice(words["de"]) for _ in range(30)), ["de-AT", "de", "unknown tag"][i % 3], None) for i in range(60)]
    texts = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    model = language.train_language(texts)
    assert model.languages == ["de", "en"]
    found = {r.id: r for r in language.identify_language(texts, model).collect()}
    assert all(r.kept and r.language == ("en" if i < 1000 else "de") for i, r in found.items())


def test_models_learn_from_tables_with_clashing_columns_and_long_texts(spark, judged):
    docs, labels, held_out = judged
    long_text = " ".join(["river stone light winter"] * 10_000)  # 400 passages
    docs = docs.unionByName(documents(spark, [(5000, long_text)])).selectExpr("*", "1 AS label", "2 AS labelled_id", "'x' AS size")
    labels = labels.unionByName(spark.createDataFrame([(5000, 1, 0)], labels.schema))
    weights = passage_quality.train_passage_quality(docs, labels)
    found = {r.doc_id: r for r in passage_quality.score_passage_quality(docs, weights).collect()}
    assert sum((found[i].score >= 0.5) == (i % 2 == 1) for i in held_out) / len(held_out) > 0.95
    assert found[5000].passages == 400
    assert quality_rules.judge_quality(docs, quality_rules.train_quality(docs, labels)).count() == docs.count()


def test_a_sample_of_labelled_texts_keeps_to_its_length(spark, judged):
    docs, labels, _ = judged
    sample = labelled_sample(docs, labels, "quality", 100, characters=20_000).collect()
    assert 0 < sum(len(r.text) for r in sample) <= 20_000 and {r.label for r in sample} == {0, 1}
    assert labelled_sample(docs, labels, "quality", 100, characters=0).count() == 0
