"""Near-duplicates, repeated passages and near vectors against brute force."""

import math

import numpy as np
import xxhash
from pyspark.sql import functions as F

from odd_rows import documents, mixed_rows
from termwise.llm import repeated_passages, simhash, vector_dedup
from termwise.llm.components import connected_components


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, 50 + i) for i in range(1, 9)] + [(90, 91), (91, 92), (92, 90), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable(found, links)
    assert len(found) == 20 + 9 + 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rows = mixed_rows()
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    plain = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == plain
    links = [(a, b) for a in plain for b in plain if a < b and (plain[a] ^ plain[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(plain, links)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_close_pairs_find_every_pair(spark):
    rng = np.random.default_rng(3)
    start = [int(x) for x in rng.integers(0, 2**63, 12)]
    bits = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in start for i, j in rng.integers(0, 63, (9, 2))} | set(start))
    values = spark.createDataFrame(list(enumerate(bits)), "rep long, bits long")
    found = {(r.b, r.a) for r in simhash.close_pairs(values).collect()}
    n = len(bits)
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if (bits[i] ^ bits[j]).bit_count() <= 2}


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "WINDOWS_PER_CELL_SET", 500)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_RANGE", 3000)
    monkeypatch.setattr(repeated_passages, "BYTES_PER_PART", 1000)
    rows = mixed_rows()
    docs = documents(spark, rows + [(None, dict(rows)[35])])
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    seen = {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert found[i].kept_text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert sum(s.end - s.start for s in found[i].removed) == len(gone)
    assert found[None].removed == [] and found[36].kept_text == "" and found[37].kept_text == "start end"
    cut = repeated_passages.cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    by_id = {r.doc_id: r for r in cut.collect()}
    assert by_id[30].text is None and by_id[36].n_chars == 0 and by_id[32].text == " \n\t "


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((25, 32))
    vectors = np.concatenate([centres, centres[:10] + 0.1 * rng.standard_normal((10, 32)), centres[:1] * np.arange(1, 60)[:, None]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [math.nan] + [1.0] * 31), (903, [None] + [1.0] * 31), (904, [1.0]), (905, [])]
    found = {r.vec_id: r for r in vector_dedup.link_near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T) >= 0.9
    links = [(int(i), int(j)) for i, j in np.argwhere(near) if i < j]
    groups = smallest_reachable(range(len(vectors)), links)
    assert {i: found[i].n_links for i in groups} == {i: int(near[i].sum()) - 1 for i in groups}
    assert {i: found[i].component_id for i in groups} == groups
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_vectors_are_compared_with_those_of_their_length(spark):
    rows = [(i, [1.0, 2.0, 3.0 + i / 100]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (20, [math.nan] * 4)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: (4, 0) for i in range(5)} | {10: (1, 10), 11: (1, 10), 20: (0, 20)}


def test_parts_are_even_for_ids_in_steps_and_rows_without_an_id(spark):
    rows = [(64 * i, f"text {i}") for i in range(2000)] + [(None, f"text {i}") for i in range(2000)]
    docs = documents(spark, rows)
    sizes = docs.groupBy(repeated_passages._part_of_rows(16).alias("part"), F.isnull("doc_id").alias("no_id")).count().collect()
    assert len(sizes) == 32 and max(r["count"] for r in sizes) < 250
    ids = np.array([64 * i for i in range(2000)] + [-5, 2**62])
    found = spark.createDataFrame([(int(i), "") for i in ids], "doc_id long, text string").select(repeated_passages._part_of_rows(16).alias("p"))
    assert [r.p for r in found.collect()] == repeated_passages._part_of_ids(ids, 16).tolist()
