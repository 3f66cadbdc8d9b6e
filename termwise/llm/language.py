"""Language of texts by Bayesian evidence fusion.

Four kinds of evidence meet: how likely the text is in each language, the language that its markup declares, the suffix
of its address, and which languages its host publishes. Host habits are smoothed towards those of the address suffix,
and these towards the whole corpus, so that a rarely seen host says little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.components import cut_lineage
from termwise.llm.texts import text_blocks

BUCKETS = 1 << 14
#: Neighbouring letter runs overlap, so each counts as this share of an independent one.
EVIDENCE_SHARE = 0.3
#: Pseudo-counts with which the wider level enters a host's or suffix's habits.
PRIOR_WEIGHT = 20.0
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed runs of three bytes: one row per language, the last for unknown text."""

    languages: list[str]
    log_probability: np.ndarray


def _code(declared: str) -> Column:
    """The two or three letters that name the language in a tag such as ``en-GB``, in lower case; empty for other texts."""
    return F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every run of three bytes, and whether the run counts: it has a letter and no digit.

    ASCII letters are taken in lower case, and signs as spaces, so numbers and decoration say nothing about a language.
    """
    lower = data | np.uint8(32)
    letter = (lower >= 97) & (lower <= 122) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    folded = np.where(data >= 128, data, np.where(letter, lower, 32)).astype(np.uint32)
    runs = (folded[:-2] + (folded[1:-1] << np.uint32(8)) + (folded[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    counts = (letter[:-2] | letter[1:-1] | letter[2:]) & ~(digit[:-2] | digit[1:-1] | digit[2:])
    return (runs >> np.uint32(18)).astype(np.int64), counts


def train_language(texts: DataFrame, rows_per_language: int = 4000) -> LanguageModel:
    """Fit on rows of ``id``, ``text`` and ``declared``: about ``rows_per_language`` of each language declared anywhere.

    Regional tags such as ``en-GB`` count as their language. Rows are chosen by a hash of the id. A language with fewer rows is learned from all of them, however large the table.
    """
    known = texts.filter("id IS NOT NULL").select("id", "text", _code("declared").alias("declared")).filter("declared != ''")
    share = known.groupBy(F.col("declared").alias("language")).agg((F.lit(rows_per_language) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            names = batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0)):
                for i in range(block.low, block.high):
                    a, b = block.text_start[i - block.low], block.text_end[i - block.low]
                    if b > a:
                        runs, lettered = _letter_runs(block.data[a : b + 1])
                        seen = np.bincount(runs[lettered], minlength=BUCKETS)
                        counts[names[i]] = counts.get(names[i], 0) + seen
            values = [c.astype(np.int64).tobytes() for c in counts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(values, pa.binary())], ["language", "counts"])

    # One row per language, so sending them to every task is safe at any size of the table.
    sample = known.join(F.broadcast(share), F.col("declared") == F.col("language")).filter(draw < F.col("share"))
    sample = sample.select("text", "language").repartition("language")  # each task returns a table per language it holds
    total: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(scan, "language string, counts binary").toLocalIterator():
        total[row.language] = total.get(row.language, 0) + np.frombuffer(row.counts, dtype=np.int64)
    languages = sorted(total)
    table = [np.log((total[n] + 0.1) / (total[n].sum() + 0.1 * BUCKETS)) for n in languages]
    return LanguageModel(languages, np.array([*table, np.full(BUCKETS, -np.log(BUCKETS))], dtype=np.float32))


def _text_evidence(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``id``, ``declared``, ``host`` and the log-likelihoods of each text; ``runs`` counts the runs with letters."""
    known = texts.sparkSession.sparkContext.broadcast(model)  # a fixed table per language

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                runs, lettered = _letter_runs(np.append(block.data, [32, 32]).astype(np.uint8))
                lettered[np.maximum(block.text_end - 1, block.text_start)] = False  # these reach into the next text
                sums = np.stack([block.totals(np.where(lettered, row[runs], 0)) for row in known.value.log_probability], 1)
                part = batch.slice(block.low, block.high - block.low)
                likelihood = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums.ravel().astype(np.float64))
                )
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(block.totals(lettered)), likelihood], ["id", "declared", "host", "runs", "likelihood"]
                )

    schema = "id long, declared string, host string, runs long, likelihood array<double>"
    return texts.select("id", "declared", "host", "text").mapInArrow(scan, schema)


def _smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
    total = sum(counts[1:], counts[0])
    return [(c + F.lit(PRIOR_WEIGHT) * w) / (total + F.lit(PRIOR_WEIGHT)) for c, w in zip(counts, wider)]


def identify_language(texts: DataFrame, model: LanguageModel, accept: float = 0.5) -> DataFrame:
    """``id``, ``language``, ``probability`` and ``kept`` for rows of ``id``, ``text``, ``declared`` and ``host``.

    A row is kept if a known language has at least probability ``accept``. Texts without letters, null ones
    included, and texts that fit no known language are ``und`` and not kept. A missing declaration or host adds no
    evidence of its own. Repeated rows are judged one by one, with equal results. An empty table gives no rows.
    """
    names = [*model.languages, UNKNOWN]
    columns = [f"p{i}" for i in range(len(names))]
    rows = _text_evidence(texts, model).select(
        "id",
        F.coalesce(_code("declared"), F.lit("")).alias("declared"),
        F.lower(F.coalesce("host", F.lit(""))).alias("host"),
        "runs",
        F.transform("likelihood", lambda x: x * F.lit(EVIDENCE_SHARE)).alias("likelihood"),
    )
    rows = rows.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    rows = cut_lineage(rows.withColumn("best", F.array_position("likelihood", F.array_max("likelihood")) - 1))

    votes = [F.count_if((F.col("best") == i) & (F.col("runs") > 0)).alias(c) for i, c in enumerate(columns)]
    by_host = rows.groupBy("host", "suffix").agg(*votes)
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(c).alias(c) for c in columns])
    overall = by_suffix.agg(*[F.sum(c).alias(c) for c in columns]).first()
    total = sum(x or 0 for x in overall)
    everywhere = [F.lit(((x or 0) + 1) / (total + len(names))) for x in overall]
    own = [F.col(c) for c in columns]
    of_suffix = by_suffix.select(F.col("suffix").alias("in_suffix"), F.array(*_smoothed(own, everywhere)).alias("wider"))
    priors = by_host.join(of_suffix, F.col("suffix") == F.col("in_suffix")).select(
        F.col("host").alias("of_host"), F.array(*_smoothed(own, [F.col("wider")[i] for i in range(len(names))])).alias("prior")
    )
    # What each language's texts declare, for the known codes and "another": a table of a fixed size.
    said = F.when(F.col("declared").isin(*model.languages), F.col("declared")).when(F.col("declared") != "", F.lit("other"))
    table = {r.said: r for r in rows.filter("declared != ''").groupBy(said.alias("said")).agg(*votes).collect()}
    kinds = [*model.languages, "other"]
    seen = np.array([[table[k][c] if k in table else 0 for c in columns] for k in kinds], dtype=float) + 0.5
    seen = np.log(seen / seen.sum(axis=0))
    declared = F.array(*[F.lit(0.0) for _ in names])
    for kind, row in zip(kinds, seen.tolist()):
        declared = F.when(said == kind, F.array(*map(F.lit, row))).otherwise(declared)

    fused = rows.join(priors, F.col("host") == F.col("of_host"), "left").withColumn("declaration", declared)
    fused = fused.withColumn(
        "log_odds", F.transform("likelihood", lambda x, i: x + F.get("declaration", i) + F.log(F.get("prior", i)))
    )
    top = F.array_max("log_odds")
    share = 1 / F.aggregate("log_odds", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("log_odds", top).cast("int"))
    return fused.select(
        "id",
        F.when(F.col("runs") > 0, language).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("runs") > 0, share).otherwise(F.lit(1.0)).alias("probability"),
    ).withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= accept))


def document_texts(docs: DataFrame) -> DataFrame:
    """Documents as evidence rows: the declared language is ``lang``, the host is ``source``."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Web pages as evidence rows: visible text, the language of the html tag, and the host of the address."""
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").cast("long").alias("id"),
        bare.alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1), F.lit("")).alias("declared"),
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1).alias("host"),
    )
