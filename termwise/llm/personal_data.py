"""Personal data: patterns for addresses and numbers, and words that give them away.

Patterns find e-mail and IP addresses, card and phone numbers. A word beside such an entity can reveal it as well, if it
hardly ever occurs without it. How much a word tells is measured in information: the pointwise mutual information of word
and entity over the whole corpus, as a share of the entity's own information content. From one share on a word is
generalised, and from a higher one it is removed, wherever it occurs: away from the entity it discloses most. All of this
runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.components import cut_lineage
from termwise.session import work_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "revealing", "related")

# Every pattern starts at the beginning of a run of its characters or where the last match ended, and never gives back
# what it has taken. It so finds the same matches as plain repetition would, in time proportional to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+\-])|\G)[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ \-]?[0-9]){11,}+",  # shorter numbers are no cards
    "phone": r"\+[0-9][ ().0-9\-]+[0-9]",
}
VALID_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}"
#: Characters on each side of an entity in which words are looked at.
REACH = 60
WORD = r"[\p{L}\p{N}\p{M}]++"
#: A word that touches neither end of a piece of text, where it could be cut.
WHOLE_WORD = r"(?<=[^\p{L}\p{N}\p{M}])[\p{L}\p{N}\p{M}]++(?=[^\p{L}\p{N}\p{M}])"

#: Characters in a piece of text, and a letter that stands for those of an entity while words are looked for.
PIECE = 4096
HIDDEN = "\ua015"

MIN_CONTEXTS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a function inside refers to it."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, result: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` gives for each item in turn, as an array of type ``result``.

    ``step`` takes the position reached in the text and an item, and returns the next position and the item's result.
    Adding to an array copies it, so results are gathered in runs of about the square root of their number.
    """
    none = lambda kind: F.array().cast(f"array<{kind}>")
    state = lambda at, done: F.struct(at.alias("at"), done.alias("done"))

    def add(run: Column, item: Column) -> Column:
        at, value = step(run["at"], item)
        return state(at, F.concat(run["done"], F.array(value)))

    def add_run(all_runs: Column, run: Column) -> Column:
        finish = lambda r: state(r["at"], F.concat(all_runs["done"], F.array(r["done"])))
        return F.aggregate(run, state(all_runs["at"], none(result)), add, finish)

    def in_runs(array: Column) -> Column:
        length = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(array))).cast("int"))
        runs = F.transform(F.sequence(F.lit(0), F.size(array), length), lambda first: F.slice(array, first + 1, length))
        return F.flatten(F.aggregate(runs, state(F.lit(0).cast("long"), none(f"array<{result}>")), add_run, lambda r: r["done"]))

    return _with(items, in_runs)


def _pieces(text: Column) -> Column:
    """The text in pieces of equal length: to cut from the text itself, its characters are counted from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    first = F.floor(start / PIECE).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
    return F.substring(near, (start % PIECE + 1).cast("int"), (end - start).cast("int"))


def _matches(text: Column, pattern: str | Column) -> Column:
    """``value``, ``start`` and ``end`` of all matches: a match starts where the gaps and matches before it end."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, F.lit(pattern), -1)

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return end, F.struct(pair["value"].alias("value"), start.alias("start"), end.alias("end"))

    pairs = _with(found, lambda f: F.arrays_zip(F.slice(gaps, 1, F.size(f)).alias("gap"), f.alias("value")))
    return _walk(pairs, "struct<value:string,start:bigint,end:bigint>", place)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(VALID_IP)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _mark_entities(docs: DataFrame) -> DataFrame:
    """The rows with a further column ``entities``: the spans of all pattern kinds in ``text``, with their values."""
    needs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    digits = F.col("text").rlike("[0-9]")
    columns = docs.columns
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(f"{kind}_matches", F.when(needs.get(kind, digits), _matches(F.col("text"), pattern)))

    def spans(kind: str, rank: int) -> Column:
        valid = F.filter(f"{kind}_matches", lambda m: _valid(kind, m["value"]))
        return F.coalesce(F.transform(valid, lambda m: _span(m, rank, m["value"])), F.array())

    return docs.select(*columns, F.array_sort(F.concat(*[spans(k, i) for i, k in enumerate(PATTERNS)])).alias("entities"))


def _span(match: Column, rank: int, value: Column) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), value.alias("value"))


def _surroundings(docs: DataFrame) -> DataFrame:
    """One row per entity found: its text, the entity, a hash of the text on both sides, and the words there."""

    def sides(pieces: Column, s: Column) -> Column:
        low = F.greatest(s["start"] - REACH, F.lit(0))
        left = _between(pieces, low, s["start"])
        right = _between(pieces, s["end"], s["end"] + REACH)
        # The first and last word of a text are whole, unlike words at the edge of what is looked at.
        return F.struct(
            F.concat_ws(":", s["rank"], F.lower(s["value"])).alias("entity"),
            F.when(low == 0, F.concat(F.lit(" "), left)).otherwise(left).alias("left"),
            F.when(F.length(right) < REACH, F.concat(right, F.lit(" "))).otherwise(right).alias("right"),
        )

    words = [F.regexp_extract_all(F.lower(side), F.lit(WHOLE_WORD), F.lit(0)) for side in ("s.left", "s.right")]
    around = _with(_pieces(F.col("text")), lambda pieces: F.transform("entities", lambda s: sides(pieces, s)))
    each = _mark_entities(docs).select("text_id", F.explode(F.when(F.size("entities") > 0, around)).alias("s"))
    return each.select(
        "text_id", "s.entity", F.xxhash64("s.left", "s.right").alias("context"), F.array_distinct(F.concat(*words)).alias("words")
    )


def _disclosing_words(docs: DataFrame, beside: DataFrame) -> DataFrame:
    """``word`` and ``share``: how much of an entity's information the word carries, for the entity it tells most of.

    Words, entities, pairs and the total are all counted in distinct texts, so copies change nothing.
    """
    copies = docs.groupBy("text_id").agg(F.count("*").alias("copies"))
    total = copies.count()
    repeated = _written(copies.filter("copies > 1").withColumnRenamed("text_id", "of_text"), "repeated-texts")
    near = beside.select("entity", "context", "text_id", F.explode("words").alias("word"))
    together = near.groupBy("entity", "word").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("text_id").alias("n_both")
    )
    entities = beside.select("entity", "text_id").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    # Written out, so that its size is known: the plan sends the words to all tasks only if they are few.
    together = _written(together.filter(F.col("contexts") >= MIN_CONTEXTS).join(entities, "entity"), "words-near-entities")
    # Each of n copies counts as one n-th, so the texts themselves need not be gathered to find the distinct ones.
    words = docs.join(repeated, F.col("text_id") == F.col("of_text"), "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("part"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"),
    )
    # Counted before the join: a task sends each word once, however many of its documents have it.
    seen = words.groupBy("word").agg(F.round(F.sum("part")).alias("n_word"))
    n = F.lit(float(max(total, 2)))
    tells = F.log(n * F.col("n_both") / (F.greatest("n_word", "n_both") * F.col("n_entity")))
    # An entity that every text has carries no information, so no word discloses it.
    share = tells / F.nullif(F.log(n / F.col("n_entity")), F.lit(0.0))
    return together.join(seen, "word").groupBy("word").agg(F.max(share).alias("share"))


def _hide_entities() -> Column:
    """``text`` with every letter and digit of its ``entities`` replaced, so that no word is found that touches them."""

    def hide(pieces: Column, at: Column, s: Column) -> tuple[Column, Column]:
        start, end = F.greatest(at, s["start"]), F.greatest(at, s["end"])
        hidden = F.regexp_replace(_between(pieces, start, end), r"[\p{L}\p{N}\p{M}]", HIDDEN)
        return end, F.concat(_between(pieces, at, start), hidden)

    length = F.length("text").cast("long")
    places = F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    places = F.concat(places, F.array(F.struct(length.alias("start"), length.alias("end"))))
    parts = _with(_pieces(F.col("text")), lambda pieces: _walk(places, "string", lambda at, s: hide(pieces, at, s)))
    return F.array_join(parts, "")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all columns of a document) and ``spans``, found in its own text whatever its id."""
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("text_id"))
    beside = cut_lineage(_surroundings(texts))
    telling = _written(_disclosing_words(texts, beside).filter(F.col("share") >= GENERALISE_FROM), "disclosing-words")
    # Every text is searched for the words, also those without an entity. A word is kept as the text spells it.
    words = texts.select("text_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("form"))
    removed = F.col("share") >= REMOVE_FROM
    named = words.join(telling, F.lower("form") == F.col("word")).groupBy(F.col("text_id").alias("of_text")).agg(
        F.collect_set(F.when(removed, F.col("form"))).alias("revealing"), F.collect_set(F.when(~removed, F.col("form"))).alias("related")
    )
    named = _written(named, "texts-with-disclosing-words")

    def occurrences(kind: str) -> Column:
        any_of = F.concat(F.lit(r"(?<![\p{L}\p{N}\p{M}])(?:"), F.array_join(kind, "|"), F.lit(r")(?![\p{L}\p{N}\p{M}])"))
        found = F.when(F.size(kind) > 0, _matches(F.col("free_text"), any_of))
        return F.coalesce(F.transform(found, lambda m: _span(m, KINDS.index(kind), m["value"])), F.array())

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_id")).join(named, F.col("text_id") == F.col("of_text"), "left")
    marked = _mark_entities(rows.select("row", "revealing", "related", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text")))
    marked = marked.withColumn("free_text", F.when(F.col("revealing").isNotNull(), _hide_entities()))
    every = F.array_sort(F.concat("entities", occurrences("revealing"), occurrences("related")))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return marked.select("row", F.transform(every, lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters, end exclusive) of every document.

    A word is ``revealing`` or ``related`` if it stands beside an entity in at least three different surroundings, so
    exact copies of a text prove nothing, and seldom occurs without it. All its occurrences in all texts are then listed,
    but for those inside an entity. Null and empty texts have no spans; an empty table gives no rows. Rows that repeat an
    id, or have none, each get the spans of their own text.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_spans(chosen, "text").select("row.doc_id", "spans")


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced.

    Entities become a word for their kind, such as ``[email]``; revealing words are removed and related ones become
    ``[word]``. Where spans overlap, the one that starts first counts. A null text stays null.
    """
    text = F.col("row")[text_col]

    def replace(pieces: Column, at: Column, s: Column) -> tuple[Column, Column]:
        named = F.when(s["kind"] == "related", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        word = F.when(s["kind"].isin("revealing", "end"), "").otherwise(named)
        counts = s["start"] >= at
        new = F.concat(_between(pieces, at, s["start"]), word)
        return F.when(counts, s["end"]).otherwise(at), F.when(counts, new).otherwise("")

    length = F.length(text).cast("long")
    end = F.struct(F.lit("end").alias("kind"), length.alias("start"), length.alias("end"))
    spans = F.concat("spans", F.array(end))
    parts = _with(_pieces(text), lambda pieces: _walk(spans, "string", lambda at, s: replace(pieces, at, s)))
    clean = F.when(F.size("spans") == 0, text).otherwise(F.array_join(parts, ""))
    return _with_spans(docs, text_col).select(*[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
