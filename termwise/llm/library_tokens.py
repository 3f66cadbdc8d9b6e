"""Token ids of whole texts as a public tokenizer's own library gives them, whatever their length.

A text of ordinary length is encoded at once. A huge one is encoded in overlapping chunks, so that memory depends on the
chunk and not on the text. Two neighbouring chunks are spliced at a position of their overlap where a token begins in
both of them and that no token can span wherever it stands, such as a space after a word: what follows such a position
does not depend on what comes before it. An overlap without one is widened, at last up to the whole text.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from termwise.llm.byte_pairs import byte_alphabet

#: Texts of more characters are encoded in chunks of this length.
CHUNK_CHARS = 1 << 16
#: Characters that two neighbouring chunks share at first.
OVERLAP_CHARS = 1 << 10

#: How byte-level vocabularies cut a text into pieces; no token reaches over the end of a piece.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Positions at which such a piece begins in every text: white space after anything else, the end of a run of letters or digits.
PIECE_STARTS = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
SPACE_AFTER_WORD = r"(?<=[^ ▁])(?= )"
WORD_AFTER_SPACE = r"(?<=\s)(?=\S)"


class Encoder:
    """One tokenizer file. ``specials`` tells whether special tokens written out in a text become their own id."""

    #: Pattern of the positions that no token can span; without one, texts are always encoded at once.
    stable: str | None = None

    def encode(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the character at which each token begins."""
        raise NotImplementedError

    def chunks(self, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
        """Ids of a whole text, in runs that follow each other."""
        if len(text) <= size or self.stable is None:
            yield self.encode(text)
            return
        start, end, at = 0, size, 0  # the chunk in hand, and the position up to which tokens have been given
        ids, begins = self.located(text[start:end])
        while end < len(text):
            shared, cut = overlap, None
            while cut is None and shared < end - at:
                next_start, next_end = end - shared, min(end - shared + size, len(text))
                next_ids, next_begins = self.located(text[next_start:next_end])
                next_begins = next_begins + next_start
                cut = self._splice(text, next_start, end, begins, next_begins) if next_end > end else None
                shared *= 2
            if cut is None:  # no safe position in all of the chunk: read a longer one
                end = min(start + 2 * (end - start), len(text))
                ids, begins = self.located(text[start:end])
                begins = begins + start
                kept = np.searchsorted(begins, at)
                ids, begins = ids[kept:], begins[kept:]
                continue
            yield ids[: np.searchsorted(begins, cut)]
            kept = np.searchsorted(next_begins, cut)
            ids, begins, start, end, at = next_ids[kept:], next_begins[kept:], next_start, next_end, cut
        yield ids

    def _splice(self, text: str, low: int, end: int, begins: np.ndarray, next_begins: np.ndarray) -> int | None:
        """The last safe position inside the overlap at which both chunks begin a token."""
        safe = [m.start() for m in regex.compile(self.stable).finditer(text, low + 1, end - 1)]
        both = np.intersect1d(np.intersect1d(begins, next_begins), np.array(safe, dtype=np.int64))
        return int(both[-1]) if len(both) else None

    def ids(self, text: str) -> np.ndarray:
        return np.concatenate(list(self.chunks(text)))


class JsonEncoder(Encoder):
    """A tokenizer file in JSON, by the ``tokenizers`` library."""

    def __init__(self, path: str, specials: bool = True):
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = not specials
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"] or {}
        kinds = [s["type"] for s in steps.get("pretokenizers", [steps]) if s]
        if kinds == ["Split", "ByteLevel"] and steps["pretokenizers"][0]["behavior"] == "Removed":
            self.stable = WORD_AFTER_SPACE

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(text, add_special_tokens=False)
        return np.array(found.ids, dtype=np.int64), np.array([a for a, _ in found.offsets], dtype=np.int64)


class ByteLevelEncoder(Encoder):
    """A byte-level BPE file in JSON whose merges are in the order of their ids: ``tiktoken`` gives the same ids sooner."""

    stable = PIECE_STARTS

    def __init__(self, path: str, specials: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_alphabet()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in to_byte for c in token)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in set(added.values())}
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.lengths = np.zeros(max(self.token_bytes) + 1, dtype=np.int64)
        self.lengths[list(self.token_bytes)] = [len(b) for b in self.token_bytes.values()]
        self.allowed = set(added) if specials else set()
        self.coder = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        self.path, self.specials = path, specials

    @staticmethod
    def reads(path: str) -> bool:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        step, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or (step.get("type"), step.get("use_regex"), step.get("add_prefix_space")) != ("ByteLevel", True, False):
            return False
        if model.get("ignore_merges") or model.get("end_of_word_suffix") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            return False
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        return all(a < b for a, b in zip(made, made[1:])) and made[0] >= 256

    @functools.cached_property
    def library(self) -> JsonEncoder:
        return JsonEncoder(self.path, self.specials)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.coder.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:  # its pattern engine gives up on very long runs of white space
            return self.library.encode(text)

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encode(text)
        data = np.frombuffer(text.encode() + b" ", dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return ids, character[ends - self.lengths[ids]]


class PieceEncoder(Encoder):
    """A ``sentencepiece`` model file."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.IdToPiece(i) for i in range(len(self.model))]
        if not any("▁" in p.lstrip("▁") for p in pieces):
            self.stable = SPACE_AFTER_WORD
        plain = lambda i, p: bytes([int(p[3:5], 16)]) if self.model.IsByte(i) else p.replace("▁", " ").encode()
        self.token_bytes = {i: plain(i, p) for i, p in enumerate(pieces)}

    def encode(self, text: str) -> np.ndarray:
        return self.model.EncodeAsNumpy(text)

    def located(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.EncodeAsOffsetMapping(text)
        return np.array(found["ids"], dtype=np.int64), np.array([a for a, _ in found["offsets"]], dtype=np.int64)


def open_encoder(path: str, specials: bool = True) -> Encoder:
    """The encoder for a tokenizer file: ``.model`` files are read by ``sentencepiece``, all others as JSON."""
    if path.endswith(".model"):
        return PieceEncoder(path)
    return ByteLevelEncoder(path, specials) if ByteLevelEncoder.reads(path) else JsonEncoder(path, specials)


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns its name there, for ``shipped_encoder``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@functools.lru_cache(maxsize=4)
def shipped_encoder(name: str, specials: bool = True) -> Encoder:
    """The encoder of a shipped file, built once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return open_encoder(SparkFiles.get(name), specials)
