"""Token counts and the alignment of two tokenizers, against the libraries and against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from odd_rows import documents, mixed_rows
from termwise.llm.library_tokens import ByteLevelEncoder, open_encoder
from termwise.llm.token_alignment import align_tokens
from termwise.llm.token_counts import count_tokens

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
#: Snippets that meet at awkward places, made up for the test.
SNIPPETS = ["a", "b", "the", " ", "  ", "\n", " \n\n ", "'s", "'", "'re", "12", "7", "é", "漢字", "。", "<|endoftext|>", "<|endof", "--", "\xa0", "é", "🙂", "▁", "<s>", "<0x41>"]


def file_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=file_of(name)).encode
    library = tokenizers.Tokenizer.from_file(file_of(name))
    return lambda text: library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_the_whole_text(name):
    rng = random.Random(1)
    encoder, whole = open_encoder(file_of(name)), library_ids(name)
    for _ in range(400):
        text = "".join(rng.choice(SNIPPETS) for _ in range(rng.randint(0, 200)))
        assert np.concatenate(list(encoder.chunks(text, size=40, overlap=8))).tolist() == whole(text)


def test_texts_without_a_safe_position_are_read_whole():
    encoder, whole = open_encoder(file_of(FILES[0])), library_ids(FILES[0])
    for text in ("ab" * 500, " " * 1500, "x" + " " * 900, "=-" * 700 + " end"):
        assert np.concatenate(list(encoder.chunks(text, size=50, overlap=10))).tolist() == whole(text)


def test_very_long_white_space():
    encoder = open_encoder(file_of(FILES[0]))
    assert isinstance(encoder, ByteLevelEncoder)
    assert encoder.ids(" " * 300_000 + "x").tolist() == library_ids(FILES[0])(" " * 300_000 + "x")


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_the_library(spark, name):
    rows = [*mixed_rows(), (None, "no id <|endoftext|> here"), (3, "a repeated id")]
    whole = library_ids(name)
    found = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, rows), file_of(name)).collect())
    assert found == Counter((i, len((t or "").encode()), len(whole(t or ""))) for i, t in rows)
    assert count_tokens(documents(spark, []), file_of(name)).count() == 0


def by_definition(rows):
    """Alignment worked out token by token."""
    a_library = tokenizers.Tokenizer.from_file(file_of(FILES[0]))
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=file_of(FILES[2]))
    from termwise.llm.byte_pairs import byte_alphabet

    alphabet = byte_alphabet()
    a_bytes = lambda i: bytes(alphabet[c] for c in a_library.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_library.IdToPiece(i)[3:5], 16)]) if b_library.IsByte(i) else b_library.IdToPiece(i).replace("▁", " ").encode()

    def spans(ids, raw):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(raw(i))))
            at = out[-1][2]
        return out

    held, counts = [], Counter()
    for doc_id, text in rows:
        whole = (" " + (text or "")).encode()
        a = spans(a_library.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b = spans(b_library.encode(text or ""), b_bytes)
        if not text or b"".join(a_bytes(i) for i, *_ in a) != whole or b"".join(b_bytes(i) for i, *_ in b) != whole:
            held.append((doc_id, None))
            continue
        links = [(i, k) for i, x, y in a for k, v, w in b if x < w and v < y]
        shared = sorted({y for *_, y in a} & {y for *_, y in b})
        part = lambda side, low, high: ",".join(str(i) for i, x, y in side if low <= x and y <= high)
        groups = [f"{part(a, low, high)}|{part(b, low, high)}" for low, high in zip([0, *shared], shared)]
        held.append((doc_id, (len(a), len(b), groups, links)))
        counts.update(set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for doc_id, found in held:
        if found is None:
            yield doc_id, 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = found
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        yield doc_id, n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links), digest


def test_alignment_equals_its_definition(spark):
    rng = random.Random(8)
    rows = [(i, t if t is None else t[:1500]) for i, t in mixed_rows()]
    rows += [(100 + i, "".join(rng.choice(SNIPPETS) for _ in range(rng.randint(1, 60)))) for i in range(60)]
    rows += [(None, "no id"), (3, "a repeated id"), (3, "a repeated id"), (7, "aa aaa aaaa aaaaa A\x00B")]
    found = align_tokens(documents(spark, rows), file_of(FILES[0]), file_of(FILES[2])).collect()
    assert Counter(map(tuple, found)) == Counter(by_definition(rows))
    assert align_tokens(documents(spark, []), file_of(FILES[0]), file_of(FILES[2])).count() == 0
