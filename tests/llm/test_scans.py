"""Personal data, secrets and byte pairs: plain patterns, made-up keys and exact round trips."""

import base64
import json
import os
import re
import time

import pytest
from tokenizers import Tokenizer

from odd_rows import documents, mixed_rows
from termwise.llm import byte_pairs, personal_data, secret_scan

# All addresses, numbers, keys and tokens below are made up for the tests.
PERSONAL = [
    (1, "a@b.c_d@e.f, write to anna.m+x@mail.example.org. or @x a@b"),
    (2, "10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4 🙂 9.9.9.9"),
    (3, "card 4111 1111-1111 1111, not 4111 1111 1111 1112; 5  5; " + "7 " * 3000),
    (4, "+1 (499) 555-6503 +49 30 1234567 +1 23 + 4 +12345678901234567"),
    (5, None),
    (6, ""),
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                out.append((m.start(), rank, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(out)]


def test_personal_data_equals_plain_patterns(spark):
    rows = PERSONAL + [(100 + i, t) for i, t in mixed_rows()]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert found == {i: plain_spans(t) for i, t in rows}
    assert sum(map(len, found.values())) >= 9
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_a_word_that_always_stands_by_an_entity_is_removed(spark):
    rows = [(i, f"number {i} of today: Zebulon wrote from zeb@home.example with news {i} again") for i in range(6)]
    rows += [(10 + i, f"the news of today, number {i} again with nobody") for i in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, rows)).collect()}
    assert "Zebulon" not in clean[0] and "zeb@" not in clean[0]
    assert "[email]" in clean[0] and "news" in clean[0] and clean[12] == rows[8][1]


def test_a_disclosing_word_is_replaced_wherever_it_occurs(spark):
    """Names and address are made up for the test."""
    ends = ["early", "late", "soon", "twice", "again", "never"]
    rows = [(i, f'Li said "Zebulon" of li@home.example {end}') for i, end in enumerate(ends)]
    rows += [(10, "Nobody saw (Zebulon) or Li's garden"), (11, "Lithe Zebulons"), (None, "Zebulon"), (10, "x li@home.example")]
    rows += [(20 + i, f"said of day {i}") for i in range(300)]
    clean = {r.text for r in personal_data.sanitise(documents(spark, rows)).collect()}
    expected = {"Nobody saw ([word]) or [word]'s garden", "Lithe Zebulons", "[word]", "x [email]", '[word] said "[word]" of [email] early'}
    assert expected <= clean and "said of day 7" in clean


def test_copies_do_not_hide_a_disclosing_word(spark):
    """The name and address are made up for the test."""
    rows = [(i, f"Zebulon wrote from zeb@home.example on day {i % 4}") for i in range(60)]
    rows += [(100 + i, f"nobody wrote from here on day {i}") for i in range(60)]
    clean = {r.text for r in personal_data.sanitise(documents(spark, rows)).collect()}
    assert {f" wrote from [email] on day {i}" for i in range(4)} <= clean


def encoded(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def test_keys_and_tokens_need_their_structure(spark):
    number = encoded(2, b"\x01" * 40)
    key = encoded(0x30, encoded(2, b"\0") + number * 8)
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2ln"
    fake = f"{part({'typ': 'none'})}.{part({'sub': 'made up'})}.c2ln"
    text = f"é {base64.b64encode(key).decode()} and {key.hex().upper()} {token} {fake} {base64.b64encode(key[:-1]).decode()}"
    rows = [(1, text), (2, None), (3, 'Api_Key = "abcdef" token: abc AKIA' + "Z9" * 8 + " " + "0a" * 12 + "g"), (4, "")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(documents(spark, rows)).collect()}
    kinds = [text[a:b] for k, a, b in found[1] if k in ("private_key", "signed_token")]
    assert kinds == [base64.b64encode(key).decode(), key.hex().upper(), token]
    assert [(k, rows[2][1][a:b]) for k, a, b in found[3]] == [
        ("assign", 'Api_Key = "abcdef'), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)
    ]
    assert found[2] == found[4] == []


def test_keys_with_escaped_lines_and_encrypted_keys():
    """The keys are made up for the test; a digest has the form of an encrypted key but for its algorithm."""
    plain = encoded(0x30, encoded(2, b"\0") + encoded(2, b"\x01" * 40) * 8)
    sealed = lambda name: encoded(0x30, encoded(0x30, encoded(6, bytes.fromhex(name)) + encoded(0x30, b"")) + encoded(4, b"\x07" * 64))
    for kind, key, known in (
        ("RSA ", plain, True),
        ("ENCRYPTED ", sealed("2a864886f70d01050d"), True),
        ("", sealed("608648016503040201"), False),
    ):
        lines = base64.encodebytes(key).decode()
        for body in ("\n" + lines, "\\n" + lines.replace("\n", "\\n"), "\\n" + lines.replace("\n", "\\r\\n").replace("/", "\\/")):
            text = f'"key": "-----BEGIN {kind}PRIVATE KEY-----{body}-----END {kind}PRIVATE KEY-----"'
            found = [text[a:b] for k, a, b in secret_scan.secret_spans(text, text.encode()) if k == "private_key"]
            assert found == [body] * known


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_pairs_equal_the_library_and_round_trip(spark, tokenizer_path):
    rows = mixed_rows() + [(70, "x" * 700 + "ab" * 90), (71, "end<|endoftext|>\x85 \x1c 't 'LL ½²漢")]
    library = Tokenizer.from_file(tokenizer_path)
    coded = byte_pairs.decode_tokens(byte_pairs.encode_texts(documents(spark, rows), tokenizer_path), tokenizer_path)
    found = {r.doc_id: r for r in coded.collect()}
    for i, text in rows:
        assert found[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded_text == (text or "")


def test_long_runs_of_token_starts_are_read_once():
    text = "eyJ" * 300_000
    begin = time.perf_counter()
    assert secret_scan.secret_spans(text, text.encode()) == []
    assert time.perf_counter() - begin < 5


def test_long_logs_take_time_in_proportion_to_their_length(spark):
    # Made-up logs: short numbers, addresses and card numbers, about 1 MB each.
    numbers = " ".join(str(10 + i % 90) for i in range(350_000))
    hosts = " ".join(f"10.0.{i % 250}.{i % 99} ok" for i in range(65_000))
    cards = "4111 1111 1111 1111; " * 50_000
    plain = [(10 + i, f"all is ok on day {i}") for i in range(300)]
    rows = documents(spark, [(1, numbers), (2, hosts), (3, cards), *plain]).repartition(8, "doc_id")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in personal_data.sanitise(rows).collect()}
    assert time.monotonic() - began < 120
    assert clean[1] == numbers and clean[2] == " ".join(["[ip] ok"] * 65_000) and clean[3] == "[card]; " * 50_000
