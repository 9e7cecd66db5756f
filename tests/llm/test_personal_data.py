"""Personal data spans against regular expressions that scan the whole text; all addresses and numbers are made up."""

import hashlib
import random
import re

from tests.helpers import duck, sf_dir
from tidewatch.llm import queries
from tidewatch.llm.personal_data import KINDS, find_personal_data, luhn, mask_personal_data, masked, personal_spans


def _by_scanning(text):
    """The strict spans as leftmost matches over the whole text."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_luhn():
    assert luhn("4111111111111111") and luhn("79927398713")
    assert not luhn("4111111111111112") and not luhn("79927398710")


def test_strict_spans_are_those_of_a_full_scan():
    rng = random.Random(5)
    alphabets = ["@.a0", "0123456789 -.", "+0123 ().-9", "ab@c.d%é\n", "1.25", "0 "]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 60)))
        assert [s[:3] for s in personal_spans(text) if s[3]] == _by_scanning(text), text


def _found(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end, _ in personal_spans(text)]


def test_wider_forms():
    assert _found("an müller@bücher.example.") == [("email", "müller@bücher.example")]
    assert _found("jo.doe (at) mail [dot] example") == [("email", "jo.doe (at) mail [dot] example")]
    assert _found("host 2001:db8::8a2e:370:7334.") == [("ip", "2001:db8::8a2e:370:7334")]
    assert _found("IBAN DE89 3704 0044 0532 0130 00 AND") == [("card", "DE89 3704 0044 0532 0130 00")]
    assert _found("Account no. 1234 5678") == [("card", "1234 5678")]
    assert _found("call tel: (555) 555-2896 today") == [("phone", "(555) 555-2896")]


def test_other_text_is_left_alone():
    for text in (None, "", " ", "std::abc a::b", "hotel 5551234567", "DE89 3704 0044 0532 0130 01", "a @ b.c", "1.2.3.999",
                 "in 2024-05-06 at 10:30:00, 3.14159 and 1,000,000", "@@@@ .... ++++ ::::"):
        assert personal_spans(text) == []


def test_masking():
    assert masked("from a@b.example to +1 (555) 555-2896!") == "from <email> to <phone>!"
    assert masked("jö.rg@mail.example") == "<email>"
    assert masked(None) is None and masked("") == ""


def test_odd_documents(spark, odd_documents, no_documents):
    assert find_personal_data(no_documents).count() == mask_personal_data(no_documents).count() == 0
    rows = find_personal_data(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r["personal_data"] == [] for r in rows)
    assert sorted(map(str, mask_personal_data(odd_documents).collect())) == sorted(
        map(str, odd_documents.select("doc_id", "text").collect()))


def test_long_text_with_an_address_at_its_end(spark):
    text = "word 12 " * 300_000 + "me@mail.example"
    (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s["start"], s["end"]) for s in row["personal_data"]] == [(len(text) - 15, len(text))]


def test_counts_and_digests_of_all_documents(spark):
    texts = duck(sf_dir()).execute("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    want = {}
    for doc_id, text in texts:
        spans = _by_scanning(text)
        joined = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        want[doc_id] = (*(sum(s[1] == kind for s in spans) for kind in range(4)), hashlib.sha256(joined.encode()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:6] for r in queries.document_personal_data(spark, sf_dir()).collect()}
    assert got == want
