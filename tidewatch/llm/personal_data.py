"""Personal data in texts: e-mail addresses, network addresses, card and account numbers, phone numbers.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, schemes and words that announce a number.
Around each anchor a small parser takes as much text as its kind allows and checks the result. A text is thus
read once, however many kinds there are, and only text near an anchor is looked at again.

Each kind has strict forms and wider ones. The strict forms (``strict`` in the results) are those of a regular
expression that takes leftmost matches without overlap and drops those that fail a check:

* email: ASCII local part, an at-sign, a domain with a dot
* ip: four numbers of at most 255 with dots between them
* card: 14 to 19 digits, single spaces or hyphens between them, with a right Luhn check digit
* phone: a plus sign and 10 to 15 digits with spaces, dots, brackets or hyphens

The wider forms are addresses with letters beyond ASCII or a spelt-out at-sign, IPv6 addresses, bank accounts with
a right IBAN checksum, and numbers announced by a word or scheme such as ``tel:`` or ``account no.``
"""

from __future__ import annotations

import functools
import ipaddress
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.corpus import ArrowSink, arrow_rows

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

#: Words and schemes that announce a phone number or an account number, in the languages of the corpus.
PHONE_CUES = ("tel", "phone", "telephone", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil")
ACCOUNT_CUES = ("account", "ssn", "konto", "kontonummer", "compte", "cuenta")
SPELT_AT = ("(at)", "[at]", "{at}")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HEX = frozenset("0123456789abcdefABCDEF:.")
DIGITS = frozenset("0123456789")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WIDE_DOMAIN = re.compile(r"[^\W_]+(?:-+[^\W_]+)*(?:\.[^\W_]+(?:-+[^\W_]+)*)+")
SPELT_DOMAIN = re.compile(r" ?([^\W_]+(?:-+[^\W_]+)*(?:(?:\.| ?[(\[{]dot[)\]}] ?)[^\W_]+(?:-+[^\W_]+)*)+)")
ANNOUNCED = re.compile(r"[ .:#]{0,3}(?:(?:no|nr|number|nummer|num|n°)[ .:#]{1,3})?(\(?[0-9][0-9 ()./-]{4,28}[0-9])(?![\w.-]*[0-9])",
                       re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]){11,30}")


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """Automaton over all anchors; its values are the anchor's handler and length."""
    found = ahocorasick.Automaton()
    for digit in DIGITS:
        found.add_word(digit, ("digit", 1))
    for sign in ("@", "+", "::"):
        found.add_word(sign, (sign, len(sign)))
    for name, words in (("spelt", SPELT_AT), ("phone", PHONE_CUES), ("account", ACCOUNT_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (name, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def _run_start(text: str, end: int, first: int, inside) -> int:
    """Where the run of characters that ``inside`` accepts and that stops before ``end`` begins, not before ``first``."""
    while end > first and inside(text[end - 1]):
        end -= 1
    return end


def _wide_local(c: str) -> bool:
    return c in LOCAL_PART or c.isalpha()


def _iban_end(text: str, start: int) -> int | None:
    """The end of the longest account number at ``start`` whose checksum is right, if any."""
    found = IBAN.match(text, start)
    end = found.end() if found else start
    while end - start >= 15:
        if not text[end:end + 1].isalnum() and text[end - 1] != " ":
            code = text[start:end].replace(" ", "")
            if len(code) < 15:
                return None
            if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
        end -= 1
    return None


def personal_spans(text: str | None) -> list[tuple[int, int, int, bool]]:
    """``(start, kind, end, strict)`` of everything found, in order; ``kind`` is an index into :data:`KINDS`.

    Places count code points and ``end`` is the first one after the span. A null text has none. Wider forms that
    lie within another span are left out.
    """
    if not text:
        return []
    strict, wide = [], []
    free = [0] * len(KINDS)  # where the next strict match of a kind may start
    wide_free = 0
    for last, (name, size) in anchors().iter(text):
        at = last + 1 - size
        if name == "digit":
            if at >= free[CARD] and (found := NUMBER.match(text, at)):
                free[CARD] = found.end()
                digits = _digits(found[0]) if found.end() - at < 40 else ""
                if 14 <= len(digits) <= 19 and luhn(digits):
                    strict.append((at, CARD, found.end(), True))
            if at >= free[IP] and not (at and text[at - 1] in DIGITS):
                if found := QUAD.match(text, at):
                    free[IP] = found.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.groups()):
                        strict.append((at, IP, found.end(), True))
                if at >= 2 and text[at - 1].isupper() and not text[max(at - 3, 0):at - 2].isalnum():
                    if end := _iban_end(text, at - 2):
                        wide.append((at - 2, CARD, end, False))
        elif name == "@":
            start = _run_start(text, at, free[EMAIL], LOCAL_PART.__contains__)
            if start < at and (found := DOMAIN.match(text, at + 1)):
                free[EMAIL] = found.end()
                strict.append((start, EMAIL, found.end(), True))
            start = _run_start(text, at, wide_free, _wide_local)
            if start < at and (found := WIDE_DOMAIN.match(text, at + 1)):
                wide.append((start, EMAIL, found.end(), False))
            wide_free = at + 1
        elif name == "+":
            if found := PLUS_NUMBER.match(text, at):
                if 10 <= len(_digits(found[0])) <= 15:
                    strict.append((at, PHONE, found.end(), True))
        elif name == "::":
            start = _run_start(text, at, max(0, at - 40), HEX.__contains__)
            end = at
            while end < min(len(text), at + 40) and text[end] in HEX:
                end += 1
            end -= text[end - 1] == "." or (text[end - 1] == ":" and text[end - 2] != ":")
            if not text[max(start - 1, 0):start].isalnum() and not text[end:end + 1].isalnum():
                wide += [(start, IP, end, False)] if _is_ipv6(text[start:end]) else []
        elif name == "spelt":
            stop = at - (text[at - 1:at] == " ")
            start = _run_start(text, stop, wide_free, _wide_local)
            if start < stop and (found := SPELT_DOMAIN.match(text, last + 1)):
                wide.append((start, EMAIL, found.end(), False))
            wide_free = last + 1
        elif not text[max(at - 1, 0):at].isalnum() and (found := ANNOUNCED.match(text, last + 1)):
            low, high = (7, 15) if name == "phone" else (8, 19)
            if low <= len(_digits(found[1])) <= high:
                wide.append((found.start(1), PHONE if name == "phone" else CARD, found.end(1), False))
    return _without_inner(strict, wide)


def _is_ipv6(text: str) -> bool:
    """Whether ``text`` is an IPv6 address of at least three groups (``a::b`` is more often program code)."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len([part for part in text.split(":") if part]) >= 3


def _without_inner(strict: list, wide: list) -> list:
    """All strict spans, and those wider ones that lie in no other span, in order."""
    kept, reach = [], 0
    for span in sorted(strict + wide, key=lambda s: (s[0], -s[2], not s[3])):
        if span[3] or span[2] > reach:
            kept.append(span)
        reach = max(reach, span[2])
    return sorted(kept)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``personal_data`` of each row of ``docs``: an array of ``kind``, ``start``, ``end``, ``strict``.

    Whole texts are searched. The array is in order of start, then of :data:`KINDS`; a null or empty text has an
    empty one. Rows may repeat and ids may be null; other columns are left out.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])
    schema = pa.schema([("doc_id", pa.int64()), ("personal_data", pa.list_(span))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for doc_id, text in arrow_rows(batches, "doc_id", "text"):
            spans = [{"kind": KINDS[kind], "start": start, "end": end, "strict": strict}
                     for start, kind, end, strict in personal_spans(text)]
            out.add(doc_id, spans, size=100 + 200 * len(spans))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, personal_data array<struct<kind: string, start: long, end: long, strict: boolean>>")


def masked(text: str | None) -> str | None:
    """``text`` with ``<email>``, ``<ip>``, ``<card>`` or ``<phone>`` in place of personal data."""
    parts, done = [], 0
    for start, kind, end, _ in personal_spans(text):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = end
    return "".join(parts) + text[done:] if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ``docs``, with a placeholder for all personal data that is found."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for doc_id, text in arrow_rows(batches, "doc_id", "text"):
            out.add(doc_id, masked(text), size=100 + 4 * len(text or ""))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(mask, "doc_id long, text string")
