"""Format-preserving pseudonyms for personal data.

Numbers that pass their format's check (card, phone, social security and IP
numbers, bank accounts, calendar dates), mail addresses and hexadecimal keys are
replaced by others of the same format.  A keyed Feistel network permutes the
values of each format, so equal values get equal pseudonyms in every document
and different values never share one.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.memory import thrifty

_ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to the end of 2099
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Characters of names in mail addresses: Latin, Greek and Cyrillic letters, and digits.
_NAME = "A-Za-z0-9\u00c0-\u024f\u0370-\u052f"
#: International dialling codes of two digits; 1 and 7 stand alone, all others have three.
_TWO_DIGIT_CODES = "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()

#: What may be personal data, by format; the order decides between formats that match at one place.
PATTERNS = {
    "mail": rf"(?P<mail>[{_NAME}][{_NAME}._%+-]{{0,63}}@[{_NAME}-]{{1,63}}(?:\.[{_NAME}-]{{1,63}}){{1,8}})",
    "key": r"(?P<key>(?<=[\"'=: ])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,128}(?![0-9A-Za-z]))",
    "account": r"(?P<account>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))",
    "date": r"(?P<date>(?<![0-9A-Za-z/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9A-Za-z/-]))",
    "address": r"(?P<address>(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9A-Za-z]))",
    "social": r"(?P<social>(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-]))",
    "phone": r"(?P<phone>(?<![0-9A-Za-z])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z]))",
    "international": r"(?P<international>(?<![0-9A-Za-z+])\+[1-9][0-9]{0,14}(?:[ ./-]?\([0-9]{1,4}\)[ ./-]?[0-9]{1,12}|[ ./-][0-9]{1,12}){0,6}(?![0-9A-Za-z]))",
    "card": r"(?P<card>(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z]))",
}
_ANY = re.compile("|".join(PATTERNS.values()))
_EACH = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
#: How cards are written: unbroken or in groups of at least four digits, the last of which may be shorter.
_CARD_GROUPS = re.compile(r"(?=(?:[ -]?[0-9]){13})[0-9]{4,}(?:[ -][0-9]{4,})*(?:[ -][0-9]{1,3})?")
#: No format is without one of these; most texts end their search here.
_HINT = re.compile(r"[0-9]{2}|@|[0-9a-f]{16}")


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed one-to-one map of the numbers below ``size`` onto themselves."""
    if size < 2:
        return value
    half = (size - 1).bit_length() + 1 >> 1
    mask = (1 << half) - 1
    while True:  # a result outside the range is permuted again
        left, right = value >> half, value & mask
        for step in range(_ROUNDS):
            word = blake2b(f"{format_name} {size} {step} {right}".encode(), key=key, digest_size=16).digest()
            left, right = right, left ^ int.from_bytes(word, "big") & mask
        value = left << half | right
        if value < size:
            return value


def _refill(text: str, digits: str) -> str:
    """Puts new digits in the places of the old."""
    rest = iter(digits)
    return re.sub("[0-9]", lambda _: next(rest), text)


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) * 9 % 10


def _card(text: str, key: bytes) -> str | None:
    """Keeps the first digit and passes the check-digit test."""
    digits = re.sub("[^0-9]", "", text)
    if len(set(digits)) == 1 or _luhn(digits[:-1]) != int(digits[-1]):
        return None
    body = digits[0] + str(permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key, "card")).zfill(len(digits) - 2)
    return _refill(text, f"{body}{_luhn(body)}")


def _phone(text: str, key: bytes) -> str | None:
    """A North American number: a leading 1 stays; area and exchange codes begin with 2 to 9."""
    digits = re.sub("[^0-9]", "", text)
    code, area, exchange, line = digits[:-10], int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
    if area < 200 or exchange < 200:
        return None
    value = permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000, key, "phone")
    rest, line = divmod(value, 10_000)
    return _refill(text, f"{code}{rest // 800 + 200}{rest % 800 + 200}{line:04}")


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    value = permute(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social")
    rest, serial = divmod(value, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, key: bytes) -> str | None:
    """Each number keeps its count of digits, so columns stay aligned."""
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    low = [(0, 10, 100)[len(p) - 1] for p in parts]
    sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
    value = 0
    for part, least, size in zip(parts, low, sizes):
        value = value * size + int(part) - least
    total = sizes[0] * sizes[1] * sizes[2] * sizes[3]
    value, out = permute(value, total, key, "address " + " ".join(map(str, sizes))), []
    for least, size in zip(reversed(low), reversed(sizes)):
        value, part = divmod(value, size)
        out.append(str(part + least))
    return ".".join(reversed(out))


def _date(text: str, key: bytes) -> str | None:
    """A day from 1900 to 2099; with slashes the month comes first unless only the other order is a date."""
    numbers = [int(x) for x in re.split("[^0-9]", text)]
    orders = {"-": ("ymd",), "/": ("mdy", "dmy"), ".": ("dmy",)}[re.search("[^0-9]", text)[0]]
    for order in orders:
        part = dict(zip(order, numbers))
        try:
            index = (date(part["y"], part["m"], part["d"]) - _FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= index < _DAYS:
            day = _FIRST_DAY + timedelta(permute(index, _DAYS, key, "date"))
            return _refill(text, "".join({"y": f"{day.year:04}", "m": f"{day.month:02}", "d": f"{day.day:02}"}[c] for c in order))
    return None


def _international(text: str, key: bytes) -> str | None:
    """A number with its dialling code, which stays; the other digits keep their count."""
    digits = re.sub("[^0-9]", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    code = digits[: 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_CODES else 3]
    size = len(digits) - len(code)
    return _refill(text, f"{code}{permute(int(digits[len(code) :]), 10**size, key, f'international {code}'):0{size}}")


def _account(text: str, key: bytes) -> str | None:
    """An international bank account number; country and letters stay and the check digits are computed anew."""
    plain = text.replace(" ", "")
    digits = re.sub("[^0-9]", "", plain[4:])
    remainder = lambda body, check: int("".join(str(int(c, 36)) for c in body + plain[:2] + check)) % 97
    if not 15 <= len(plain) <= 34 or len(digits) < 6 or remainder(plain[4:], plain[2:4]) != 1:
        return None
    new = str(permute(int(digits), 10 ** len(digits), key, f"account {re.sub('[0-9]', '9', plain[:2] + plain[4:])}")).zfill(len(digits))
    return _refill(text, f"{98 - remainder(_refill(plain[4:], new), '00'):02}{new}")


def _key(text: str, key: bytes) -> str:
    return f"{permute(int(text, 16), 16 ** len(text), key, 'key'):0{len(text)}x}"


@lru_cache(maxsize=64)
def _alike(c: str) -> str:
    """The characters that may take the place of one in a name: digits, small letters, or small letters near it in Unicode."""
    if c in "0123456789":
        return "0123456789"
    if c in _LETTERS:
        return _LETTERS
    low = ord(c) & ~127
    near = "".join(x for x in map(chr, range(low, low + 128)) if ord(x) > 127 and x.isalpha() and x.islower())
    return near if c in near else c


def _mail(text: str, key: bytes) -> str:
    """Letters of the name before ``@`` stay letters and digits stay digits; the domain stays."""
    name, _, domain = text.partition("@")
    choices = [_alike(c) for c in name.lower()]
    value, total = 0, 1
    for c, choice in zip(name.lower(), choices):
        value, total = value * len(choice) + choice.index(c), total * len(choice)
    value, out = permute(value, total, key, f"mail {domain.lower()} {''.join(choice[0] for choice in choices)}"), []
    for choice in reversed(choices):
        value, place = divmod(value, len(choice))
        out.append(choice[place])
    return f"{''.join(reversed(out))}@{domain}"


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {"mail": _mail, "key": _key, "account": _account, "date": _date, "address": _address, "social": _social, "phone": _phone, "international": _international, "card": _card}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value, or nothing if it fails its format's check."""
    return _REPLACE[kind](text, key)


def _readings(text: str, match: re.Match, inside: bool) -> Iterator[tuple[str, str]]:
    """What may stand where ``match`` begins: format and value, the likeliest first.

    A card may have other numbers beside it, such as its expiry date, and so
    may an account or an international phone number.  Part of a longer number, as anything ``inside`` one that failed its check, has to
    be written in the groups of a card.
    """
    order = list(PATTERNS)
    for kind in order[order.index(match.lastgroup) :]:
        found = match[0] if kind == match.lastgroup else (_EACH[kind].match(text, match.start()) or [""])[0]
        if found and (kind != "card" or not inside or _CARD_GROUPS.fullmatch(found)):
            yield kind, found
        if kind == "card":
            for gap in reversed([i for i, c in enumerate(found) if c in " -"]):
                if _CARD_GROUPS.fullmatch(found, 0, gap):
                    yield kind, found[:gap]
        elif kind in ("account", "international"):
            for gap in reversed([i for i, c in enumerate(found) if c == " "]):
                yield kind, found[:gap]


def replace_personal_data(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """The text with pseudonyms, and the format of each value replaced."""
    if not text or not _HINT.search(text):
        return text, []
    kinds: list[str] = []
    parts: list[str] = []
    done = at = failed = 0
    while match := _ANY.search(text, at):
        start = match.start()
        for kind, value in _readings(text, match, start < failed):
            new = pseudonym(kind, value, key)
            if new is not None:
                parts += text[done:start], new
                kinds.append(kind)
                done = at = start + len(value)
                break
        else:  # another value may begin inside
            at, failed = start + 1, max(failed, match.end())
    return "".join([*parts, text[done:]]), kinds


def pseudonymise(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """The documents with personal data in ``text_column`` replaced; all rows and other columns stay, null stays null."""
    column = documents.columns.index(text_column)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            texts = [replace_personal_data(x, key)[0] for x in batch.column(column).to_pylist()]
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return documents.mapInArrow(replace, documents.schema)


def personal_data_report(documents: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, the new ``text`` and the ``kinds`` of values replaced, in order, for every row."""
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            texts, kinds = zip(*(replace_personal_data(x, key) for x in batch.column(1).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))], ["id", "text", "kinds"])

    return source.mapInArrow(replace, f"id {dict(source.dtypes)['id']}, text string, kinds array<string>")


def secret_key(spark: SparkSession) -> bytes:
    """The key set as ``spark.zonecast.pseudonym.key``; keep it secret, as it links pseudonyms to values.

    A session without one draws a random key for all its jobs: pseudonyms then
    link values within the session only, and nobody can compute them later.
    """
    name = "spark.zonecast.pseudonym.key"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name).encode()[:64]


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and what was replaced."""
    report = personal_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"), secret_key(spark))
    return report.select(F.col("id").alias("doc_id"), "text", "kinds", F.size("kinds").alias("n_replaced"))
