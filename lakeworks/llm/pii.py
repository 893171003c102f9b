"""Format-preserving pseudonyms for personal data in whole documents.

Validated card numbers, phone numbers, social security numbers, IBANs, IP addresses, dates and
e-mail addresses are replaced by other values of the same format. Each format is a numbered set
of values, and a keyed Feistel network permutes that set. Equal values therefore get equal
pseudonyms in every document and task without any shared table, and different values never
collide. Numbers that fail their check (Luhn digit, month length and so on) stay as they are. Card
numbers and IBANs are also found between other groups of digits or capitals.

Cards are taken in one piece of 13 to 19 digits, or in the groups they are printed in if they also
begin as issued cards do. Phone numbers are North American ones, or begin with ``+`` and a country
code. Dates put the year first, the day first, or the month first where no other reading is valid.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
EMAIL = re.compile(r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![A-Za-z0-9])")
# Any run that a number, date or address could lie in; texts without one are left alone at once.
DIGITS = re.compile(r"[0-9][0-9 ().:/-]{5,}[0-9]|[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,}")
NUMBERS = re.compile(
    r"(?<![\w.])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"
    r"|(?<![\w/-])(?P<iso>\d{4}-\d{2}-\d{2})(?![\d/-])"
    r"|(?<![\w/-])(?P<day>\d{2}/\d{2}/\d{4})(?![\w/-])"
    r"|(?<![\w.-])(?P<dotted>\d{2}\.\d{2}\.\d{4})(?!\w|\.\d)"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w+])(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
    r"|(?<![\w+])(?P<abroad>\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,12}\)?){1,6})(?!\w)"
    r"|(?<!\w)(?:(?<!-)|(?<=\d-))(?P<card>\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)",
    re.ASCII,
)
NEXT = re.compile(r"(?<=[ .-])[A-Z0-9(]")
# How the numbers of issued cards begin, those of 14 and 15 digits last; without the check digit.
ISSUED = re.compile(r"(?:4|5[1-5]|2[2-7]|35|6011|6[245])\d*|3[04-9]\d{11,12}")
# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
# Area code and exchange of North American numbers.
AMERICAN = re.compile(r"[2-9]\d\d[2-9](?!11)\d{6}")


def permute(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``, by walking Feistel cycles."""
    a = isqrt(size - 1) + 1 if size > 1 else 1
    b = -(-size // a)
    width = (max(a, b).bit_length() + 7) // 8 + 8
    while True:
        left, right = divmod(value, b)
        for turn in range(ROUNDS):
            seen = right if turn % 2 == 0 else left
            said = f"{kind}|{size}|{turn}|{seen}".encode()
            step = int.from_bytes(hashlib.blake2b(said, key=key, digest_size=min(width, 64)).digest(), "little")
            if turn % 2 == 0:
                left = (left + step) % a
            else:
                right = (right + step) % b
        value = left * b + right
        if value < size and valid(value):
            return value


def luhn_digit(payload: str) -> str:
    """The digit that completes a card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    it = iter(digits)
    return "".join(next(it) if c.isdigit() else c for c in shape)


def _letters_and_digits(shape: str, key: bytes, kind: str) -> str:
    """Permutes all ASCII letters and digits of ``shape``, keeping the class and case of each."""
    value, size = 0, 1
    radix = [(10, "0") if c.isdigit() else (26, "a" if c.islower() else "A") if c.isalpha() else None for c in shape]
    for c, r in zip(shape, radix, strict=True):
        if r:
            value, size = value * r[0] + ord(c) - ord(r[1]), size * r[0]
    value, out = permute(value, size, key, kind), []
    for c, r in zip(reversed(shape), reversed(radix), strict=True):
        if r:
            value, digit = divmod(value, r[0])
            c = chr(ord(r[1]) + digit)
        out.append(c)
    return "".join(reversed(out))


def _is_card(s: str) -> bool:
    digits = re.sub(r"\D", "", s)
    return luhn_digit(digits[:-1]) == digits[-1] and int(digits) > 0


def _iban_end(text: str, m: re.Match) -> int | None:
    """Where the IBAN that begins with the match ends, if one does; capitals or digits may follow it."""
    ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 14, -1) if m[0][i] == " ")]
    return next((end for end in ends if _is_iban(text[m.start() : end])), None)


def _card(s: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", s)
    issued = bool(ISSUED.fullmatch(digits[:-1]))
    if not _is_card(digits) or not (issued or s == digits):
        return None
    size = len(digits) - 1
    alike = lambda n: n > 0 and bool(ISSUED.fullmatch(str(n).zfill(size))) == issued
    body = str(permute(int(digits[:-1]), 10**size, key, "card", alike)).zfill(size)
    return _refill(s, body + luhn_digit(body))


def _phone(s: str, key: bytes) -> str | None:
    """A number with or without its country code keeps one pseudonym; the code itself stays.

    Numbers without ``+`` or parentheses must have an area code and exchange that can be dialled.
    """
    digits = re.sub(r"\D", "", s)
    if not 8 <= len(digits) <= 15:
        return None
    code = COUNTRY.match(digits)[0] if s[0] == "+" else digits[:-10]
    own = digits[len(code) :]
    if code in ("", "1"):
        usual = bool(AMERICAN.fullmatch(own))
        known, valid = len(own) == 10 and (usual or s[0] in "+("), lambda n: bool(AMERICAN.fullmatch(str(n))) == usual
    else:  # no zero follows a country code
        known, valid = own[0] != "0", lambda n: len(str(n)) == len(own)
    if not known:
        return None
    made = permute(int(own), 10 ** len(own), key, "phone" + code.removeprefix("1"), valid)
    return _refill(s, code + str(made).zfill(len(own)))


def _ssn(s: str, key: bytes) -> str | None:
    def valid(n: int) -> bool:
        area, group, serial = n // 10**6, n // 10**4 % 100, n % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    n = int(s.replace("-", ""))
    return _refill(s, str(permute(n, 9 * 10**8, key, "ssn", valid)).zfill(9)) if valid(n) else None


def _ip(s: str, key: bytes) -> str | None:
    parts = [int(p) for p in s.split(".")]
    if max(parts) > 255 or any(str(int(p)) != p for p in s.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 2**32, key, "ip").to_bytes(4)))


def _date(year: str, month: str, day: str, key: bytes) -> date | None:
    try:
        n = date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    size = _LAST_DAY - _FIRST_DAY + 1
    return date.fromordinal(permute(n, size, key, "date") + _FIRST_DAY) if 0 <= n < size else None


def _iban_rest(plain: str) -> int:
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _is_iban(s: str) -> bool:
    plain = s.replace(" ", "")
    return len(plain) >= 15 and _iban_rest(plain) == 1


def _iban(s: str, key: bytes) -> str | None:
    if not _is_iban(s):
        return None
    plain = s.replace(" ", "")
    body = _letters_and_digits(plain[4:], key, "iban")
    made = iter(plain[:2] + f"{98 - _iban_rest(plain[:2] + '00' + body):02d}" + body)
    return "".join(c if c == " " else next(made) for c in s)


def pseudonym(kind: str, s: str, key: bytes) -> str | None:
    """Another value of the same format, or None if ``s`` is not a valid value of its kind."""
    if kind == "iso":
        made = _date(s[:4], s[5:7], s[8:], key)
        return made and made.isoformat()
    if kind in ("day", "dotted"):
        if made := _date(s[6:], s[3:5], s[:2], key):
            return made.strftime(f"%d{s[2]}%m{s[2]}%Y")
        made = _date(s[6:], s[:2], s[3:5], key) if kind == "day" else None
        return made and made.strftime("%m/%d/%Y")
    if kind == "email":
        name, _, top = s.rpartition(".")
        return f"{_letters_and_digits(name, key, kind)}.{top}"
    return {"card": _card, "phone": _phone, "abroad": _phone, "ssn": _ssn, "ip": _ip, "iban": _iban}[kind](s, key)


def _replace_numbers(text: str, key: bytes) -> tuple[str, int]:
    out, done, at = [], 0, 0
    while m := NUMBERS.search(text, at):
        end = _iban_end(text, m) if m.lastgroup == "iban" else m.end()
        made = end and pseudonym(m.lastgroup, text[m.start() : end], key)
        if made:
            out += [text[done : m.start()], made]
            done = at = end
        else:  # another value may begin at any later group
            later = NEXT.search(text, m.start() + 1, m.end())
            at = later.start() if later else m.end()
    return "".join([*out, text[done:]]), len(out) // 2


def replace(text: str, key: bytes) -> tuple[str, int]:
    """The text with every personal value replaced, and how many were."""
    found = 0
    if DIGITS.search(text):
        text, found = _replace_numbers(text, key)
    if "@" in text:
        text, more = EMAIL.subn(lambda m: pseudonym("email", m[0], key), text)
        found += more
    return text, found


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, plus ``n_pseudonyms``, the number replaced.

    A missing text stays missing, with a count of 0. A column named ``n_pseudonyms`` is replaced.
    Keep ``key`` secret and unchanged for as long as values must stay linked.
    """
    if not 0 < len(key) <= 64:
        raise ValueError("the key needs 1 to 64 bytes")
    kept = [f for f in docs.schema.fields if f.name != "n_pseudonyms"]
    schema = T.StructType([*kept, T.StructField("n_pseudonyms", T.LongType())])

    def run(batches):
        for batch in batches:
            made = [(None, 0) if t is None else replace(t, key) for t in batch.column(text).to_pylist()]
            texts, counts = pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(texts if f.name == text else batch.column(f.name) for f in kept), counts], names=schema.names
            )

    return docs.mapInArrow(run, schema)
