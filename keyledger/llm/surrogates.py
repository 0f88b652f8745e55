"""Replacing personal data and secrets in texts by surrogates.

Each detected entity gets a keyed replacement of its own kind and format: an
e-mail address stays one with as many letters and digits at the same places, a
card number keeps its grouping and its checksum's state, a name keeps script and
gender.  The same entity gets the same surrogate in every document, and without
the key the way back is closed.

Where a kind has a format, the surrogate comes from a keyed permutation of all
values of that format, so different entities cannot meet.  Surnames are built
from syllables and can; each new attempt has one syllable more, so that there are
free ones for any number of people.  All entities of the corpus are therefore checked
together: a surrogate that two of them share, or that is itself an entity found
in the corpus, is drawn anew for the later one.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.given_names import GIVEN
from keyledger.llm.staging import staged, unused_name

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b\W{1,5})([\w/+-]{12,}=*)"
                    r"|\b(AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,})\b")
NUMBER = re.compile(r"[+(]?\d[\d ().-]{5,}\d(?!\w)")
IPV4 = re.compile(r"(?:\d{1,3}\.){3}\d{1,3}")
CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5}")
PHONE = re.compile(r"\+\d[\d ().-]{6,20}\d|\(\d{2,4}\) ?\d[\d .-]{4,12}\d|\d{3}([ .-])\d{3}\1\d{4}")
NATIONAL_ID = re.compile(r"\d{3}-\d{2}-\d{4}")
_CAPITAL = "[A-ZÀ-ÖØ-ÞĆČĎĐĘĚĞİĽŁŃŇŐŒŘŚŞŠŤŮŰŹŻŽΆΈ-ΏΑ-ΫЀ-Я]"
# Initials and particles between given name and surname; they stay in the text.
_BETWEEN = (rf"(?:{_CAPITAL}\. ?|(?:al|bin|da|de|del|della|den|der|di|do|dos|du|el|ibn|la|le|ten|van|von|zu) )*"
            rf"(?={_CAPITAL})")
CAPITALISED = re.compile(rf"({_CAPITAL}[\w'’-]*)\.? {_BETWEEN}")
WORD = re.compile(rf"{_CAPITAL}[\w'’-]+")
GAP = re.compile(f" {_BETWEEN}")

# Forms of address by gender, "" for any; they stay in the text.
TITLES = {
    "m": {"Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Signor", "Senhor", "Pan",
          "Господин", "Κύριος"},
    "f": {"Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "Signora",
          "Senhora", "Pani", "Госпожа", "Κυρία"},
    "": {"Dr", "Doctor", "Prof", "Professor", "Mx", "Rev", "Reverend", "Judge", "Senator", "Capt", "Sgt", "Lt",
         "Doktor", "Docteur", "Доктор", "Профессор"},
}
_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles}
_WHO = {name: kind for kind, names in GIVEN.items() for name in names}
# Syllables and endings of made-up surnames.
SYLLABLES = {"latin": ("bdfgklmnprstvw", "aeiou"), "cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
             "greek": ("βγδζθκλμνπρστφ", "αειου")}
ENDINGS = {("latin", "m"): "n", ("latin", "f"): "n", ("cyrillic", "m"): "ов", ("cyrillic", "f"): "ова",
           ("greek", "m"): "ης", ("greek", "f"): "η"}


def _keyed(key: bytes, *parts: object) -> int:
    text = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16).digest(), "little")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)``: a Feistel network over the next
    even number of bits, walked until it lands inside the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            left, right = right, left ^ (_keyed(key, tweak, half, turn, right) & mask)
        value = left << half | right
        if value < size:
            return value


def _same_shape(text: str, key: bytes, tweak: str, hexadecimal: bool = False) -> str:
    """Permute the digits and letters of ``text`` among all texts of its shape."""
    sets = []
    for c in text:
        sets.append("0123456789abcdef" if hexadecimal and c in "0123456789abcdef"
                    else "0123456789" if c.isascii() and c.isdigit()
                    else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z"
                    else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if "A" <= c <= "Z" else "")
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    if size == 1:
        return text
    shape = "".join(s[:1] or c for c, s in zip(text, sets))
    value, out = permute(value, size, key, f"{tweak}|{shape}"), []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, k = divmod(value, len(s))
            c = s[k]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [sum(divmod(2 * int(c), 10)) for c in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a canonical value; another one per ``attempt``."""
    tweak = f"{kind}|{attempt}"
    if kind == "card":
        state, out = luhn(value), _same_shape(value, key, tweak)
        while luhn(out) != state:
            out = _same_shape(out, key, tweak)
        return out
    if kind == "ip":
        state, n = ipaddress.ip_address(value).is_global, int(ipaddress.ip_address(value))
        while True:
            n = permute(n, 1 << 32, key, tweak)
            if ipaddress.ip_address(n).is_global == state:
                return str(ipaddress.ip_address(n))
    if kind.startswith("given|"):
        names = GIVEN[tuple(kind.split("|")[1:])]
        return names[(names.index(value) + 1 + _keyed(key, kind) % (len(names) - 1)) % len(names)]
    if kind.startswith("surname|"):
        script, gender = kind.split("|")[1:]
        n, out = _keyed(key, "surname", script, value, attempt), ""
        for _ in range(3 + attempt):
            for letters in SYLLABLES[script]:
                n, k = divmod(n, len(letters))
                out += letters[k]
        return out + ENDINGS[script, gender]
    if kind == "email":
        name, _, host = value.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{_same_shape(f'{name}@{host}', key, tweak)}.{top}"
    return _same_shape(value, key, tweak, kind == "secret" and re.fullmatch(r"[0-9a-f]+", value) is not None)


def _refill(text: str, digits: str) -> str:
    """``text`` with its last digits replaced by ``digits``, in order."""
    rest = iter(reversed(digits))
    return "".join(next(rest, c) if c.isdigit() else c for c in reversed(text))[::-1]


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isascii() and c.isdigit())


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``start``, ``end``, ``kind`` and canonical value of every entity, in
    order and without overlap."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if re.search(r"(?i)token|secret|passw|api|AKIA|gh[pousr]_", text):
        found += [(*m.span(m.lastindex), "secret", m[m.lastindex]) for m in SECRET.finditer(text)
                  if any(c.isdigit() for c in m[m.lastindex])]
    at = 0
    while m := NUMBER.search(text, at):
        at = m.end()
        if m.start() and m[0][0].isdigit() and (text[m.start() - 1].isalnum() or text[m.start() - 1] in "_@"):
            at = m.start() + len(re.match(r"[^ (]+", m[0])[0])  # the rest of a word such as "B12"
            continue
        value, digits = m[0], _digits(m[0])
        if IPV4.fullmatch(value):
            if all(int(x) < 256 for x in value.split(".")):
                found.append((*m.span(), "ip", ".".join(str(int(x)) for x in value.split("."))))
        elif CARD.fullmatch(value):
            found.append((*m.span(), "card", digits))
        elif NATIONAL_ID.fullmatch(value):
            found.append((*m.span(), "national_id", digits))
        elif PHONE.fullmatch(value) and 8 <= len(digits) <= 15:
            own = re.sub(r"^\+\d{1,3}(?=\D)", "", value)  # the country code stays
            found.append((*m.span(), "phone", _digits(own)))
        else:
            found += _numbers_within(text, m)
    found += _people(text)
    kept, end = [], 0
    for e in sorted(found):
        if e[0] >= end:
            kept.append(e)
            end = e[1]
    return kept


def _people(text: str) -> list[tuple[int, int, str, str]]:
    """Given names and surnames: the capitalised words from a known given name
    or after a title, up to the first that is no given name.  After a title, an
    unknown word with another behind it counts as a given name too."""
    out, at = [], 0
    while m := CAPITALISED.search(text, at):
        at = m.end()
        titled = m[1] in _TITLE
        if not titled and m[1] not in _WHO:
            continue
        gender = _TITLE.get(m[1], "")
        if not titled:
            at = m.start(1)
        words: list[re.Match] = []
        while word := WORD.match(text, at):
            words.append(word)
            at = word.end() + (word[0] in _TITLE and text.startswith(".", word.end()))
            if word[0] not in _TITLE and word[0] not in _WHO and (len(words) > 1 or not titled):
                break
            if not (gap := GAP.match(text, at)):
                break
            at = gap.end()
        words = [w for w in words if w[0] not in _TITLE]
        for k, word in enumerate(words):
            if word[0] in _WHO and (k < len(words) - 1 or k == 0 and not titled):
                gender = gender or _WHO[word[0]][1]
                out.append((*word.span(), "given|" + "|".join(_WHO[word[0]]), word[0]))
            else:
                script = "cyrillic" if "Ѐ" <= word[0][0] <= "ӿ" else "greek" if "Ͱ" <= word[0][0] <= "Ͽ" else "latin"
                out.append((*word.span(), f"surname|{script}|{gender or 'm'}", word[0].lower()))
    return out


def _numbers_within(text: str, run: re.Match) -> list[tuple[int, int, str, str]]:
    """Entities inside a run of digits and separators that is none as a whole,
    such as an address next to a number."""
    out, at = [], run.start()
    parts = re.compile(rf"(?<!\d)(?:(?P<ip>{IPV4.pattern})|(?P<card>\d{{13,19}}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d{{4}})"
                       r"|(?P<phone>\+\d{1,3} \(\d{3}\) \d{3}-\d{4}|\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4})"
                       r"|(?P<national_id>\d{3}-\d{2}-\d{4}))(?!\d)")
    for m in parts.finditer(text, at, run.end()):
        if m.lastgroup == "ip":
            if all(int(x) < 256 for x in m[0].split(".")):
                out.append((*m.span(), "ip", ".".join(str(int(x)) for x in m[0].split("."))))
        else:
            own = re.sub(r"^\+\d{1,3}(?=\D)", "", m[0]) if m.lastgroup == "phone" else m[0]
            out.append((*m.span(), m.lastgroup, _digits(own)))
    return out


def written(kind: str, original: str, new: str) -> str:
    """The surrogate in the original's spelling: its separators and capitals."""
    if kind in ("phone", "card", "national_id"):
        return _refill(original, new)
    if kind == "email":
        return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new))
    if kind.startswith("surname|"):
        return new.upper() if len(original) > 1 and original.isupper() else new.capitalize()
    return new


def assign(entities: DataFrame, key: bytes, max_rounds: int = 20) -> DataFrame:
    """The ``kind``, ``value`` and ``attempt`` of every entity whose first
    surrogate is not free, from the corpus's distinct ``kind`` and ``value``.

    In each round the entity with the smallest value keeps a shared surrogate;
    one that equals a value found in the corpus goes to nobody.  Given names
    are exempt: their surrogates are each other."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(*(b.column(k).to_pylist() for k in range(3)))
            new = [surrogate(k, v, key, n).lower() if k.startswith("surname") else surrogate(k, v, key, n)
                   for k, v, n in rows]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(new, pa.string())],
                                             ["kind", "value", "attempt", "new"])

    schema = "kind string, value string, attempt int, new string"
    plain = entities.where("kind not like 'given|%'").select("kind", "value")
    drawn = staged(plain.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema), "surrogates")
    taken = plain.select("kind", F.col("value").alias("new")).withColumn("real", F.lit(True))
    for _ in range(max_rounds):
        first = drawn.groupBy("kind", "new").agg(
            F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        bad = (first.join(taken, ["kind", "new"], "left").where("n > 1 or real")
               .select("kind", "new", "owner", F.coalesce("real", F.lit(False)).alias("real")))
        bad = staged(drawn.join(bad, ["kind", "new"]).where("real or value != owner.value")
                     .select("kind", "value", F.col("attempt") + 1), "collisions")
        if bad.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        again = bad.mapInArrow(draw, schema)
        drawn = staged(drawn.join(bad.select("kind", "value"), ["kind", "value"], "left_anti")
                       .unionByName(again), "surrogates")
    raise RuntimeError("surrogates still collide; the space of a kind is too small")


def replace_entities(docs: DataFrame, key: str, small_rows: int = 20_000) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and
    rows stay, repeated rows included.

    Null and empty texts stay as they are.  A corpus without entities comes
    back unchanged.  The few entities that need a later surrogate reach their
    documents by a join on ``doc_id``, broadcast up to ``small_rows`` rows."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = {(d, e[2], e[3]) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                    if t for e in find_entities(t)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3,
                                                [pa.int64(), pa.string(), pa.string()])],
                ["doc_id", "kind", "value"])

    found = staged(docs.select("doc_id", "text").mapInArrow(
        detect, "doc_id long, kind string, value string"), "entities")
    later = staged(assign(found.select("kind", "value").distinct(), secret), "later-surrogates")
    attempts_by_value = F.map_from_entries(
        F.collect_set(F.struct(F.concat_ws("|", "kind", "value"), "attempt")))
    own = staged(found.join(later, ["kind", "value"]).groupBy("doc_id").agg(
        attempts_by_value.alias(unused_name(docs, "later"))), "later-by-document")
    few = own.count() <= small_rows
    joined = docs.join(F.broadcast(own) if few else own, "doc_id", "left").select(
        *docs.columns, own.columns[1])
    names, at = docs.columns, docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = list(b.columns)
            later = columns.pop()
            texts = []
            for k, text in enumerate(columns[at].to_pylist()):
                out, end = [], 0
                entities = find_entities(text) if text else []
                attempts = dict(later[k].as_py() or ()) if entities else {}
                for start, stop, kind, value in entities:
                    new = surrogate(kind, value, secret, attempts.get(f"{kind}|{value}", 0))
                    out += [text[end:start], written(kind, text[start:stop], new)]
                    end = stop
                texts.append("".join(out) + text[end:] if out else text)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(rewrite, docs.schema)
