"""Replace personal data by keyed surrogates of the same type and form.

A surrogate follows from a secret key and the value, so a person or account
keeps one surrogate through the whole corpus. It keeps the value's form:
digits stay digits, letters keep their case and script, card numbers keep a
valid check digit, network addresses stay valid, and a name keeps the gender
that its title tells.

People are found by a title: all names after it are replaced, and so is every
other mention of one of these names in the same document, with or without a
title. Initials and particles such as "von" stay. Surrogates that two values would share, or that are real
values themselves, are found over the whole corpus and drawn again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

TITLES = {"man": ("Mr", "Herr", "Herrn", "Sr", "г-н"), "woman": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Sra", "г-жа"),
          "person": ("Dr", "Prof")}
CAPITAL = r"(?![a-zß-öø-ÿα-ωа-џ])[^\W\d_]"  # or a letter of a script without case
NAME = rf"{CAPITAL}[^\W\d_]*(?:['’-]{CAPITAL}[^\W\d_]*)*"
BETWEEN = rf"(?: (?:{CAPITAL}\.|van|von|de|del|der|den|di|da|la|le|zu|bin|ibn))"
FULL_NAME = rf"(?!(?:{'|'.join(TITLES['person'])})\b){NAME}(?:{BETWEEN}{{0,2}} {NAME}\b(?!\.\w)){{0,3}}"


def titled(kind: str) -> str:
    """A pattern of the full name after one of the kind's titles."""
    return "(?<= )(?:" + "|".join(rf"(?<=\b{title}{dot} )" for title in TITLES[kind] for dot in ("", r"\.")) + ")" + FULL_NAME


# What is looked for, the first match at a place wins.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|\b[0-9A-Fa-f]{32,64}\b|\bgh[pousr]_\w{36}\b|\bsk-\w{20,}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "card": r"\b[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}\b",
    **{kind: titled(kind) for kind in TITLES},
}
FINDER = re.compile("|".join(f"(?P<{name}>{pattern})".replace("\\1", f"(?P=gap_{name})").replace("([ -]?)", f"(?P<gap_{name}>[ -]?)")
                             for name, pattern in PATTERNS.items()))
# Every match holds one of these short signs, and none holds a line break or any of the other breaks.
HINT = re.compile(r"\d[ ().-]{0,2}\d|@|AKIA|\bgh[pousr]_|\bsk-|\b[0-9A-Fa-f]{32}|\b(?:" + "|".join(sum(TITLES.values(), ())) + r")\b")
BREAKS = "\n,;"
NAMES = re.compile(rf"\b{NAME}")
NEXT_BREAK = re.compile(f"[{BREAKS}]")
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "greek": "αβγδεζηθικλμνξοπρστυφχψω", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}


def matches(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind, value, start and stop of everything in a text that a pattern finds, full names as a whole.

    Only the stretches between breaks that hold a sign are searched with all patterns.
    """
    at = 0
    while hint := HINT.search(text, at):
        start = max(text.rfind(c, at, hint.start()) for c in BREAKS) + 1 or at
        end = NEXT_BREAK.search(text, hint.end())
        at = end.start() if end else len(text)
        for match in FINDER.finditer(text[start:at]):
            yield next(name for name in PATTERNS if match[name] is not None), match[0], start + match.start(), start + match.end()


def entities(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, value, start and stop of everything personal in a text, in order, each part of a name on its own."""
    found, kinds = [], {}
    for kind, value, start, stop in matches(text):
        if kind not in TITLES:
            found.append((kind, value, start, stop))
            continue
        for part in NAMES.finditer(value):
            if part.start() == 0 or len(part[0]) > 1:
                found.append((kind, part[0], start + part.start(), start + part.end()))
                if kinds.get(part[0], "person") == "person":
                    kinds[part[0]] = kind
    if not kinds:
        return found
    # A title that tells no gender, or none at all: the name's other mentions tell it.
    found = [(kinds[value] if kind == "person" else kind, value, *place) for kind, value, *place in found]
    taken, k = list(found), 0
    for part in NAMES.finditer(text):
        while k < len(taken) and taken[k][3] <= part.start():
            k += 1
        if len(part[0]) > 1 and part[0] in kinds and (k == len(taken) or part.end() <= taken[k][2]):
            found.append((kinds[part[0]], part[0], part.start(), part.end()))
    return sorted(found, key=lambda entity: entity[2])


def drawn(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers that follow from the key and the value."""
    block = 0
    while True:
        yield from blake2b(f"{kind}\0{value}\0{attempt}\0{block}".encode(), key=key, digest_size=64).digest()
        block += 1


def check_digit(digits: list[int]) -> int:
    """The Luhn digit that completes a card number."""
    return -sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10


def like(character: str, number: int, hexadecimal: bool) -> str:
    """Another character of the same kind, case and script."""
    if hexadecimal:
        digit = "0123456789abcdef"[number % 16]
        return digit.upper() if character.isupper() else digit
    if character.isdigit():
        return str(number % 10)
    if not character.isalpha():
        return character
    code = ord(character.lower())
    alphabet = LETTERS["greek" if 0x370 <= code < 0x400 else "cyrillic" if 0x400 <= code < 0x530 else "latin"]
    if code >= 0x530 and character.lower() == character.upper():  # scripts without case: a near letter of the same script
        return chr(code - code % 16 + number % 16) if chr(code - code % 16 + number % 16).isalpha() else character
    letter = alphabet[number % len(alphabet)]
    return letter.upper() if character.isupper() else letter


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The value's replacement."""
    numbers = drawn(key, kind, value, attempt)
    if kind == "ip":
        return ".".join(str(1 + next(numbers) % 254) for _ in range(4))
    if kind == "email":
        name, _, host = value.rpartition("@")
        host, dot, ending = host.rpartition(".")
        return "".join(like(c, next(numbers), False) for c in name) + "@" + "".join(like(c, next(numbers), False) for c in host) + dot + ending
    plain = kind == "secret" and re.fullmatch("[0-9A-Fa-f]+", value) is not None
    fixed = {"secret": 4 if value.startswith(("AKIA", "gh")) else 3 if value.startswith("sk-") else 0, "iban": 2, "card": 1,
             "phone": len(re.match(r"\+?\d*", value)[0]) if value.startswith("+") else 0}.get(kind, 0)
    new = value[:fixed] + "".join(like(c, next(numbers), plain) for c in value[fixed:])
    if plain and value.isupper():
        return new.upper()
    if kind == "card":
        digits = [int(c) for c in new if c.isdigit()]
        return new[:-1] + str(check_digit(digits[:-1]))
    if kind in TITLES:  # short names run out, so later attempts are longer
        new += "".join(like("a", next(numbers), False) for _ in range(attempt // 3))
    if kind in ("man", "woman") and len(new) > 1 and LETTERS["latin"].find(new[-1].lower()) >= 0:
        ends = "aei" if kind == "woman" else "nrst"
        return new[:-1] + like(new[-1], LETTERS["latin"].index(ends[next(numbers) % len(ends)]), False)
    return new


def redrawn(found: DataFrame, key: bytes) -> DataFrame:
    """Values (kind, value) whose first surrogate is not theirs alone, with the attempt that gives a free one."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *row.values()) for row in batch.select(["kind", "value", "attempt"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=[*batch.schema.names, "new"])

    schema = "kind string, value string, attempt int, new string"
    drawn_now = stored(found.select("kind", "value", F.lit(0).alias("attempt")).mapInArrow(draw, schema), "surrogates")
    while True:
        first = drawn_now.groupBy("new").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count(F.lit(1)).alias("n"))
        shared = (drawn_now.join(first.filter("n > 1"), "new")
                  .filter("NOT (attempt = first.attempt AND kind = first.kind AND value = first.value)").select("kind", "value"))
        real = drawn_now.join(found.select(F.col("value").alias("new")).distinct(), "new", "left_semi").select("kind", "value")
        again = stored(shared.union(real).distinct(), "again")
        if again.isEmpty():
            return drawn_now.filter("attempt > 0").select("kind", "value", "attempt")
        kept = drawn_now.join(again, ["kind", "value"], "left_anti")
        next_try = drawn_now.join(again, ["kind", "value"]).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        drawn_now = stored(kept.select(*schema_names(schema)).unionByName(next_try.mapInArrow(draw, schema)), "surrogates")


def schema_names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def pseudonymised(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace all personal data in every text.

    Returns one row per input row: the id, ``text`` with surrogates (null stays
    null) and ``n_entities``. Equal values get equal surrogates and different
    ones different surrogates in all rows. ``key`` has at most 64 bytes; another
    key gives other surrogates. Other columns are ignored. An empty input gives
    no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    keyed = rows.withColumn("doc", F.xxhash64("id", "body"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(doc, kind, value) for doc, text in zip(batch.column("doc").to_pylist(), batch.column("body"), strict=True)
                     for kind, value, _, _ in entities(text.as_py() or "")}
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                             names=["doc", "kind", "value"])

    found = stored(keyed.select("doc", "body").mapInArrow(find, "doc long, kind string, value string"), "entities")
    again = stored(redrawn(found.select("kind", "value").distinct(), key), "redrawn")
    if again.isEmpty():
        keyed = keyed.withColumn("again", F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>"))
    else:
        own = found.join(again, ["kind", "value"]).groupBy("doc").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("again"))
        keyed = keyed.join(stored(own, "redrawn"), "doc", "left")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, own in zip(batch.column("body").to_pylist(), batch.column("again").to_pylist(), strict=True):
                attempts = {(row["kind"], row["value"]): row["attempt"] for row in own or []}
                parts, at, count = [], 0, 0
                for kind, value, start, stop in entities(text or ""):
                    parts += [text[at:start], surrogate(key, kind, value, attempts.get((kind, value), 0))]
                    at, count = stop, count + 1
                texts.append(None if text is None else "".join(parts) + text[at:])
                counts.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["id", "text", "n_entities"])

    schema = f"id {dict(rows.dtypes)['id']}, text string, n_entities long"
    return keyed.select("id", "body", "again").mapInArrow(replace, schema).withColumnRenamed("id", id_column)
