"""Replace personal data in texts by surrogates of the same kind.

Every detected value is replaced by one of the same type, script, letter case,
punctuation and length; first names by one of the same gender. The replacement is
a permutation of all values of that form, chosen by a secret key: the same value
gets the same surrogate in every document, and two different values never get
the same one, with no table of values to keep or share. A surrogate that would
collide with another kind of value (a surname that is a known first name, a
number that passes a card check by chance) is permuted again until it does not.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paylens.llm.columns import keyed_text

KEY_SETTING = "spark.paylens.surrogateKey"
ROUNDS = 8

# Common names; one is replaced by another of its own list.
FEMALE_NAMES = (
    "aisha alice amelia ana anna anne beatriz camille carla carmen carolina chiara clara claire elena elisa emily emma eva fatima "
    "florence francesca grace greta hannah helen ines ingrid irene isabel jane julia karen katharina laura lea lena leonie lucia "
    "manon margaret maria marie marta martha mei mia nina nora olivia paula priya rachel rosa sara sarah sofia sophie susan teresa yuki"
).split()
MALE_NAMES = (
    "adam ahmed albert alejandro andreas antonio arjun arthur ben carlos charles daniel david diego edward emil eric felix fernando "
    "francisco frank george giovanni hans henry hugo ivan jack jakob james javier jean john jonas jorge jose juan julien karl kenji "
    "leon louis lucas luis manuel marco mark martin michael miguel omar oscar pablo paul pedro peter pierre robert simon thomas victor wei"
).split()
FAMILY_NAMES = (
    "anderson bauer becker bernard blanc brown chen clark davies diaz dubois evans fernandez fischer fontaine garcia girard gomez "
    "gonzalez hall hernandez hoffmann hughes jackson johnson jones keller khan kim klein kowalski lambert lee lefebvre lopez martinez "
    "meyer miller moore moreau moreno muller nguyen patel perez petit ramirez richter rivera robinson rossi roux ruiz sanchez schmidt "
    "schneider schulz silva singh smith suzuki tanaka taylor torres wagner walker wang weber white williams wilson wolf wright yang zhang"
).split()
CYRILLIC_FEMALE_NAMES = "алина анна вера дарья елена ирина ксения мария наталья ольга светлана татьяна".split()
CYRILLIC_MALE_NAMES = "алексей андрей борис виктор дмитрий иван михаил николай олег павел сергей юрий".split()
NAME_LISTS = {
    "female": FEMALE_NAMES, "male": MALE_NAMES, "family": FAMILY_NAMES, "cyrillic female": CYRILLIC_FEMALE_NAMES, "cyrillic male": CYRILLIC_MALE_NAMES,
}
KNOWN_NAMES = {name: kind for kind, names in NAME_LISTS.items() for name in names}
FEMALE_TITLES = "Mrs Ms Miss Madam Frau Madame Mme Señora Sra".split()
MALE_TITLES = "Mr Sir Herr Monsieur Señor Sr".split()
TITLES = FEMALE_TITLES + MALE_TITLES + "Dr Prof".split()

TITLE = rf"(?:{'|'.join(TITLES)})\b\.?"
# The 's of a possessive is no part of a name.
NAME = r"[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*"
PHONES = [
    # with an area code in brackets, or a country code
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<!\w)\+\d(?:[ .-]?\d){7,13}(?!\d)",
    # national with a leading zero, but no date
    r"(?<!\w)(?<!\d[.,/-])(?!\d\d?(?P<dot>[./-])\d\d?(?P=dot)\d{4})0[1-9](?:[ ./-]?\d){7,10}(?!\w|[.,/-]\d)",
    # national in groups of 3-3-4, 3-2-2-2 or 3-3-3 digits; the last with hyphens only, as amounts have spaces and points
    r"(?<!\w)(?<!\d[.,/-])(?:(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}|[1-9]\d\d(?:[ .-]\d\d){3}|[1-9]\d\d-\d{3}-\d{3})(?!\w|[.,/-]\d)",
]
PATTERNS = {
    "email": r"(?<![\w%+.-])[\w%+-]+(?:\.[\w%+-]+)*@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<!\d)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\d)",
    "phone": "|".join(PHONES),
    "name": rf"\b{TITLE}(?: {TITLE})* (?:(?:[^\W\d_]\.)+ )*(?!(?:and|or|und|et|y)\b){NAME}(?: (?=[^\W\d_a-z])(?!{TITLE}){NAME})?",
}
# The back reference of a card's separator counts the groups before it.
FINDER = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()).replace(r"\1", r"(?P=gap)").replace("([ -])", "(?P<gap>[ -])"))
# A text without a digit, an at sign or a title has nothing to find.
MAYBE = re.compile(rf"[0-9@]|\b{TITLE}")

# Letters that stand in for each other: vowels, consonants, digits and other scripts.
LETTER_CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "áéíóúàèìòùâêîôûäëïöü", "ñçß", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
CLASS_OF = {letter: letters for letters in LETTER_CLASSES for letter in letters}


def passes_card_check(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right doubled."""
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mentions(text: str, titled: list[str]) -> list[tuple[int, str, str]]:
    """Every place in ``text`` of a name that stands after a title somewhere in
    it, whole or in part, as (start, name, kind). Words in lower case are no names."""
    names = {w for value in titled for w in value.split(" ") if len(w) > 1 and w[0].isupper() and w[-1] != "." and w not in TITLES}
    if not names:
        return []
    names |= {w.upper() for w in names} | {w.title() for w in names}
    found = []
    for word in re.finditer(NAME, text):
        # Of a compound that is no known name, the parts may be.
        parts = [word] if word[0] in names else re.finditer(r"[^\W\d_]+", word[0])
        found += [(part.start() + (0 if part is word else word.start()), part[0], "name") for part in parts if part[0] in names]
    return found


class Surrogates:
    """Keyed surrogates for values of each kind."""

    def __init__(self, key: bytes):
        self.key = key
        # Each list in an order that the key draws. A name becomes the next one in
        # that ring, so none stays as it is and no two become the same.
        self.next_name = {}
        for names in NAME_LISTS.values():
            ring = sorted(names, key=lambda name: hashlib.blake2b(name.encode(), key=hashlib.sha256(key).digest()).digest())
            self.next_name |= dict(zip(ring, ring[1:] + ring[:1]))

    def shift(self, values: list[int], sizes: list[int], kind: str) -> list[int]:
        """A permutation of all value lists with these sizes: one half after
        the other is shifted by amounts drawn from the key and the other half."""
        values = list(values)
        for step in range(ROUNDS):
            seed = f"{kind}|{step}|{sizes}|{values[1 - step % 2 :: 2]}".encode()
            draw = hashlib.shake_256(self.key + seed).digest(2 * len(values) + 2)
            for n in range(step % 2, len(values), 2):
                values[n] = (values[n] + int.from_bytes(draw[2 * n : 2 * n + 2])) % sizes[n]
        return values

    def text(self, value: str, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """Permute letters and digits in place; permute again until the result fits."""
        low = value.lower() if len(value.lower()) == len(value) else value
        places = [n for n, letter in enumerate(low) if letter in CLASS_OF]
        classes = [CLASS_OF[low[n]] for n in places]
        codes = [c.index(low[n]) for n, c in zip(places, classes)]
        while True:
            codes = self.shift(codes, [len(c) for c in classes], kind)
            found = list(low)
            for n, letters, code in zip(places, classes, codes):
                found[n] = letters[code]
            if fits("".join(found)):
                return "".join(f.upper() if v.isupper() else f for f, v in zip(found, value))

    def replace(self, kind: str, value: str) -> str:
        if kind == "email":
            address, dot, top = value.rpartition(".")
            return self.text(address, kind) + dot + top
        if kind == "ip":
            return ".".join(map(str, self.shift([int(n) for n in value.split(".")], [256] * 4, kind)))
        if kind == "card":
            valid = passes_card_check(re.sub(r"\D", "", value))
            return value[0] + self.text(value[1:], kind + value[0], lambda v: passes_card_check(re.sub(r"\D", "", value[0] + v)) == valid)
        if kind in ("iban", "phone"):
            # The country stays.
            country = 2 if kind == "iban" else len(re.match(r"\+\d{1,3}(?=[ .(-])|\+?\d?", value)[0])
            form = re.compile(PATTERNS["phone"] if kind == "phone" else ".*")
            return value[:country] + self.text(value[country:], kind + value[:country], lambda v: bool(form.fullmatch(value[:country] + v)))
        return " ".join(word if word.rstrip(".") in TITLES else self.name(word) for word in value.split(" "))

    def name(self, value: str) -> str:
        """A known name becomes another of its list - its gender and script, or
        family names -, any other name a new one."""
        found = self.next_name.get(value.lower())
        if found is None:
            return self.text(value, "name", lambda v: v not in KNOWN_NAMES)
        return found.upper() if value.isupper() and len(value) > 1 else found.title() if value[0].isupper() else found

    def apply(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and where each one replaced what kind."""
        if not MAYBE.search(text):
            return text, []
        hits = [(found.start(), found[0], next(k for k in PATTERNS if found[k] is not None)) for found in FINDER.finditer(text)]
        # A plain run of digits is a card number only if its checksum says so.
        hits = [hit for hit in hits if hit[2] != "card" or not hit[1].isdecimal() or passes_card_check(hit[1])]
        parts, entities, end = [], [], 0
        for start, value, kind in sorted(hits + mentions(text, [value for _, value, kind in hits if kind == "name"]), key=lambda h: (h[0], -len(h[1]))):
            # A name inside another value went with it.
            if start < end:
                continue
            surrogate = self.replace(kind, value)
            parts += [text[end:start], surrogate]
            end = start + len(value)
            entities.append({"kind": kind, "start": start, "length": len(value), "surrogate": surrogate})
        return "".join([*parts, text[end:]]), entities


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` with surrogates and ``entities``
    (kind, start and length in the original text, surrogate).

    Finds e-mail and IP addresses, card and IBAN numbers, phone numbers in
    international and common national forms, and names after a title with all
    their other mentions in the same text. A name that never follows a title, and
    a phone number without a leading zero, plus or gaps, stay. A null text gives an empty one; other columns are ignored."""
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(secret)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("surrogate", pa.string())]))
        for batch in batches:
            done = [surrogates.apply(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([t for t, _ in done], pa.string()), pa.array([e for _, e in done], kind)],
                names=["key", "text", "entities"],
            )

    schema = f"key {docs.schema[id_column].dataType.simpleString()}, text string, entities array<struct<kind:string,start:int,length:int,surrogate:string>>"
    return keyed_text(docs, id_column, text_column).mapInArrow(run, schema).withColumnRenamed("key", id_column)


def private_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced. The key comes from the
    session setting ``spark.paylens.surrogateKey``; without it each run draws a new one."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return replace_personal_data(spark.read.parquet(f"{tables}/documents.parquet"), key)
