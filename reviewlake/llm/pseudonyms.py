"""Replacing personal data and secrets by surrogates of the same kind.

A surrogate keeps the layout of what it replaces: digits stay digits, letters
keep their case and script, punctuation stays, card numbers keep a right check
digit and names their gender.  It depends on a secret key and the entity alone,
so every mention of an entity gets the same surrogate in every document.
Names are found by the title or greeting before them and replaced word by word;
their words are then replaced wherever else they occur in the same text.
Different entities of one layout get different surrogates, because the
replacement is a permutation of all strings of that layout; surrogates that
meet another entity of the corpus are found and drawn again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.staging import stage, without

ROUNDS = 6
#: Alphabets whose characters stand in for each other.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Given names by gender and script; n is for people whose gender the text doesn't tell.
NAMES = {
    ("f", "latin"): ("Alice", "Anna", "Carla", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nina", "Paula", "Sofia"),
    ("m", "latin"): ("Adam", "Anton", "Carlos", "David", "Felix", "Hugo", "Jonas", "Lucas", "Martin", "Oscar", "Peter", "Simon"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"),
    ("m", "cyrillic"): ("Антон", "Борис", "Иван", "Марк", "Олег", "Пётр", "Роман", "Степан"),
    ("n", "latin"): ("Alex", "Andrea", "Chris", "Dominique", "Jamie", "Kim", "Luca", "Mika", "Noa", "Robin", "Sam", "Sascha"),
    ("n", "cyrillic"): ("Валя", "Женя", "Саша", "Шура"),
}
#: Consonants and vowels of the syllables that keep people apart who share a given name.
SOUNDS = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
SYLLABLES = 4
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE = r"Mr|Herr|Monsieur|Señor|Sr|Господин"
#: What stands before a name without a title, and what it may greet instead.
GREETING = r"Dear|Hello|Hi|Liebe|Lieber|Hallo|Cher|Chère|Bonjour|Querido|Querida|Hola|Дорогой|Дорогая|[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo"
NOBODY = r"Sir|Madam|All|Everyone|Everybody|There|Team|Friends?|Colleagues?|Customers?|Members?|Readers?|World|God|Lord|Santa|Kunden|Freunde|Gäste|Clients?|Amis?|Clientes?|Amigos?"
#: A run of letters, and what can stand before or between the words of a name.
LETTERS = r"(?<!\w)[^\W\d_]+(?!\w)"
BESIDE_NAMES = r"Dr|Prof|van|von|der|den|de|del|della|di|da|du|la|le|zu"
#: A word of a name, and all of them after a title or greeting.
CAPITAL = r"[A-ZÀ-ÖØ-ÞЀ-Я]"
NAME_PART = rf"(?!(?:{FEMALE}|{MALE})\b)(?:{CAPITAL}\. ?){{0,3}}{CAPITAL}[^\W\d_]*(?:['’-][^\W\d_]+)*"
NAME = rf"(?:(?:{BESIDE_NAMES})\.? )*{NAME_PART}(?: (?:(?:{BESIDE_NAMES}) )*{NAME_PART})*"
#: Phone numbers with a country code, an area code in brackets, in groups of
#: three, three and four digits, with a leading 0, and of nine digits in groups.
PHONES = (
    r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}",
    r"(?<![\w.])(?:1[ .-])?\(\d{2,5}\) ?\d{2,4}(?:[ -]?\d{2,4}){1,3}",
    r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"(?<![\w.-])(?!\d\d[ /-]\d\d[ /-]\d{4})(?=0(?:[ /-]?\d){8})0\d{1,4}[ /-]?\d{2,4}(?:[ -]?\d{2,4}){1,3}",
    r"(?<![\w.-])[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})",
)
#: What is replaced, by kind; the first kind that matches at a place wins.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "card": r"(?<![\w.])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\w)",
    "phone": rf"(?:{'|'.join(PHONES)})(?!\w|\.\d)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w.]*\d)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "access_key": r"(?<!\w)(?:AKIA[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,128})(?!\w)",
    "token": r"(?<!\w)[0-9a-fA-F]{32,64}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "password": r"""\b(?:[Pp]assword|PASSWORD|[Pp]asswort|[Pp]asswd|[Pp]wd|[Mm]ot de passe|[Cc]ontraseña)"?(?: ?[:=] ?)["']?[^\s"']{4,128}""",
    "name_f": rf"\b(?:{FEMALE})\.? {NAME}",
    "name_m": rf"\b(?:{MALE})\.? {NAME}",
    "name_n": rf"\b(?:{GREETING}) (?!(?:{NOBODY})\b)(?={CAPITAL}){NAME}",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Every entity holds a digit or an at sign, or follows a title, a greeting or a colon.
DIGIT = re.compile("[0-9@:=]")
TITLE = re.compile(rf"\b(?:{FEMALE}|{MALE}|{GREETING})\.? ")
PASSWORD_NAME = re.compile(r"""^[^:=]+[:=] ?["']?""")
NAME_WORD = re.compile(LETTERS)
NOT_A_NAME = frozenset(BESIDE_NAMES.split("|"))
#: Leading characters that name the kind rather than the entity.
FIXED = {"iban": 2}


def may_hold_entities(text: str) -> bool:
    return DIGIT.search(text) is not None or TITLE.search(text) is not None


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of all that is replaced in ``text``, in
    order.  Every word of a name is a mention of its own."""
    if not may_hold_entities(text):
        return []
    found, names = [], {}
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        if not kind.startswith("name"):
            # Of a password, what names it stays.
            start = match.end() - len(PASSWORD_NAME.sub("", match[0])) if kind == "password" else match.start()
            found.append((start, match.end(), kind, text[start : match.end()]))
            continue
        for word in NAME_WORD.finditer(text, TITLE.match(text, match.start()).end(), match.end()):
            if word[0] not in NOT_A_NAME:
                found.append((*word.span(), kind, word[0]))
                # Initials and words in lower case are too common to be looked for elsewhere.
                if len(word[0]) > 1 and word[0][0].isupper():
                    names.setdefault(word[0], kind)
    if names:
        starts = [0, *(end for _, end, *_ in found)]
        ends = [*(start for start, *_ in found), len(text)]
        for start, end in zip(starts, ends):
            words = NAME_WORD.finditer(text, start, end)
            found += [(*word.span(), names[word[0]], word[0]) for word in words if word[0] in names]
    return sorted(found)


def shuffled(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 to ``size - 1``: a Feistel network over a
    slightly larger square, walked until it comes back into the range."""
    side = isqrt(size) + 1
    while True:
        left, right = divmod(number, side)
        for turn in range(ROUNDS):
            mixed = blake2b(f"{tweak}|{turn}|{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % side
        number = left * side + right
        if number < size:
            return number


def permuted(text: str, key: bytes, tweak: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Another string of the same layout."""
    kinds = [next((a for a in alphabets if c in a), c) for c in text]
    layout = "".join(k[0] for k in kinds)
    number = 0
    for char, kind in zip(text, kinds):
        number = number * len(kind) + kind.index(char)
    number = shuffled(number, prod(map(len, kinds)), key, f"{tweak}|{layout}")
    out = []
    for kind in reversed(kinds):
        number, digit = divmod(number, len(kind))
        out.append(kind[digit])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The Luhn digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """What ``value`` is replaced by; another one for each ``attempt``."""
    tweak = f"{kind}|{attempt}"
    if kind.startswith("name"):
        script = "cyrillic" if re.match("[Ѐ-ӿ]", value) else "latin"
        number = int.from_bytes(blake2b(f"{tweak}|{value}".encode(), key=key, digest_size=64).digest(), "big")
        drawn = []
        # Every further attempt has more names to draw from.
        for choices in (NAMES[kind[-1], script], *SOUNDS[script] * (SYLLABLES + attempt)):
            number, at = divmod(number, len(choices))
            drawn.append(choices[at])
        return f"{drawn[0]}-{''.join(drawn[1:]).capitalize()}"
    if kind == "ip":
        numbers = [int(n) for n in value.split(".")]
        mixed = shuffled(int.from_bytes(bytes(numbers), "big"), 1 << 32, key, tweak)
        return ".".join(map(str, mixed.to_bytes(4, "big")))
    if kind == "email":
        user, host = value.split("@")
        name, dot, top = host.rpartition(".")
        # A host that holds a part of the person's name would give it away.
        if any(len(part) > 2 and part in name.lower() for part in re.split(r"[^a-z]+", user.lower())):
            name = permuted(name, key, f"host|{attempt}")
        # A host may use up all its short addresses, so later attempts are longer.
        return f"{permuted(user + 'a' * (attempt // 2), key, tweak + host)}@{name}{dot}{top}"
    if kind == "card":
        body = permuted(value[:-1], key, tweak)
        return body + check_digit(re.sub(r"\D", "", body))
    if kind == "phone":
        # The country code stays, or the 0 before an area code.
        country = re.match(r"\+\d+(?=\D)|\+|0?", value)[0]
        return country + permuted(value[len(country) :], key, tweak + country)
    if kind == "access_key":
        start = re.match("AKIA|gh._|sk-", value)[0]
        return start + permuted(value[len(start) :], key, tweak + start)
    if kind == "token":
        if value == value.lower():
            return permuted(value, key, tweak, ("0123456789abcdef",))
        if value == value.upper():
            return permuted(value, key, tweak, ("0123456789ABCDEF",))
        return permuted(value, key, tweak, ("0123456789", "abcdef", "ABCDEF"))
    fixed = FIXED.get(kind, 0)
    return value[:fixed] + permuted(value[fixed:], key, tweak)


def entities(docs: DataFrame, text: str, secret: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` of every mention."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(0))
            found = {(kind, value) for t in texts for _, _, kind, value in mentions(t)}
            rows = [(kind, value, surrogate(kind, value, secret)) for kind, value in sorted(found)]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["kind", "value", "surrogate"])

    return docs.select(text).mapInArrow(find, "kind string, value string, surrogate string")


def redraw(found: DataFrame, secret: bytes, attempts: int = 50) -> DataFrame:
    """``(kind, value, attempt)`` of the entities whose surrogate is another
    entity of the corpus or the surrogate of a smaller one, with the first
    attempt at which that is no longer so.  Raises if some still clash after
    all ``attempts``."""
    again = F.udf(lambda kind, value, attempt: surrogate(kind, value, secret, attempt), "string")
    drawn = found.distinct().withColumn("attempt", F.lit(0))
    values = found.select(F.col("value").alias("surrogate")).distinct()
    for attempt in range(1, attempts + 1):
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("_first"))
        own = F.struct("attempt", "kind", "value")
        clash = drawn.join(first, "surrogate").where(own != F.col("_first")).drop("_first")
        clash = stage(clash.unionByName(drawn.join(values, "surrogate", "left_semi")).distinct(), "surrogate_clashes")
        if clash.isEmpty():
            break
        moved = clash.select("kind", "value", again("kind", "value", F.lit(attempt)).alias("surrogate"), F.lit(attempt).alias("attempt"))
        drawn = stage(drawn.join(clash, ["kind", "value"], "left_anti").unionByName(moved), "surrogates")
    else:
        raise RuntimeError(f"surrogates still clash after {attempts} attempts")
    return drawn.where("attempt > 0").select("kind", "value", "attempt")


def attempts_by_text(docs: DataFrame, text: str, again: DataFrame) -> DataFrame:
    """``(key, attempts)``: for each text (by its SHA-256) that mentions entities
    of ``again``, those entities with their attempts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *entity) for key, body in zip(*(c.to_pylist() for c in batch.columns)) for entity in {m[2:] for m in mentions(body)}]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["key", "kind", "value"])

    texts = docs.select(F.sha2(text, 256).alias("key"), F.col(text)).where(F.col(text).isNotNull())
    mentioned = texts.mapInArrow(find, "key string, kind string, value string").distinct()
    found = mentioned.join(again, ["kind", "value"])
    return found.groupBy("key").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("attempts"))


def pseudonymise(docs: DataFrame, secret: bytes, text: str = "text", most_looked_up: int = 1_000_000) -> DataFrame:
    """Replace every entity in ``text`` and add ``entities``, the kinds replaced
    in their order.  Texts without entities, null and empty ones included, are
    unchanged; repeated rows are replaced alike.  ``secret`` (1 to 64 bytes)
    is needed to draw the same surrogates again.

    Entities that need another draw are sent to every task if they are at most
    ``most_looked_up``; more of them are joined to the texts that mention them.
    The result is the same."""
    again = stage(redraw(stage(entities(docs, text, secret).distinct(), "entities"), secret), "redrawn")
    few = again.count() <= most_looked_up
    looked_up = {(r["kind"], r["value"]): r["attempt"] for r in again.collect()} if few else {}
    everywhere = docs.sparkSession.sparkContext.broadcast(looked_up)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            *others, bodies, redrawn = batch.columns
            for body, own in zip(bodies, redrawn):
                body, attempts = body.as_py(), everywhere.value
                if own.is_valid:
                    attempts = {(r["kind"], r["value"]): r["attempt"] for r in own.as_py()}
                parts, kinds, done = [], [], 0
                for start, end, *entity in mentions(body or ""):
                    parts += [body[done:start], surrogate(*entity, secret, attempts.get(tuple(entity), 0))]
                    kinds.append(entity[0])
                    done = end
                texts.append("".join([*parts, body[done:]]) if parts else body)
                found.append(kinds)
            columns = [*others, pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], text, "entities"])

    kept = docs.select(*without(docs, text, "entities"), text)
    schema = kept.withColumn("entities", F.array().cast("array<string>")).schema
    # Longer than every other name, so it is none of them.
    redrawn = "_".join([*docs.columns, "attempts"])
    if few:
        kept = kept.withColumn(redrawn, F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>"))
    else:
        rows = kept.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("key"))
        own = attempts_by_text(docs, text, again)
        kept = rows.join(own, "key", "left").select("row.*", F.col("attempts").alias(redrawn))
    return kept.mapInArrow(replace, schema)
