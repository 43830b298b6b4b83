"""Replacing personal data with surrogates that keep its kind, format, gender and script.

A surrogate follows from a secret key and the entity, so one entity has the
same surrogate in every document.  Where the surrogates of two entities are
equal, or one is itself an entity of the corpus, all but one of them try
again, until different entities have different surrogates.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import map_texts
from bracketeer.session import checkpoint_root

# Surrogates for given names, by gender and script.
GIVEN = {
    "female latin": "Anna Clara Elena Ines Julia Laura Maria Nina Paula Sofia Teresa Vera".split(),
    "male latin": "Adrian Bruno Daniel Erik Felix Hugo Martin Oscar Paul Simon Thomas Victor".split(),
    "neutral latin": "Alex Andrea Charlie Dominique Jordan Kim Robin Sam Sascha Toni".split(),
    "female cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга София".split(),
    "male cyrillic": "Антон Борис Виктор Денис Иван Максим Олег Павел Роман".split(),
}
SYLLABLES = {"latin": "ba del for gan hal ker lin mon nor pel ras sen tor val wen".split(),
             "cyrillic": "бал вор гор дан кор лин мор нов пет рос сав тор".split()}
TITLES = {"female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
          "male": "Mr Herr Monsieur Señor Sr Господин".split(), "neutral": "Dr Prof".split()}

# Given names that tell a person without a title, beside the surrogates above; names that are also common words are left out.
COMMON = {
    "female latin": "Alice Barbara Catherine Elizabeth Emily Emma Jennifer Jessica Karen Katharina Linda Margaret Mary Olivia Patricia Sarah Susan".split(),
    "male latin": "Andrew Charles Christopher David Edward George Hans James John José Joseph Juan Michael Peter Pierre Richard Robert Stephen William".split(),
}
GENDERS = {name: kind for names in (COMMON, GIVEN) for kind, group in names.items() if "neutral" not in kind for name in group}

# Keys that are known by their look, without a name before them: how they start, which surrogates keep, and the rest.
KEY_FORMATS = {
    "A(?:KIA|SIA)": "[0-9A-Z]{16}(?![0-9A-Za-z])", "gh[pousr]_": "[0-9A-Za-z]{36,}", "github_pat_": r"\w{22,}", r"glpat-": r"[\w-]{20,}",
    "xox[abeoprs]-": "[0-9A-Za-z-]{10,}", "AIza": r"[\w-]{35}", r"ya29\.": r"[\w-]{20,}", "[rs]k_(?:live|test)_": "[0-9A-Za-z]{16,}",
    "sk-(?:proj-|ant-)?": r"(?=[\w-]*\d)[\w-]{20,}", "npm_": "[0-9A-Za-z]{36}", "hf_": "[0-9A-Za-z]{30,}", "pypi-": r"[\w-]{50,}", r"SG\.": r"[\w-]{16,}\.[\w-]{16,}",
    "eyJ": r"[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*", "Bearer ": r"[\w.~+/-]{16,}=*",
    "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----": r"(?:(?!-----)[\s\S]){40,}",
}
KEY_START = re.compile("|".join(f"{start}(?={rest})" for start, rest in KEY_FORMATS.items()))
_LABEL = (r"(?i:pass(?:word|wd|phrase|code)|pwd|secret(?:[ _-]?key)?|token|(?:api|access|account|auth|client|encryption|private|signing)[ _-]?key)"
          r"\\?[\"']?[ \t]*[:=]{1,2}>?[ \t]*")
_NAME = r"(?:[^\W\d_a-zа-я]['’])?[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)?"
_PARTICLES = "(?:(?:al|da|de|del|della|den|der|di|du|el|la|le|van|von|zu) )*"
FINDERS = re.compile("|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    rf"(?P<secret>{_LABEL}(?:\\[\"'](?P<escaped>[^\"'\\\n]{{6,}})|(?P<quote>[\"'])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.){{6,}})(?P=quote)"
    r"|[\"']?(?!Bearer |-----BEGIN)(?P<bare>[^\s\"']{6,})))",
    rf"(?P<key>(?<![A-Za-z0-9])(?:{'|'.join(p + body for p, body in KEY_FORMATS.items())}))",
    r"(?P<ip6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:]))",
    r"(?=[\d+(])(?:"
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))|"
    r"(?P<number>(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))|"
    r"(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))|"
    r"(?P<phone>(?<![\w.(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{1,12}+\)?){1,5}+(?![\w-])"
    r"|(?<=(?i:phone|.call|. tel|obile|. fax|umber|.. at)[ :])\d{7,12}(?![\w-])))",
    r"(?=[A-ZА-Я])(?:"
    r"(?P<iban>(?<![\w-])[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\w-]))|"
    rf"(?P<person>\b(?P<title>{'|'.join(t for ts in TITLES.values() for t in ts)})\.? {_PARTICLES}(?P<first>{_NAME})(?: {_PARTICLES}(?P<last>{_NAME}))?)|"
    rf"(?P<named>\b(?P<given>{'|'.join(GENDERS)}) (?:[A-ZА-Я]\. )?{_PARTICLES}(?P<family>{_NAME})))",
]))
SPANS = "array<struct<start:int,end:int,kind:string,entity:string,mention:string>>"


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(iban: str) -> int:
    """1 where the check digits of an account number without blanks are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _ip6(text: str) -> str | None:
    """The short spelling of an address that is one, and not the machine's own."""
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return None if address.is_loopback else str(address)


def find_entities(text: str) -> list[dict]:
    """The spans of personal data; ``entity`` is the same for all spellings of one entity.

    People are found by a title or a common given name before their name, and
    then wherever the name stands alone, too.  Card and account numbers count
    only with the right check digits.
    """
    found = []

    def add(kind: str, start: int, end: int, entity: str | None = None) -> None:
        mention = text[start:end]
        found.append({"start": start, "end": end, "kind": kind, "entity": entity or mention, "mention": mention})

    for m in FINDERS.finditer(text):
        kind = m.lastgroup
        if kind == "email":
            add(kind, *m.span(), m[0].lower())
        elif kind == "phone":
            digits = re.sub(r"\D", "", re.sub(r"^\+\d+[ .-]", "", m[0]))
            if len(digits) > 5:
                add(kind, *m.span(), digits[-10:])
        elif kind in ("card", "iban", "number"):
            plain = re.sub("[ -]", "", m[0])
            if kind == "number" or (_luhn(plain) == 0 if kind == "card" else _iban_rest(plain) == 1):
                add(kind, *m.span(), plain)
        elif kind == "ip6":
            if address := _ip6(m[0]):
                add(kind, *m.span(), address)
        elif kind == "named":
            add(GENDERS[m["given"]], *m.span("given"), m["given"].lower())
            add(f"family {GENDERS[m['given']].split()[1]}", *m.span("family"), m["family"].lower())
        elif kind == "ip":
            add(kind, *m.span())
        elif kind in ("secret", "key"):
            start, end = m.span(next((g for g in ("escaped", "quoted", "bare") if m[g]), "key"))
            known = KEY_START.match(text, start, end)
            start, end = known.end() if known else start, start + len(text[start:end].rstrip(".,;:)]}>"))
            if start < end:
                add("secret", start, end)
        else:
            gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
            script = "cyrillic" if re.search("[а-яА-Я]", m["first"]) else "latin"
            if m["last"]:
                add(f"{gender if f'{gender} {script}' in GIVEN else 'male'} {script}", *m.span("first"), m["first"].lower())
            add(f"family {script}", *m.span("last" if m["last"] else "first"), (m["last"] or m["first"]).lower())
    names = {}
    for x in sorted((x for x in found if " " in x["kind"]), key=lambda x: not x["kind"].startswith("family")):
        for name in (x["mention"], x["mention"].upper(), x["mention"].capitalize()):
            names.setdefault(name, (x["kind"], x["entity"]))
    if names:
        edges = [0, *(at for x in found for at in (x["start"], x["end"])), len(text)]
        bare = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(sorted(names, key=len, reverse=True))})(?![^\W\d_])")
        for start, end in list(zip(edges[::2], edges[1::2])):
            for m in bare.finditer(text, start, end):
                add(names[m[0]][0], *m.span(), names[m[0]][1])
    return sorted(found, key=lambda x: x["start"])


def surrogate(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """The candidate for an entity: keyed, and of the same kind and format."""
    stream = int.from_bytes(b"".join(hmac.digest(key, f"{kind}|{entity}|{attempt}|{i}".encode(), hashlib.sha512)
                                     for i in range(1 + len(entity) // 48)))

    def draw(n: int) -> int:
        nonlocal stream
        stream, x = divmod(stream, n)
        return x

    def alike(text: str, letters: int = 26) -> str:
        return "".join(str(draw(10)) if c.isdigit() else chr(65 + draw(letters)) if c.isupper() else
                       chr(97 + draw(letters)) if c.isalpha() else c for c in text)

    if kind == "email":
        return alike(entity.rpartition(".")[0]) + ".example"
    if kind == "secret":
        return alike(entity, 6 if re.fullmatch("[0-9a-f]+|[0-9A-F]+", entity) else 26)
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind in ("phone", "number"):
        return alike(entity)
    if kind == "ip6":
        return alike(entity, 6)
    if kind == "iban":
        made = alike(entity[4:])
        return f"{entity[:2]}{98 - _iban_rest(entity[:2] + '00' + made):02}{made}"
    if kind == "card":
        made = alike(entity)
        return next(made[:-1] + str(d) for d in range(10) if _luhn(made[:-1] + str(d)) == _luhn(entity))
    group, _, script = kind.partition(" ")
    parts = SYLLABLES[script] if group == "family" else GIVEN[kind]
    name = [parts[draw(len(parts))] for _ in range(attempt + (3 if group == "family" else 1))]
    return "".join(name).capitalize() if group == "family" else "-".join(name)


def poured(mention: str, made: str, kind: str) -> str:
    """The surrogate in the format of one mention: its punctuation, country code or capitals."""
    if kind not in ("card", "phone", "iban", "number"):
        return made.upper() if mention.isupper() and kind != "secret" else made
    digits, out = list(made), []
    for c in reversed(mention):
        out.append(digits.pop() if c.isalnum() and digits else c)
    return "".join(reversed(out))


def _map_rows(make: Callable[..., str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append a string made from the last columns of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([make(*row) for row in zip(*(c.to_pylist() for c in batch.columns[-3:]))], pa.string())
            yield batch.append_column("made", made)

    return run


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entity`` and ``made``, a surrogate that no other entity of its kind has.

    ``entities`` has each ``kind`` and ``entity`` once.  Every pass gives a
    candidate to those without a surrogate; of equal ones the smallest entity
    keeps it.
    """
    entities = entities.select("kind", "entity").checkpoint()
    used = entities.select("kind", F.col("entity").alias("made"))
    done, waiting, attempt = None, entities, 0
    while not waiting.isEmpty():
        tried = waiting.withColumn("attempt", F.lit(attempt)).mapInArrow(
            _map_rows(lambda kind, entity, n: surrogate(key, kind, entity, n)),
            "kind string, entity string, attempt int, made string").withColumn("lower", F.lower("made")).checkpoint()
        free = tried.join(used.select("kind", F.lower("made").alias("lower")), ["kind", "lower"], "left_anti")
        new = free.groupBy("kind", "lower").agg(F.min("entity").alias("entity"), F.min_by("made", "entity").alias("made")).select(
            "kind", "entity", "made").checkpoint()
        done = new if done is None else done.union(new)
        used = used.union(new.select("kind", "made"))
        waiting = waiting.join(new, ["kind", "entity"], "left_anti").checkpoint()
        attempt += 1
    return done if done is not None else entities.withColumn("made", F.col("entity"))


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``text`` with surrogates, and ``replaced``, how many mentions were.

    A null text stays null.  Changes belong to the text and not to the row's
    id, so missing and repeated ids make no difference, and equal texts change alike.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.unhex(F.sha2(F.col(text_col), 256)).alias("_text"))
    found = map_texts(rows.where("text is not null"), "_text", "text", lambda: lambda text: (find_entities(text),), f"spans {SPANS}").where(
        F.size("spans") > 0).dropDuplicates(["_text"]).checkpoint()
    mentions = found.select(F.col("_text").alias("id"), F.explode("spans").alias("x")).select("id", "x.*")
    made = assign_surrogates(mentions.select("kind", "entity").distinct(), key).withColumnRenamed("made", "surrogate").checkpoint()
    changes = (
        mentions.join(made, ["kind", "entity"]).select("id", "start", "end", "mention", "surrogate", "kind")
        .mapInArrow(_map_rows(poured), "id binary, start int, end int, mention string, surrogate string, kind string, made string")
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "made"))).alias("changes"))
    )
    text, before = F.col("text"), lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("changes", i - 1)["end"])
    pieces = F.transform("changes", lambda c, i: F.concat(F.substring(text, before(i) + 1, c["start"] - before(i)), c["made"]))
    rest = F.substring(text, F.element_at("changes", -1)["end"] + 1, F.length(text))
    return rows.join(changes, F.col("_text") == F.col("id"), "left").select(
        F.col("_id").alias(id_col), F.when(F.col("changes").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest)).alias("text"),
        F.coalesce(F.size("changes"), F.lit(0)).alias("replaced"))
