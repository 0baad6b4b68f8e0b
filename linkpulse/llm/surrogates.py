"""Replacing personal data by surrogates of the same kind and form.

E-mail addresses, telephone and card numbers, IP addresses and names after a
title are found by pattern, and so is every other place of a text where a word of
its names stands without a title. Each is rewritten by a keyed cipher that maps every
character to one of its own class: digits to digits, vowels to vowels, capitals
to capitals, Cyrillic to Cyrillic, while marks and spaces stay. A surrogate thus
has the form, script and length of what it replaces. Titles stay and so do the
endings of names, which carry their gender.

The cipher can be undone with the key, so different entities never share a
surrogate, and an entity has the same one wherever it occurs. Nothing is looked
up or shuffled to rewrite a text. ``shared_surrogates`` checks this on all
entities of a corpus. Everything is built of Spark's own functions.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A capitalised word, and one that may be joined of several, as in O'Hara or Anne-Marie.
_WORD = r"(?<![\p{L}\p{M}\p{N}])\p{Lu}[\p{L}\p{M}]++"
_JOINED = rf"(?:\p{{Lu}}['’])?{_WORD}(?:['’-]{_WORD})*+"

_GAP = r"(?>\.|\)? ?[(/-]? ?)"  # what may stand between two digits of an international number
_PHONE = "|".join([
    # International: of fixed length in North America, France and Spain, else 8 to 15 digits.
    rf"\+(?:1(?:{_GAP}\d){{10}}|3[34](?: ?\(0\))?(?:{_GAP}\d){{9}}|\d(?:{_GAP}\d){{7,14}})",
    rf"00[1-9]\d{{0,2}}[ /-](?:{_GAP}\d){{7,12}}",
    # (555) 010-0199, 555-010-0199
    r"(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}",
    # The others do not begin within a date or a decimal number.
    r"(?<!\d[.,/-])(?:" + "|".join([
        # 020 7946 0958, 01632 960001, 030/1234567, (089) 12 34 56 78
        r"\(?0[1-9]\d{1,3}(?:\) ?| ?[/-] ?| )(?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d{2,3}(?:[ -]\d{2,3}){2,3})",
        r"0[1-9](?<fr>[ .-])\d\d(?:\k<fr>\d\d){3}",  # 01 23 45 67 89
        r"[6-9]\d\d(?<es>[ -])\d{3}\k<es>\d{3}",  # 612 345 678
        r"[6-9]\d{1,2}(?<sp>[ -])\d{2,3}\k<sp>\d\d\k<sp>\d\d",  # 91 234 56 78, 612 34 56 78
        r"0[1-9]\d{7,10}|1?[2-9]\d{9}|[6-9]\d{8}",  # without any gap
    ]) + ")",
])
# Country codes are told apart by their first digits; a trunk zero in brackets is not dialled after them.
_COUNTRY = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?: ?\(0\))?)?"

# Part of a host name or, with other marks, of an address; a letter or digit must be in it.
_LABEL = r"-*+[\p{L}\p{Nd}][\p{L}\p{Nd}-]*+"

# In the order in which they are tried at one place of a text.
PATTERNS = {
    "email": rf"(?<![\p{{L}}\p{{N}}._%+-])[._%+-]*+[\p{{L}}\p{{Nd}}][\p{{L}}\p{{Nd}}._%+-]*+@{_LABEL}(?:\.{_LABEL})+",
    "ip": r"(?=\d)(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{N}]|\.\d)",
    "card": r"(?=\d)(?<![\p{N}+])\d{4}([ -]?)\d{4}\1\d{4}\1\d{2,7}(?!\p{N})",
    "phone": rf"(?=[+(\d])(?<![\p{{L}}\p{{N}}])(?:{_PHONE})(?!\p{{N}})",
    "name": rf"(?=\p{{Lu}})(?<=\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.? ){_JOINED}(?: {_JOINED})?",
}
ANY_ENTITY = "|".join(PATTERNS.values())
# Where a text has names, each of its capitalised words may be one of them.
_ENTITY_OR_WORD = "|".join([*(p for kind, p in PATTERNS.items() if kind != "name"), _WORD])
# Every entity has one of these in it or before it; texts without them are not searched further.
_HINT = "[@0-9]|M[rs]|Dr|Herr|Frau|Mme|Sr"

_IS_IP = r"^\d+\.\d+\.\d+\.\d+$"

# Classes of characters that are exchanged among themselves.
CLASSES = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "äëïöüáéíóúàèìòùâêîôû",
    "ÄËÏÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛ",
    "ñçßłćńśźżčšžřďťňğşđ",
    "ÑÇŁĆŃŚŹŻČŠŽŘĎŤŇĞŞĐ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "АЕИОУЫЭЮЯ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "άέήίόύώ",
    "ΑΕΗΙΟΥΩ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "ΆΈΉΊΌΎΏ",
]


def _other_letters() -> tuple[list[str], list[range]]:
    """Classes for all letters and digits not in ``CLASSES``, and runs of neighbours among those of other scripts."""
    known, classes, runs = set("".join(CLASSES)), defaultdict(str), []
    for code in range(0x80, 0x32400):
        letter = chr(code)
        kind = unicodedata.category(letter)
        if letter in known or kind[0] != "L" and kind != "Nd":
            continue
        script = unicodedata.name(letter, "-").split()[0]
        if script in ("LATIN", "GREEK", "CYRILLIC") and kind in ("Lu", "Ll"):
            classes[script, kind] += letter
        elif runs and runs[-1][0] == (script, kind) and runs[-1][1].stop == code:
            runs[-1] = (runs[-1][0], range(runs[-1][1].start, code + 1))
        else:
            runs.append(((script, kind), range(code, code + 1)))
    single = "".join(chr(r.start) for _, r in runs if len(r) == 1)
    return [*classes.values(), single], [r for _, r in runs if len(r) > 1]


_OTHERS, _RUNS = _other_letters()
_KNOWN = [letters for letters in CLASSES + _OTHERS if letters]
_STARTS = [0, *accumulate(map(len, _KNOWN))]


def _number(key: str, *seen: Column) -> Column:
    """A keyed pseudo-random number that depends on all of ``seen``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *seen), 256), 1, 12), 16, 10).cast("bigint")


def _numbers(values: Iterable[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def _shift(symbol: Column, by: Column) -> Column:
    """The character ``by`` places further in the class of ``symbol``; marks stay."""
    # One lookup for all classes, as this is part of the query plan many times over.
    at = F.instr(F.lit("".join(_KNOWN)), symbol) - 1
    start = F.get(_numbers(n for n, letters in zip(_STARTS, _KNOWN) for _ in letters), at)
    size = F.get(_numbers(len(letters) for letters in _KNOWN for _ in letters), at)
    known = F.substring(F.lit("".join(_KNOWN)), (start + F.pmod(at - start + by, size)).cast("int") + 1, F.lit(1))
    code = F.ascii(symbol)
    run = F.size(F.filter(_numbers(r.start for r in _RUNS), lambda first: first <= code)) - 1
    first, length = F.get(_numbers(r.start for r in _RUNS), run), F.get(_numbers(map(len, _RUNS)), run)
    other = F.decode(F.unhex(F.lpad(F.hex(first + F.pmod(code - first + by, length)), 8, "0")), "UTF-32")
    return F.when(F.lit("@.-_+% ").contains(symbol), symbol).when(at >= 0, known).when(code < first + length, other).otherwise(symbol)


def _offset(key: str) -> int:
    """A keyed number that moves the symbols of every class, as it is no multiple of any class's size."""
    sizes = {256, *map(len, CLASSES + _OTHERS), *map(len, _RUNS)}
    first = int(hashlib.sha256(key.encode()).hexdigest()[:10], 16)
    return next(n for n in count(first) if all(n % size for size in sizes))


def _pass(key: str, name: str, symbols: Column, step) -> Column:
    """One run of the cipher over an array: each symbol moves by a number drawn from those already rewritten."""
    return F.aggregate(
        symbols,
        F.array().cast("array<string>"),
        lambda done, s: F.concat(done, F.array(step(s, _number(key, F.lit(name), F.array_join(done, "\x1e"))))),
    )


def _undo(key: str, name: str, symbols: Column, step) -> Column:
    """The array from which ``_pass`` makes ``symbols``."""
    back = lambda done: F.transform(done, lambda s, i: step(s, -_number(key, F.lit(name), F.array_join(F.slice(done, F.lit(1), i), "\x1e"))))
    return F.get(F.transform(F.array(symbols), back), F.lit(0))


def _cipher(key: str, symbols: Column, step) -> Column:
    """Two passes, a move of every symbol, and the passes undone.

    Every symbol depends on all others. As the move leaves nothing in its place,
    neither does the whole: no entity is its own surrogate.
    """
    mixed = _pass(key, "2", F.reverse(_pass(key, "1", symbols, step)), step)
    moved = F.transform(mixed, lambda s: step(s, F.lit(_offset(key))))
    return _undo(key, "1", F.reverse(_undo(key, "2", moved, step)), step)


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity, found by ``ANY_ENTITY``; names are given word by word."""
    is_email, is_number = entity.contains("@"), entity.rlike(r"\d")
    octet = lambda s, by: F.pmod(s.cast("bigint") + by, F.lit(256)).cast("string")
    ip = F.array_join(_cipher(key, F.split(entity, r"\."), octet), ".")
    # A country code stays, and the number is the same however it is punctuated.
    country = F.regexp_extract(entity, _COUNTRY, 0)
    local = F.substring(entity, F.length(country) + 1, F.length(entity))
    # Addresses are the same in any case; the ending of a name stays.
    plain = F.when(is_email, F.lower(entity)).when(is_number, F.regexp_replace(local, r"\D", ""))
    symbols = F.split(plain.otherwise(F.substring(entity, F.lit(1), F.length(entity) - 1)), "")

    def written(new: Column) -> Column:
        spread = F.aggregate(
            F.split(local, ""),
            F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
            lambda done, s: F.when(
                s.rlike(r"^\d$"), F.struct(F.concat(done["text"], F.get(new, done["used"])).alias("text"), (done["used"] + 1).alias("used"))
            ).otherwise(F.struct(F.concat(done["text"], s).alias("text"), done["used"].alias("used"))),
            lambda done: done["text"],
        )
        name = F.concat(F.array_join(new, ""), F.right(entity, F.lit(1)))
        return F.when(is_email, F.array_join(new, "")).when(is_number, F.concat(country, spread)).otherwise(name)

    # Bound by a function, so that the cipher runs once.
    return F.when(entity.rlike(_IS_IP), ip).otherwise(F.get(F.transform(F.array(_cipher(key, symbols, _shift)), written), F.lit(0)))


def _found(text: Column) -> Column:
    return F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0)))


def _is_name(entity: Column) -> Column:
    return ~entity.rlike(r"[@\d]")


def _name_words(found: Column) -> Column:
    """The words of all names found, each by itself, so that a surname alone stays recognisable."""
    return F.flatten(F.transform(F.filter(found, _is_name), lambda e: F.regexp_extract_all(e, F.lit(_WORD), F.lit(0))))


def _plain(entity: Column) -> Column:
    """One spelling for all that name the same address: e-mail addresses in small letters, octets without leading zeros."""
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda o: o.cast("bigint").cast("string")), ".")
    return F.when(entity.contains("@"), F.lower(entity)).when(entity.rlike(_IS_IP), octets).otherwise(entity)


def shared_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity of the corpus or equal theirs; there should be none."""
    found = docs.select(_found(F.col(text_col)).alias("found"))
    words = F.concat(F.filter("found", lambda e: ~_is_name(e)), _name_words(F.col("found")))
    entities = found.select(F.explode(F.array_distinct(words)).alias("entity"))
    entities = entities.select(_plain(F.col("entity")).alias("entity"))
    # Rewritten where they are read: after the exchange, few large tasks would do all the work.
    named = entities.select("entity", surrogate(F.col("entity"), key).alias("surrogate")).distinct()
    same = F.max(F.col("entity") == F.col("surrogate")).alias("unchanged")
    return named.groupBy("surrogate").agg(F.count(F.lit(1)).alias("entities"), same).where("entities > 1 OR unchanged")


def replace_entities(docs: DataFrame, key: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Every text with its personal data replaced.

    ``key`` is any secret string. Returns the columns in ``keep``, the new
    ``text`` and ``n_entities``, the number of places replaced. Texts without
    personal data come back unchanged, a null text as null. Repeated rows get
    equal results. By chance a surrogate may equal an address or number that
    exists, as it has the same form; the real one is itself replaced wherever
    it occurs.
    """
    kept = [c for c in keep if c != text_col]
    rows = docs.select(F.struct(*kept, F.lit(0)).alias("_kept"), F.col(text_col).alias("_text"), _found(F.col(text_col)).alias("_found"))
    rows = rows.withColumn("_names", _name_words(F.col("_found")))
    named = F.size("_names") > 0
    rows = rows.withColumn("_places", F.when(named, F.regexp_extract_all("_text", F.lit(_ENTITY_OR_WORD), F.lit(0))).otherwise(F.col("_found")))
    other = lambda e: _is_name(e) & ~F.array_contains("_names", e)
    new = F.concat(F.transform("_places", lambda e: F.when(other(e), e).otherwise(surrogate(e, key))), F.array(F.lit("")))
    between = F.when(named, F.split("_text", _ENTITY_OR_WORD, -1)).otherwise(F.split("_text", ANY_ENTITY, -1))
    woven = F.array_join(F.zip_with(between, new, lambda before, e: F.concat(before, e)), "")
    # A name after a title is one place, however many words it has.
    untitled = F.when(named, F.size(F.filter("_places", lambda e: F.array_contains("_names", e))) - F.size("_names")).otherwise(0)
    text = F.when(F.size("_found") > 0, woven).otherwise(F.col("_text"))
    n_entities = F.greatest(F.size("_found") + untitled, F.lit(0))
    done = rows.select("_kept", text.alias("text"), n_entities.alias("n_entities"))
    return done.select(*[F.col("_kept")[c].alias(c) for c in kept], "text", "n_entities")
