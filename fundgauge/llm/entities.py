"""Regex patterns for detecting and classifying mentions of PII and secrets in text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)


class EntityPattern(NamedTuple):
    """Regexes for a mention: a non-sensitive ``label`` prefix and the sensitive ``value``."""

    label: str
    value: str


# Common given names by script and gender. A surrogate is drawn from the same list as the original.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Isabel"
        " Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Diego Edward George Hans Henry Jacques James"
        " John Joseph Juan Klaus Louis Lukas Michael Miguel Paul Peter Pierre Robert Thomas William"
    ).split(),
    ("Cyrillic", "female"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
}

# Honorifics. Any capitalised word that follows one is treated as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra".split()
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME_PATTERN = r"(?:\p{Lu}\p{Ll}{1,30}){1,2}"

# Word boundaries consider only digits and cased letters, since caseless scripts may not use spaces.
_WORD_CHARS = r"\p{LC}\p{N}"
_START = f"(?<![{_WORD_CHARS}])"
_END = f"(?![{_WORD_CHARS}])"

# The first matching pattern determines a mention's kind. Mentions that match none are names.
ENTITY_PATTERNS = {
    "secret": EntityPattern(
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?""",
        r"""(?=[^\s"']{0,64}[\p{L}\p{N}])(?!(?<=: )\p{L}++[.,;]?(?!\S))[^\s"']{6,}(?<![.,;])""",
    ),
    "email": EntityPattern(
        "",
        rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@(?:[{_WORD_CHARS}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}",
    ),
    "access_key": EntityPattern(
        r"(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-)", r"[A-Za-z0-9][\w-]{15,}"
    ),
    "card": EntityPattern(
        "", r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
    ),
    "ip_address": EntityPattern(
        "", rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)"
    ),
    "national_id": EntityPattern("", r"\d{3}-\d\d-\d{4}"),
    "phone": EntityPattern(
        r"(?:\+(?:[17]|\d\d)[ .-]?)?",
        r"(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d\d-?\d\d"
        r"|(?<=\+\d{1,2}[ .-]?)\d(?:[ .-]?\d){7,11})",
    ),
}


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every entity mention in ``text``.

    A person is detected by a title, or by a known given name followed by another capitalised word.
    Each part of that name then matches anywhere in the text, even on its own.
    """
    given_names = "|".join(name for names in GIVEN_NAMES.values() for name in names)
    name_trigger = (
        rf"(?:(?:{'|'.join(TITLES)})\.? |(?=(?:{given_names}) {_NAME_PATTERN}{_END}))"
    )
    person_pattern = rf"(?=\p{{Lu}}){_START}{name_trigger}+({_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}){_END}"
    names = array_join(regexp_extract_all(text, lit(person_pattern)), " ")
    name_parts = array_distinct(regexp_extract_all(names, lit(r"(\p{L}+)")))
    alternatives = "|".join(
        pattern.label + pattern.value for pattern in ENTITY_PATTERNS.values()
    )
    return concat(
        lit(rf"{_START}(?:{alternatives}|(?=\p{{Lu}})(?:"),
        concat_ws("|", lit("(?!)"), name_parts),
        lit(f")){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return a struct with the mention's ``kind``, ``label`` and ``value``."""
    result = struct(
        lit("name").alias("kind"), lit("").alias("label"), mention.alias("value")
    )
    for kind, pattern in reversed(ENTITY_PATTERNS.items()):
        anchored_pattern = rf"\A({pattern.label})({pattern.value})\z"
        parsed = struct(
            lit(kind).alias("kind"),
            regexp_extract(mention, anchored_pattern, 1).alias("label"),
            regexp_extract(mention, anchored_pattern, 2).alias("value"),
        )
        result = when(mention.rlike(anchored_pattern), parsed).otherwise(result)
    return result
