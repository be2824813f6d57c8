"""Pseudonymize personal data with keyed, format-preserving surrogates.

Each entity maps to one surrogate across the corpus, regardless of spacing or case, which preserves
referential integrity. Surrogates are checked against each other and against all real entities, and
are regenerated on a collision, so distinct entities stay distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    create_map,
    element_at,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundgauge.llm.documents import wrap_rows, document_key, unwrap_rows
from fundgauge.llm.entities import GIVEN_NAMES, classify_mention, mention_pattern
from fundgauge.operators.skew import salted_join
from fundgauge.session import written

# The vowels and consonants used to generate surrogates, by script.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрстфх"),
    "Greek": ("αεηιοω", "βγδζθκλμνπρτφχ"),
}

# Surname suffixes that mark gender. Surrogates preserve them.
GENDERED_ENDINGS = (
    "ов ова ев ева ёв ёва ин ина ский ская ος ός ου ού ης ής η ή ας άς α ά".split()
)

# After this many consecutive collisions a format is treated as exhausted, and each retry generates
# a longer candidate.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_NUMERIC_KINDS = ("card", "national_id", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "name")


def replace_with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text``, and add ``n_entities`` and ``surrogates`` (kind, value) in text order.

    Names keep their script and gender, numbers their format, cards their issuer digits and a valid
    check digit, and addresses and secrets their character classes. Digit groups that fail the Luhn
    check are treated as separate numbers and left unchanged; an unbroken run of card length is
    always replaced. Labels such as ``password=``, titles and country codes are preserved.

    Surrogates are deterministic for a given ``key``, except for entities that collide. Keep the key
    secret, along with Spark's query plans and scratch directory, which hold values derived from it.

    Text with no entities, including null or empty text, is returned unchanged. Each text is scanned
    in full. Null ids, duplicate rows and empty input are allowed: each input row yields one output
    row. Other columns pass through unless their names clash with the output columns.
    """
    if not key:
        raise ValueError("the key must not be empty")
    rows = wrap_rows(docs, key=document_key(), text=col("text"))
    mentions = _extract_mentions(rows)
    entities = mentions.filter("entity IS NOT NULL").select("kind", "entity").distinct()
    mapping = build_surrogate_table(entities, key)

    assigned = salted_join(
        mentions, mapping, ["kind", "entity"], ["key", "place"], "left"
    )
    change = struct(
        "place", "kind", "label", "value", _format_surrogate().alias("surrogate")
    )
    changes = assigned.groupBy("key").agg(
        sort_array(collect_list(change)).alias("changes")
    )

    replacements = transform(
        "changes", lambda c: concat(c["label"], coalesce(c["surrogate"], c["value"]))
    )
    rewritten = _interleave(split("text", mention_pattern(col("text"))), replacements)
    text = when(isnull("changes"), col("text")).otherwise(rewritten)
    applied_surrogates = transform(
        F.filter("changes", lambda c: c["surrogate"].isNotNull()),
        lambda c: struct(c["kind"].alias("kind"), c["surrogate"].alias("value")),
    )
    surrogates = coalesce(applied_surrogates, array())
    return unwrap_rows(
        rows.join(changes, "key", "left").select("row", "changes", "row.text"),
        text=text,
        n_entities=size(surrogates).cast("long"),
        surrogates=surrogates,
    )


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Map each distinct (``kind``, ``entity``) to a unique ``surrogate``.

    There are too few given names to avoid real ones, so each maps to the next in a keyed ordering
    of its list. Other entities are retried until their candidate is neither a real entity nor
    already assigned. If several generate the same candidate, the one that sorts first keeps it.
    """
    entities = written(entities)
    name_map = _build_given_name_mapping(key)
    is_given_name = (col("kind") == "name") & col("entity").isin(*name_map)
    mapped_name = create_map(*map(lit, itertools.chain(*name_map.items())))[
        col("entity")
    ]
    mapping = entities.filter(is_given_name).withColumn("surrogate", mapped_name)
    pending = entities.filter(~is_given_name)
    reserved = entities.withColumnRenamed("entity", "surrogate")
    for attempt in itertools.count():
        if pending.isEmpty():
            return mapping
        seeded = pending.withColumn("seed", _entity_seed(key, attempt))
        accepted = written(
            seeded.groupBy("kind", _generate_candidate(attempt).alias("surrogate"))
            .agg(F.min("entity").alias("entity"))
            .join(
                reserved.unionByName(mapping.drop("entity")),
                ["kind", "surrogate"],
                "left_anti",
            )
        ).filter(~col("surrogate").isin(*name_map))
        mapping = mapping.unionByName(accepted)
        pending = written(pending.join(accepted, ["kind", "entity"], "left_anti"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per match in each distinct document, with its canonical ``entity``, if any."""
    matches = regexp_extract_all("text", mention_pattern(col("text")), 0)
    mentions = written(
        docs.select("key", posexplode(matches).alias("place", "mention"))
    )
    parsed = mentions.distinct().select(
        "key", "place", inline(array(classify_mention(col("mention"))))
    )
    kind = col("kind")
    digits = regexp_replace("value", r"\D", "")
    is_card_number = (digits == col("value")) | call_function("luhn_check", digits)
    entity = (
        when((kind == "card") & ~is_card_number, None)
        .when(kind.isin(*_NUMERIC_KINDS), digits)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower("value"))
        .otherwise(col("value"))
    )
    return written(parsed.withColumn("entity", entity))


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the layout and case of the ``value`` it replaces."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")
    chars = split(surrogate, "")
    recased = transform(
        chars, lambda char, i: _match_case(substring(value, i + 1, 1), char)
    )
    return (
        when(kind.isin(*_NUMERIC_KINDS), _interleave(split(value, r"\d"), chars))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), array_join(recased, ""))
        .otherwise(surrogate)
    )


def _build_given_name_mapping(key: str) -> dict[str, str]:
    name_map = {}
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        name_map.update(zip(permuted, permuted[1:] + permuted[:1]))
    return name_map


def _entity_seed(key: str, attempt: int) -> Column:
    """Return a nested keyed hash of the entity.

    Gendered forms of a surname share a seed, so their surrogates share a stem.
    """
    inner_key, outer_key = (
        hashlib.sha256(f"{side}:{key}".encode()).hexdigest() for side in "io"
    )
    entity = col("entity")
    stem = left(entity, length(entity) - length(_gendered_ending(entity)))
    hash_input = when(col("kind") == "name", stem).otherwise(entity)
    message = concat_ws(":", lit(inner_key), lit(attempt), "kind", hash_input)
    return sha2(concat(lit(outer_key), sha2(message, 256)), 256)


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for ``entity``, deterministically from ``seed``."""
    kind, entity = col("kind"), col("entity")
    pad_length = max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
    padded = concat(lit("0" * pad_length), entity)
    email_prefix, tld = (
        regexp_extract(padded, r"(.*)(\.[^.]*)", group) for group in (1, 2)
    )
    account = concat(left(entity, lit(2)), _scramble_text(substr(padded, lit(4))))
    subscriber = concat(
        _pick_char(lit("23456789"), -1), _scramble_text(substr(padded, lit(2)))
    )
    return (
        when(kind == "name", _generate_name(entity, syllables=2 + attempt // 2))
        .when(kind == "email", concat(_scramble_text(email_prefix), tld))
        .when(kind == "card", _with_check_digit(account))
        .when(kind == "phone", subscriber)
        .when(kind == "ip_address", _generate_ip_address(entity, pad_length))
        .otherwise(_scramble_text(padded))
    )


def _scramble_text(text: Column) -> Column:
    """Substitute digits and letters, preserving script, case and digit/vowel/consonant class."""
    is_hex = text.rlike(r"\A\p{XDigit}{8,}\z")

    def scramble(alphabet_for) -> Column:
        def replace_char(char: Column, place: Column) -> Column:
            return (
                when(char.rlike(r"\p{N}"), _pick_char(lit("0123456789"), place))
                .when(
                    char.rlike(r"\p{L}"),
                    _match_case(char, _pick_char(alphabet_for(char), place)),
                )
                .otherwise(char)
            )

        return array_join(transform(split(text, ""), replace_char), "")

    def matching_alphabet(char: Column) -> Column:
        vowels, consonants = _script_alphabets(char)
        return when(contains(vowels, F.lower(char)), vowels).otherwise(consonants)

    return when(is_hex, scramble(lambda _: lit("abcdef"))).otherwise(
        scramble(matching_alphabet)
    )


def _generate_name(name: Column, syllables: int) -> Column:
    vowels, consonants = _script_alphabets(name)
    alphabets = [*[consonants, vowels] * syllables, consonants]
    return concat(
        *map(_pick_char, alphabets, itertools.count()), _gendered_ending(name)
    )


def _with_check_digit(account: Column) -> Column:
    candidates = transform(
        array_repeat(account, 10), lambda prefix, digit: concat(prefix, digit)
    )
    return get(
        F.filter(candidates, lambda number: call_function("luhn_check", number)), 0
    )


def _generate_ip_address(address: Column, extra_attempts: int) -> Column:
    """Generate an address with the same octet widths, falling back to any IPv4 and then IPv6."""
    if extra_attempts > MAX_FORMAT_PRESERVING_ATTEMPTS:
        groups = (substring("seed", 4 * group + 1, 4) for group in range(6))
        return concat_ws(":", lit("2001:db8"), *groups)

    def generate_octet(octet: Column, place: Column) -> Column:
        lower = element_at(
            lit([0, 0, 0] if extra_attempts else [1, 10, 100]), length(octet)
        )
        upper = element_at(
            lit([256] * 3 if extra_attempts else [10, 100, 255]), length(octet)
        )
        return (lower + pmod(xxhash64("seed", place), upper - lower)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _script_alphabets(text: Column) -> tuple[Column, Column]:
    """Return the vowels and consonants of the text's script, defaulting to Latin."""
    by_script = (
        when(text.rlike(rf"\p{{Is{script}}}"), lit(list(letters)))
        for script, letters in ALPHABETS.items()
    )
    letters = coalesce(*by_script, lit(list(ALPHABETS["Latin"])))
    return letters[0], letters[1]


def _gendered_ending(name: Column) -> Column:
    return regexp_extract(name, rf"({'|'.join(GENDERED_ENDINGS)})\z", 1)


def _pick_char(alphabet: Column, place: Column | int) -> Column:
    index = pmod(xxhash64("seed", lit(place)), length(alphabet))
    return substring(alphabet, index.cast("int") + 1, 1)


def _match_case(reference: Column, char: Column) -> Column:
    return when(reference != F.lower(reference), F.upper(char)).otherwise(char)


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )
