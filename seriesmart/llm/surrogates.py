"""Pseudonymize PII with keyed surrogates of the same kind, gender, script and format.

A surrogate depends only on the secret and the entity, so an entity is replaced consistently across
mentions and documents. Surrogates come from a keyed permutation, so distinct entities stay
distinct: given names are rotated within their pool, and for other kinds each character is rotated
within its class by a keyed hash of the other characters. A surrogate may still collide with a real
entity in the same text. It is then regenerated, which changes that surrogate in that text only.

The transformation is a single column expression of built-in functions, with no shuffle or Python
UDF. Anyone who can read the secret, or a query plan that contains it, can reverse the replacement.
"""

from __future__ import annotations

import hmac
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    format_string,
    get,
    initcap,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    overlay,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from seriesmart.llm.entities import (
    GIVEN_NAMES,
    GROUPED_KINDS,
    SEPARATORS,
    parse_mention,
    iban_check_digits,
    bind_once,
    luhn_check_digit,
    build_mention_pattern,
)

# A character is replaced within its class: digits, or each script's vowels and consonants.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčłńñřśšźżž",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "אבגדהוזחטיכלמנסעפצקרשת",
    "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
)
HEX_ALPHABETS = ("0123456789", "abcdef")

# Additional character classes as inclusive (first, last) ranges: Devanagari and Thai consonants,
# hiragana, katakana, Han characters and Hangul syllables.
LETTER_RANGES = ("कह", "กฮ", "ぁゖ", "ァヺ", "一龥", "가힣")

# Zeros are left unchanged so that a house number never gains a leading zero.
STREET_ALPHABETS = ("123456789", *ALPHABETS[1:])

# Numbering plans reserve 0 and 1 in some positions, so they never replace the digits 2-9.
PHONE_ALPHABETS = ("01", "23456789")

# Collision limits: given names fall back to a hyphenated double name after SINGLE_NAME_ATTEMPTS,
# and any entity falls back to a numbered tag after ATTEMPTS.
SINGLE_NAME_ATTEMPTS, ATTEMPTS = 6, 24


def pseudonymize(
    text: Column | str, secret: str, name_pools: Sequence[Sequence[str]] = GIVEN_NAMES
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` replaced, in mention order.

    Detects email, street, IP and MAC addresses; phone, card, bank account and social security
    numbers; credentials; the given names in ``name_pools`` (one pool per gender and script); and
    names that follow a given name or a title. Other text is unchanged, and null stays null.
    """
    text_col = col(text) if isinstance(text, str) else text
    names = [name for pool in name_pools for name in pool]
    generator = _SurrogateGenerator.of(secret, name_pools)

    def rewrite_text(source_text: Column, pattern: Column, matches: Column) -> Column:
        def replace_mentions(mentions: Column) -> Column:
            entities = mentions["entity"]
            formatted = zip_with(mentions, generator.assign(entities), _write)
            replacements = zip_with(
                formatted, matches, lambda new, old: coalesce(new, old)
            )
            segments = split(source_text, pattern)
            parts = zip_with(
                segments,
                replacements,
                lambda segment, repl: concat_ws("", segment, repl),
            )
            return _result_struct(concat_ws("", parts), array_compact(entities["kind"]))

        replaced = bind_once(
            transform(matches, lambda mention: parse_mention(mention, names)),
            replace_mentions,
        )
        return when(size(matches) > 0, replaced).otherwise(
            _result_struct(source_text, array())
        )

    def find_and_replace(source_text: Column, pattern: Column) -> Column:
        matches = regexp_extract_all(source_text, pattern, 0)
        return bind_once(
            matches, lambda mentions: rewrite_text(source_text, pattern, mentions)
        )

    source_text = text_col.cast("string")
    return bind_once(
        build_mention_pattern(source_text, names),
        lambda pattern: find_and_replace(source_text, pattern),
    )


def replace_personal_data(
    docs: DataFrame, secret: str, name_pools: Sequence[Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize the ``text`` column, preserving all other columns and any duplicate rows."""
    return docs.withColumn("text", pseudonymize("text", secret, name_pools)["text"])


@dataclass(frozen=True)
class _SurrogateGenerator:
    """Generates surrogate entities. Each pool of given names is sorted by a keyed hash."""

    key: str
    pools: list[list[str]]

    @classmethod
    def of(
        cls, secret: str, name_pools: Sequence[Sequence[str]]
    ) -> _SurrogateGenerator:
        def hmac_hex(message: str) -> str:
            return hmac.digest(secret.encode(), message.encode(), "sha256").hex()

        if not secret:
            raise ValueError("the secret must not be empty")
        return cls(
            hmac_hex(""),
            [sorted(map(str.lower, pool), key=hmac_hex) for pool in name_pools],
        )

    def assign(self, entities: Column) -> Column:
        """Assign each entity in a text a surrogate that collides with no entity or other surrogate."""

        def resolve_collisions(candidates: Column) -> Column:
            is_collision_free = size(
                _distinct_non_null(concat(entities, candidates))
            ) == 2 * size(originals)
            return when(is_collision_free, candidates).otherwise(
                bind_once(originals, assign_sequentially)
            )

        def assign_sequentially(distinct_entities: Column) -> Column:
            used = aggregate(distinct_entities, distinct_entities, self._take_free)
            surrogates = F.slice(
                used, size(distinct_entities) + 1, size(distinct_entities)
            )
            lookup = map_from_arrays(distinct_entities, surrogates)
            return bind_once(
                lookup,
                lambda mapping: transform(entities, lambda entity: mapping[entity]),
            )

        originals = _distinct_non_null(entities).cast(
            "array<struct<kind: string, core: string>>"
        )
        return bind_once(
            transform(entities, lambda entity: self._draw(entity, lit(0))),
            resolve_collisions,
        )

    def _take_free(self, used: Column, entity: Column) -> Column:
        def keep_first_unused(acc: Column, attempt: Column) -> Column:
            candidate = self._draw(entity, attempt)
            return coalesce(
                acc, bind_once(candidate, lambda c: when(~array_contains(used, c), c))
            )

        attempts = sequence(lit(0), lit(ATTEMPTS - 1))
        surrogate = aggregate(attempts, when(lit(False), entity), keep_first_unused)
        fallback_tag = format_string("[%s-%d]", entity["kind"], size(used))
        return concat(
            used, array(coalesce(surrogate, _entity_struct(lit("tag"), fallback_tag)))
        )

    def _draw(self, entity: Column, attempt: Column) -> Column:
        kind, core = entity["kind"], entity["core"]
        salt = concat_ws("|", lit(self.key), kind, attempt)
        is_card, is_iban = kind == "card", kind == "iban"
        is_hex_secret = (kind == "secret") & core.rlike(r"^\p{XDigit}+$")
        alphabets = (
            when(kind == "phone", _string_array_literal(PHONE_ALPHABETS))
            .when(kind == "street", _string_array_literal(STREET_ALPHABETS))
            .when(
                kind.isin("ipv6", "mac") | is_hex_secret,
                _string_array_literal(HEX_ALPHABETS),
            )
            .otherwise(_string_array_literal(ALPHABETS))
        )

        # Preserve the card's network digit or the IBAN's country code, and recompute check digits.
        def add_prefix_and_checksum(payload: Column) -> Column:
            partial_card = concat(core.substr(1, 1), payload)
            country = core.substr(1, 2)
            iban = concat(country, iban_check_digits(country, payload), payload)
            card_number = concat(partial_card, luhn_check_digit(partial_card))
            return when(is_card, card_number).when(is_iban, iban).otherwise(payload)

        payload = when(is_card, substring(core, 2, length(core) - 2))
        payload = payload.when(is_iban, substr(core, lit(5))).otherwise(core)
        surrogate_core = (
            when(kind == "given_name", self._next_name(core, attempt))
            .when(kind == "ip", _shift_octets(core, salt))
            .otherwise(
                bind_once(
                    _shift_characters(payload, salt, alphabets), add_prefix_and_checksum
                )
            )
        )
        return when(entity.isNotNull(), _entity_struct(kind, surrogate_core))

    def _next_name(self, name: Column, attempt: Column) -> Column:
        def pick_from_pool(pool: Column) -> Column:
            def get_name_at(offset: Column) -> Column:
                return pool[
                    ((array_position(pool, name) + offset) % size(pool)).cast("int")
                ]

            extra_attempts = attempt - SINGLE_NAME_ATTEMPTS + 1
            second_name = when(extra_attempts > 0, get_name_at(extra_attempts))
            return concat_ws(
                "-", get_name_at(attempt % SINGLE_NAME_ATTEMPTS), second_name
            )

        pools = array(*map(_string_array_literal, self.pools))
        return bind_once(
            get(F.filter(pools, lambda pool: array_contains(pool, name)), 0),
            pick_from_pool,
        )


def _shift_characters(core: Column, salt: Column, alphabets: Column) -> Column:
    """Rotate each character by a keyed hash of the others.

    Each step is invertible, so the mapping is one-to-one.
    """

    def shift_character(acc: Column, pos: Column) -> Column:
        prefix = left(acc, pos - 1)
        suffix = substr(acc, pos + 1)
        char = substring(acc, pos, 1)
        offset = _keyed_hash(salt, prefix, suffix)
        rotated = coalesce(
            _rotate_in_alphabet(char, offset, alphabets),
            _rotate_in_range(char, offset),
            char,
        )
        return concat(prefix, rotated, suffix)

    return aggregate(sequence(lit(1), length(core)), core, shift_character)


def _rotate_in_alphabet(char: Column, offset: Column, alphabets: Column) -> Column:
    """Rotate ``char`` within the alphabet that contains it, or return null if none does."""

    def rotate(alphabet: Column) -> Column:
        return substring(
            alphabet, (instr(alphabet, char) + offset) % length(alphabet) + 1, 1
        )

    return bind_once(
        get(F.filter(alphabets, lambda alphabet: contains(alphabet, char)), 0), rotate
    )


def _rotate_in_range(char: Column, offset: Column) -> Column:
    """Rotate ``char`` by code point within its ``LETTER_RANGES`` entry, or return null if none."""

    def contains_char(bounds: Column) -> Column:
        return char.between(bounds.substr(1, 1), bounds.substr(2, 1))

    def rotate(bounds: Column) -> Column:
        first = F.ascii(bounds)
        last = F.ascii(bounds.substr(2, 1))
        code_point = first + (F.ascii(char) + offset) % (last - first + 1)
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    return bind_once(
        get(F.filter(_string_array_literal(LETTER_RANGES), contains_char), 0), rotate
    )


def _shift_octets(address: Column, salt: Column) -> Column:
    """Rotate each IPv4 octet by a keyed hash of the others, preserving its number of digits."""

    def shift_octet(octets: Column, pos: Column) -> Column:
        num_digits = length(octets[0])
        rest = F.slice(octets, 2, 3)
        range_start = lit([0, 10, 100])[num_digits - 1]
        range_size = lit([10, 90, 156])[num_digits - 1]
        rotated = (
            range_start
            + (octets[0].cast("int") + _keyed_hash(salt, pos, rest)) % range_size
        )
        return concat(rest, array(rotated.cast("string")))

    octets = split(address, r"\.").cast("array<string>")
    return array_join(aggregate(sequence(lit(1), lit(4)), octets, shift_octet), ".")


def _write(mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the original mention's case, separators, prefix and suffix."""
    kind, core = surrogate["kind"], surrogate["core"]

    def copy_format(acc: Column, pos: Column) -> Column:
        original_char = substring(mention["body"], pos, 1)
        char = substring(acc, pos, 1)
        is_separator = kind.isin(*GROUPED_KINDS) & contains(
            lit(SEPARATORS), original_char
        )
        return (
            when(is_separator, overlay(acc, original_char, pos, 0))
            .when(
                original_char != lower(original_char), overlay(acc, upper(char), pos, 1)
            )
            .otherwise(acc)
        )

    capitalized = array_join(
        transform(split(core, "-"), lambda part: initcap(part)), "-"
    )
    formatted = aggregate(sequence(lit(1), length(mention["body"])), core, copy_format)
    body = (
        when(kind == "given_name", capitalized)
        .when(kind == "tag", core)
        .otherwise(formatted)
    )
    return concat(mention["prefix"], body, mention["suffix"])


def _keyed_hash(*parts: Column) -> Column:
    return conv(sha2(concat_ws("|", *parts), 256).substr(1, 7), 16, 10).cast("int")


def _string_array_literal(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _distinct_non_null(entities: Column) -> Column:
    return array_distinct(F.filter(entities, lambda entity: entity.isNotNull()))


def _entity_struct(kind: Column, core: Column) -> Column:
    return struct(kind.alias("kind"), core.alias("core"))


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.cast("array<string>").alias("kinds"))
