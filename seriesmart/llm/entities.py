"""Detect personally identifiable information (PII) with built-in Spark string and array functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

# Common given names, grouped by gender and script: Latin, Cyrillic, Greek, Arabic and Hebrew.
GIVEN_NAMES = tuple(
    pool.split()
    for pool in (
        "Alice Amanda Anna Barbara Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima"
        " Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret"
        " Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sandra Sarah Sophie"
        " Susan Ursula",
        "Ahmed Andrew Anthony Antonio Brian Carlos Charles Daniel David Edward François George"
        " Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew"
        " Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven"
        " Thomas William",
        "Анна Дарья Екатерина Елена Ирина Ксения Людмила Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Борис Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Χριστίνα",
        "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
        "خديجة زينب سلمى عائشة فاطمة ليلى مريم ياسمين",
        "إبراهيم أحمد خالد طارق محمد محمود مصطفى يوسف",
        "אביגיל אסתר יעל מיכל מרים נעמי רבקה רחל",
        "אברהם אהרון בנימין יוסף יעקב יצחק משה שמואל",
    )
)

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Mme Monsieur Señor Señora Sr Sra".split()
)

# Gender-specific suffixes of Russian, Polish and Greek surnames.
GENDERED_ENDINGS = "ов ова ев ева ин ина ий ая ski ska ος ου ης".split()

# Keywords that precede a phone number, and English street address suffixes.
PHONE_CUES = "tel tél telephone téléphone telefon teléfono phone mobile fax".split()
STREET_TYPES = "Avenue Boulevard Drive Lane Road Street".split()

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,40}?(?:-?\p{Lu}\p{Ll}{1,40}?)?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET_PATTERN = r":\p{XDigit}{1,4}"
SEPARATORS = " ().-"


class EntityFormat(NamedTuple):
    """Regex parts for an entity type. Only ``body`` identifies the entity; the rest is preserved."""

    kind: str
    prefix: str
    body: str
    suffix: str = ""


ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){0,8}",
        r"\.\p{L}{2,24}",
    ),
    EntityFormat(
        "secret",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?|: ?(?=\S{0,64}\d))["']?""",
        r"""[^\s"']{5,4095}[\p{L}\d]""",
    ),
    EntityFormat(
        "secret", r"AKIA|AIza|gh[opsu]_|xox[abp]-|sk_live_|sk-", r"[\w-]{16,256}"
    ),
    EntityFormat("secret", "eyJ", r"[\w-]{8,1024}+\.[\w-]{8,2048}+\.[\w-]{8,1024}"),
    EntityFormat("secret", r"Bearer (?!eyJ)(?=\S{0,64}\d)", r"[\w-]{16,256}"),
    EntityFormat(
        "iban", "", r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
    ),
    EntityFormat(
        "card", "", r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    ),
    EntityFormat("card", "", r"[7-9]\d{3}(?:\d{12}|(?:[ -]\d{4}){3})"),
    EntityFormat(
        "ip",
        r"(?=\d)(?<!\d\.)",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        r"(?!\.\d)",
    ),
    EntityFormat(
        "ipv6",
        r"[23]\p{XDigit}{3}|(?i:fe80|f[cd]\p{XDigit}{2})",
        rf"(?:(?:{_HEXTET_PATTERN}){{7}}|(?:{_HEXTET_PATTERN}){{0,5}}:(?:{_HEXTET_PATTERN}){{1,6}})",
    ),
    EntityFormat(
        "mac", "", r"\p{XDigit}{2}(?<!:..:..)(?::\p{XDigit}{2}){5}", r"(?!:\p{XDigit})"
    ),
    EntityFormat("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityFormat(
        "phone", r"\+1[ .-]?|1[.-]|", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityFormat(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"\(?\d(?:[ ()-]{0,2}\d){6,11}",
        r"(?!\.\d)",
    ),
    # Exclude the trunk zero from the body so national and international forms map to one entity.
    EntityFormat(
        "phone",
        rf"(?iu:{'|'.join(PHONE_CUES)})\.?:? ?(?:\(?0|(?=\d{{8}}))",
        r"\d(?:[ ().-]{0,2}\d){6,10}",
    ),
    EntityFormat(
        "street",
        "",
        rf"[1-9]\d{{0,4}}(?<!19\d\d|20\d\d)(?: {_NAME_PATTERN}){{1,3}}",
        f" (?:{'|'.join(STREET_TYPES)})",
    ),
)

# Entity types whose separators are stripped during normalization, as they don't change the number.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def build_mention_pattern(text: Column, given_names: Sequence[str]) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    A name that follows a title or a given name anywhere in the text is matched at every occurrence,
    so "Smith" is detected along with "Mary Smith". In caseless scripts, only given names can be
    distinguished from other words.
    """
    if not given_names or not all(
        name.isalpha() and name == name.title() for name in given_names
    ):
        raise ValueError(
            "given names must be single words, capitalised if their script allows"
        )
    given_regex = "|".join(given_names)
    title_regex = "|".join(TITLES)
    name_prefix = rf"(?=\p{{Lu}}){_START}(?:(?:{title_regex})\.? |(?:{given_regex}) ){{1,4}}(?:\p{{Lu}}\. )?"
    names = regexp_extract_all(
        text, lit(f"{name_prefix}({_NAME_PATTERN}(?: {_NAME_PATTERN})?){_END}")
    )
    surnames = array_distinct(flatten(transform(names, lambda name: split(name, " "))))
    format_regex = "|".join(
        f"(?:{fmt.prefix}){fmt.body}{fmt.suffix}" for fmt in ENTITY_FORMATS
    )
    static_regex = rf"{_START}(?:{format_regex}|(?=[\p{{Lu}}\p{{Lo}}])(?:{given_regex}"
    # Sort descending so the regex tries "Smith-Jones" before "Smith".
    alternatives = concat_ws("|", lit(static_regex), sort_array(surnames, asc=False))
    return concat(alternatives, lit(f")){_END}"))


def parse_mention(mention: Column, given_names: Sequence[str]) -> Column:
    """Parse a mention into a struct of ``prefix``, ``body``, ``suffix`` and ``entity``.

    ``entity`` holds the ``kind`` and the ``core``, which is the body normalized for case and digit
    grouping. The result is null for a card number or IBAN with an invalid checksum.
    """
    name_formats = (
        EntityFormat("given_name", "", "|".join(given_names)),
        EntityFormat("surname", "", _NAME_PATTERN, "|".join([*GENDERED_ENDINGS, ""])),
    )
    return bind_once(
        coalesce(
            *(
                _extract_mention_parts(mention, fmt)
                for fmt in ENTITY_FORMATS + name_formats
            )
        ),
        lambda parts: when(_has_valid_checksum(parts["entity"]), parts),
    )


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to a partial card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two mod-97 check digits of an IBAN."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).try_cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _extract_mention_parts(mention: Column, fmt: EntityFormat) -> Column:
    pattern = f"^({fmt.prefix})({fmt.body})({fmt.suffix})$"
    prefix, body, suffix = (
        regexp_extract(mention, pattern, group) for group in (1, 2, 3)
    )
    normalized = lower(
        translate(body, SEPARATORS, "") if fmt.kind in GROUPED_KINDS else body
    )
    entity = struct(lit(fmt.kind).alias("kind"), normalized.alias("core"))
    fields = {"prefix": prefix, "body": body, "suffix": suffix, "entity": entity}
    return when(
        mention.rlike(pattern), struct(*(v.alias(k) for k, v in fields.items()))
    )


def _has_valid_checksum(entity: Column) -> Column:
    kind, normalized = entity["kind"], entity["core"]
    expected_luhn = luhn_check_digit(left(normalized, length(normalized) - 1))
    expected_mod97 = iban_check_digits(
        normalized.substr(1, 2), substr(normalized, lit(5))
    )
    return (
        when(kind == "card", normalized.endswith(expected_luhn))
        .when(kind == "iban", normalized.substr(3, 2) == expected_mod97)
        .otherwise(True)
    )
