"""Detect personally identifiable information (PII) and secrets in text using built-in Spark functions.

All patterns use bounded quantifiers, so matching is linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    conv,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    transform,
    when,
)

# Common given names by script and gender. A person is detected when one of these, or a title, precedes a family name.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Camille Carmen Chloé Clara Elena Emily Emma Greta Hannah Isabel Julia Laura "
    "Linda Lucía Maria Marie Mary Olivia Sarah Sofia Susan Ursula".split(),
    (
        "latin",
        "male",
    ): "Carlos Daniel David Diego François Hans Jacques James Javier John José Juan Jürgen Klaus "
    "Louis Lukas Michael Miguel Paul Peter Pierre Robert Thomas William".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBER_END = r"(?![\p{L}\p{N}]|[.-]\d)"
_HEX = "[0-9A-Fa-f]"
_HEXTET = f"{_HEX}{{1,4}}+"
_HEX_END = rf"(?![\p{{L}}\p{{N}}]|:{_HEX}|::)"
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
_AT_DOMAIN = r"@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"

# Regex for each entity type, matching from its first character. If several match, the earlier entry takes precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+" + _AT_DOMAIN,
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
    "card": rf"\d{{4}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "phone": rf"(?:(?:\+1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
    rf"|\+[1-9](?:[ .-]?\d){{7,13}}){_NUMBER_END}",
    "access_key": r"A[KS]IA[A-Z0-9]{16}(?![A-Z0-9])",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?)"
    r"(?![\p{L}\p{N}])",
    "ipv6": rf"(?:{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|(?=[23fF]{_HEX}{{0,2}}\d){_HEX}{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}){_HEX_END}",
    "mac": rf"(?<!{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}{_HEX_END}",
}
# Secrets have no fixed format, so match the value assigned to a key such as "password".
_SECRET = rf"""(?<=[=:"']|[=:] )(?<={_SECRET_ASSIGNMENT})(?=[^\s"']{{0,255}}\d)[^\s"']{{6,4096}}"""
_WORD_START = r"(?<![\p{L}\p{N}])"

_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?(?!\p{L})"
_TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sra?|Señora?)\.?"
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
# Initials and these particles may appear between the parts of a person's name.
_PARTICLE = "(?:da|de|del|den|der|di|la|le|van|von)"
_NEXT_NAME = rf" (?:(?:\p{{Lu}}\.|{_PARTICLE}) ){{0,2}}(?!{_TITLE} ){_NAME}"
_PERSON_START = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:{_TITLE} ){{1,3}}|(?={_GIVEN_NAME}{_NEXT_NAME}))"
)
_PERSON = rf"{_PERSON_START}({_NAME}(?:{_NEXT_NAME}){{0,3}})"

# For each entity type, a subpattern present in every mention. It must start with a character from "!" to "Z" (an ASCII
# digit, uppercase letter or punctuation mark), so the scan can skip all other characters with a single check.
_PREFILTER_PATTERNS = {
    **{
        kind: _ENTITY_PATTERNS[kind]
        for kind in ("ipv4", "card", "ssn", "phone", "access_key", "iban")
    },
    "email": _AT_DOMAIN,
    "ipv6": f"::{_HEX}|(?::{_HEXTET}){{7}}",
    "mac": f"(?::{_HEX}{{2}}){{5}}",
}
_SECRET_PREFILTER = f"[=:](?<={_SECRET_ASSIGNMENT})"
# Most capitalised words appear alone, so the lookahead avoids comparing them with the titles and given names.
_PERSON_PREFILTER = rf"(?={_NAME}\.? (?:{_PARTICLE} ){{0,2}}\p{{Lu}}){_PERSON}"


def may_have_mentions(text: Column) -> Column:
    """Return a cheap prefilter for texts with mentions: no false negatives, few false positives, and never null."""
    prefilter = "|".join(
        [_SECRET_PREFILTER, *(_PREFILTER_PATTERNS[kind] for kind in _ENTITY_PATTERNS)]
    )
    return text.isNotNull() & (
        text.rlike(f"(?=[!-Z])(?:{prefilter})") | text.rlike(_PERSON_PREFILTER)
    )


def extract_person_names(text: Column) -> Column:
    """Extract the distinct given and family names of the people detected in a text."""
    full_names = regexp_extract_all(text, lit(_PERSON), 1)
    names = transform(
        full_names, lambda full_name: regexp_extract_all(full_name, lit(_NAME), 0)
    )
    return array_distinct(flatten(names))


def mention_pattern(names: Column) -> Column:
    """Build a regex matching every mention in a text, including standalone occurrences of its person `names`."""
    longest_first = array_join(sort_array(names, asc=False), "|")
    name_pattern = when(
        size(names) > 0,
        concat(lit(r"(?=\p{Lu})(?:"), longest_first, lit(r")(?!\p{L})")),
    )
    alternatives = concat_ws(
        "|", lit("|".join([_SECRET, *_ENTITY_PATTERNS.values()])), name_pattern
    )
    return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(")"))


def classify_mention(mention: Column, preceding_text: Column, names: Column) -> Column:
    """Return the entity type of a `mention_pattern` match, using `preceding_text` as context.

    A card number or IBAN with an invalid checksum returns null, unless it is assigned to a key that denotes a secret.
    """
    matches = {
        kind: mention.rlike(f"^(?:{pattern})$")
        for kind, pattern in _ENTITY_PATTERNS.items()
    }
    fallback_kind = when(
        right(preceding_text, lit(20)).rlike(rf"{_SECRET_ASSIGNMENT}\z"), "secret"
    )
    kind = when(
        matches["card"] & (luhn_remainder(strip_separators(mention)) != 0),
        fallback_kind,
    )
    kind = kind.when(
        matches["iban"] & (iban_remainder(strip_separators(mention)) != 1),
        fallback_kind,
    )
    for label, is_match in matches.items():
        kind = kind.when(is_match, label)
    name_kind = when(mention.isin(ALL_GIVEN_NAMES), "given_name").otherwise(
        "family_name"
    )
    return kind.when(array_contains(names, mention), name_kind).otherwise("secret")


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form of a mention. Phone numbers without a country code default to 1 (North America)."""
    return (
        when(is_case_insensitive(kind), lower(mention))
        .when(
            (kind == "phone") & ~mention.startswith("+"),
            concat(lit("1"), strip_separators(mention)),
        )
        .when(is_numeric_identifier(kind), strip_separators(mention))
        .otherwise(mention)
    )


def is_numeric_identifier(kind: Column) -> Column:
    """Return whether this entity type is identified by its digits and uppercase letters, ignoring separators."""
    return kind.isin("card", "iban", "ssn", "phone")


def is_case_insensitive(kind: Column) -> Column:
    return kind.isin("email", "ipv6", "mac")


def strip_separators(identifier: Column) -> Column:
    return regexp_replace(identifier, r"[^A-Z\d]", "")


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN.

    The first four characters are moved to the end and letters are converted to numbers, starting with A = 10.
    """

    def append_char(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(
        split(regexp_replace(iban, "^(.{4})(.*)", "$2$1"), ""), lit(0), append_char
    )


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10
