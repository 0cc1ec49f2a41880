"""Pseudonymize PII and secrets with synthetic values of the same kind, so that texts still read naturally.

Each surrogate is derived from a keyed hash of its entity and preserves the entity's format, script and gender. A
corpus-wide mapping guarantees that entities and surrogates are one-to-one, and that no surrogate collides with a real
value elsewhere in the corpus. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    map_from_arrays,
    min_by,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from uptake.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    original_column,
    packed,
    unpacked,
    updated_text_columns,
)
from uptake.llm.entities import (
    GIVEN_NAMES,
    canonicalize_mention,
    iban_remainder,
    is_case_insensitive,
    is_numeric_identifier,
    classify_mention,
    luhn_remainder,
    may_have_mentions,
    mention_pattern,
    extract_person_names,
)
from uptake.llm.joins import salted_join
from uptake.llm.text import let
from uptake.sources.storage import truncate_lineage

# Each character is replaced from the alphabet of the first pattern it matches. Separate vowel and consonant alphabets
# keep names pronounceable.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχψ",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхцчш",
    r"\p{IsArmenian}": "աբգդեզիլկհմնոպստր",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHan}": "一二三四五六七八九十",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}

# Gender-specific suffixes of Slavic and Greek family names.
_GENDERED_ENDING = (
    "(?<=...)(?:ov[aá]?|eva?|sk[ai]|ова?|ева?|ина?|ская|ский|ου|ος|ης|η|ας)$"
)

# Short formats can run out of unused values. From this attempt on, candidates are longer than the original value.
_FORMAT_PRESERVING_ATTEMPTS = 25
_ATTEMPTS_PER_RETRY = 8
_HMAC_BLOCK_BYTES = 64


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``entities``, the ``(start, length, kind)`` span of each.

    The kinds are email, ipv4, ipv6, mac, card, iban, ssn, phone, access_key, secret, given_name and family_name (any
    name that is not a listed given name). ``start`` is a 0-based code point offset into the new text. Given names are
    permuted among the listed names of the same script and gender, so they are the only surrogates that may be someone
    else's real value. `key` is visible in the query plan, and anyone who has it can test guesses at the originals.

    Texts with no mentions, including null and empty texts, are unchanged and have no entities. Texts are scanned in
    full regardless of length. Ties for a surrogate go to the smaller entity value. Duplicate rows get equal results.
    Other columns pass through, except that ``n_chars`` and ``entities`` are recomputed. Empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a key")
    may_have_pii = may_have_mentions(col("text").cast("string"))
    flagged_docs = truncate_lineage(docs.filter(may_have_pii))
    clean_docs = docs.filter(~may_have_pii)
    mentions = truncate_lineage(_extract_mentions(flagged_docs))
    entities = mentions.filter(isnotnull("entity.kind")).select("entity").distinct()

    replacement = coalesce(
        _match_mention_format(col("mention"), col("entity.kind"), col("surrogate")),
        "mention",
    )
    running_window = (
        Window.partitionBy(DOC_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("replacement")
    start = (F.sum(col("gap") + length).over(running_window) - length).cast("int")
    edits = (
        salted_join(
            mentions, assign_surrogates(entities, key), "entity", DOC_KEY, "left"
        )
        .withColumn("replacement", replacement)
        .withColumn(
            "span", struct(start.alias("start"), length.alias("length"), "entity.kind")
        )
        .groupBy(DOC_KEY)
        .agg(
            sort_array(collect_list(struct("place", "replacement", "span"))).alias(
                "edits"
            )
        )
    )

    text = original_column("text").cast("string")
    gaps = split(text, let(extract_person_names(text), mention_pattern))
    segments = zip_with(
        gaps, "edits.replacement", lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    outputs = updated_text_columns(
        docs, when(isnull("edits"), text).otherwise(array_join(segments, ""))
    )
    outputs["entities"] = coalesce(
        F.filter("edits.span", lambda span: span["kind"].isNotNull()), array()
    )
    # Join only the flagged documents to the edits, to avoid shuffling the rest.
    rows = (
        packed(flagged_docs)
        .join(edits, DOC_KEY, "left")
        .unionByName(packed(clean_docs), allowMissingColumns=True)
    )
    return unpacked(rows, outputs)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``entity``, a ``(kind, value)`` struct, its first unused candidate as ``surrogate``."""
    kind = col("entity.kind")
    mapping = truncate_lineage(
        entities.withColumn("surrogate", lit(None).cast("string"))
    )
    attempts = range(1)
    while not (
        unassigned := mapping.filter(isnull("surrogate")).select("entity")
    ).isEmpty():
        reserved_values = array(
            when(kind != "given_name", col("entity.value")), "surrogate"
        )
        in_use = mapping.select(
            kind, explode(array_compact(reserved_values)).alias("surrogate")
        )
        candidates = unassigned.withColumn(
            "attempt", explode(lit(list(attempts)))
        ).select(
            "attempt",
            "entity",
            kind,
            _generate_candidate(col("entity"), col("attempt"), key).alias("surrogate"),
        )
        new_assignments = (
            candidates.groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "entity")).alias("claim"))
            .join(in_use, ["kind", "surrogate"], "left_anti")
            .groupBy(col("claim.entity").alias("entity"))
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = mapping.filter(isnotnull("surrogate"))
        mapping = truncate_lineage(
            assigned.unionByName(unassigned.join(new_assignments, "entity", "left"))
        )
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_RETRY)
    return mapping


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct document: index (``place``), preceding ``gap`` length and entity."""
    text = col("text")

    def find_mentions(names: Column) -> Column:
        def zip_with_gaps(mentions: Column) -> Column:
            gaps = F.slice(split(text, mention_pattern(names)), 1, size(mentions))
            return when(
                size(mentions) > 0, zip_with(mentions, gaps, build_mention_struct)
            )

        def build_mention_struct(mention: Column, gap: Column) -> Column:
            kind = classify_mention(mention, gap, names)
            return struct(
                mention.alias("mention"), F.length(gap).alias("gap"), kind.alias("kind")
            )

        return let(regexp_extract_all(text, mention_pattern(names), 0), zip_with_gaps)

    entity = struct(
        "found.kind",
        canonicalize_mention(col("found.kind"), col("found.mention")).alias("value"),
    )
    return (
        select_keyed_texts(docs)
        .select(
            DOC_KEY,
            posexplode(let(extract_person_names(text), find_mentions)).alias(
                "place", "found"
            ),
        )
        .select(DOC_KEY, "place", "found.gap", "found.mention", entity.alias("entity"))
        .distinct()
    )


def _generate_candidate(entity: Column, attempt: Column, key: bytes) -> Column:
    """Generate the candidate surrogate for `attempt`, in the canonical form of `entity`."""
    kind, value = entity["kind"], entity["value"]
    pad_count = greatest(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, lit(0))

    def generate_from_digest(digest: Column) -> Column:
        def draw(position: Column, num_choices: Column | int) -> Column:
            return pmod(xxhash64(digest, position), lit(num_choices)).cast("int")

        def randomize(
            prefix_re: str = "^",
            suffix_re: str = "$",
            padding: str = "0",
            alphabets: dict = _ALPHABETS,
        ) -> Column:
            """Randomize the value, preserving the parts that match `prefix_re` and `suffix_re`."""
            prefix = regexp_extract(value, prefix_re, 0)
            suffix = regexp_extract(value, suffix_re, 0)
            middle = value.substr(
                F.length(prefix) + 1,
                F.length(value) - F.length(prefix) - F.length(suffix),
            )
            return concat(
                prefix,
                _randomize_characters(
                    concat(middle, repeat(lit(padding), pad_count)), alphabets, draw
                ),
                suffix,
            )

        return (
            when(kind == "given_name", _build_given_name_map(key)[value])
            .when(
                kind == "family_name",
                randomize(suffix_re=_GENDERED_ENDING, padding="an"),
            )
            .when(kind == "email", randomize(suffix_re=r"\.\p{L}+$"))
            .when(
                kind == "ipv4", _generate_ipv4_address(value, draw, attempt, pad_count)
            )
            .when(
                kind == "card", let(randomize(prefix_re="^."), _with_luhn_check_digit)
            )
            .when(
                kind == "iban", let(randomize(prefix_re="^.."), _with_iban_check_digits)
            )
            .when(
                kind == "ipv6", randomize(prefix_re="^[^:]*", alphabets=_HEX_ALPHABETS)
            )
            .when(kind == "phone", randomize(prefix_re=r"^(?:1|7|\d\d)"))
            .when(kind == "access_key", randomize(prefix_re="^...."))
            .when(
                (kind == "mac") | value.rlike("^[0-9a-fA-F]+$"),
                randomize(alphabets=_HEX_ALPHABETS),
            )
            .otherwise(randomize())
        )

    return let(_hmac(key, concat_ws(" ", kind, attempt, value)), generate_from_digest)


def _hmac(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _randomize_characters(
    text: Column, alphabets: dict[str, str], draw: Callable[[Column, int], Column]
) -> Column:
    """Replace each letter and digit in `text` with one drawn from the matching alphabet, preserving case."""

    def randomize_char(char: Column, position: Column) -> Column:
        lowercase = lower(char)
        candidates = [
            when(
                lowercase.rlike(pattern),
                lit(alphabet).substr(draw(position, len(alphabet)) + 1, lit(1)),
            )
            for pattern, alphabet in alphabets.items()
        ]
        return let(
            coalesce(*candidates, lowercase),
            lambda new_char: when(lowercase == char, new_char).otherwise(
                upper(new_char)
            ),
        )

    return array_join(transform(split(text, ""), randomize_char), "")


def _generate_ipv4_address(
    value: Column,
    draw: Callable[[Column, int], Column],
    attempt: Column,
    pad_count: Column,
) -> Column:
    """Generate an IPv4 address with the octet lengths of `value`. Later attempts allow any address, then add a port."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        return (
            when(attempt > _ATTEMPTS_PER_RETRY, draw(position, 256))
            .when(F.length(octet) == 1, 1 + draw(position, 9))
            .when(F.length(octet) == 2, 10 + draw(position, 90))
            .otherwise(100 + draw(position, 155))
            .cast("string")
        )

    port = when(pad_count > 0, 1 + draw(lit(4), 65535))
    return concat_ws(
        ":", array_join(transform(split(value, r"\."), randomize_octet), "."), port
    )


def _with_luhn_check_digit(number: Column) -> Column:
    payload = left(number, F.length(number) - 1)
    return concat(
        payload, ((10 - luhn_remainder(concat(payload, lit("0")))) % 10).cast("string")
    )


def _with_iban_check_digits(account: Column) -> Column:
    check_digits = 98 - iban_remainder(overlay(account, lit("00"), 3))
    return overlay(account, format_string("%02d", check_digits), 3)


def _build_given_name_map(key: bytes) -> Column:
    """Map each listed given name to the next of the same script and gender, ordered by keyed hash."""
    originals, replacements = [], []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        originals += permuted
        replacements += permuted[1:] + permuted[:1]
    return map_from_arrays(lit(originals), lit(replacements))


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the digit grouping or capitalization of `mention`."""

    def match_grouping(char: Column, position: Column) -> Column:
        offset_from_end = regexp_count(substr(mention, position + 1), lit(r"[A-Z\d]"))
        return when(
            char.rlike(r"[A-Z\d]"), surrogate.substr(-offset_from_end, lit(1))
        ).otherwise(char)

    def match_case(char: Column, position: Column) -> Column:
        return when(
            mention.substr(position + 1, lit(1)).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    return (
        when(
            is_numeric_identifier(kind),
            array_join(transform(split(mention, ""), match_grouping), ""),
        )
        .when(
            is_case_insensitive(kind),
            array_join(transform(split(surrogate, ""), match_case), ""),
        )
        .otherwise(surrogate)
    )
