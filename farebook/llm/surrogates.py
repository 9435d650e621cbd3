"""Generate format-preserving surrogates for personal data entities from a secret key."""

import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebook.llm.columns import let
from farebook.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    OTHER_NAME,
    SECRET_PREFIX,
    STREET_PART,
    switch_on_kind,
)

# Consonants and vowels that alternate in generated names, by script. Latin is the fallback.
SCRIPT_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτφχ", "αειο"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}

# Suffixes that are preserved because they indicate gender: Slavic and Greek surname suffixes,
# followed by given name suffixes.
GENDERED_ENDING = "(?:ová|ska|ski|ева?|ина?|ова?|ская|ский|ας|ης|ος|ου|άς|ής|ός|a|elle|ette|ine|o|us|а|я)$"

# First and last character of each range. A character is replaced with one from the same range.
CHARACTER_RANGES = (
    "09",
    "AZ",
    "az",
    "àö",
    "ΑΡ",
    "αρ",
    "σω",
    "АЯ",
    "ая",
    "את",
    "اغ",
    "ぁん",
    "一龥",
)

# Reserved for examples (RFC 2606), so generated addresses never reach a real mailbox.
_MAIL_DOMAIN = ".example.com"

# Short values have few possible surrogates, so allow longer ones after this many attempts.
_ATTEMPTS_AT_SAME_LENGTH = 3


def generate_surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """Generate a surrogate deterministically from ``entity``, ``key`` and ``attempt``.

    Digits remain digits, and letters keep their script and case. Card numbers keep their network
    digit and Luhn checksum. IBANs keep their country code and get valid check digits.
    """
    kind, value = entity["kind"], entity["value"]
    extra_length = F.greatest(attempt - (_ATTEMPTS_AT_SAME_LENGTH - 1), F.lit(0))
    name_map = F.str_to_map(
        F.lit(",".join(map(":".join, _build_given_name_mapping(key).items())))
    )
    padded = {
        ("secret",): F.concat(value, F.repeat(F.lit("0"), extra_length)),
        ("ipv6",): F.regexp_replace(value, "[^:]+", "0a0a"),
    }
    template = F.when(extra_length == 0, value).otherwise(
        switch_on_kind(kind, padded, value)
    )

    def generate_from_seed(seed: Column) -> Column:
        cases = {
            (GIVEN_NAME,): name_map[value],
            (OTHER_NAME,): _generate_surname(value, seed, extra_length),
            ("email",): _generate_email(value, seed, extra_length, key),
            ("ipv4",): _generate_ipv4(value, seed, extra_length),
            ("street",): _generate_street_address(value, seed, extra_length),
        }
        default = let(
            _scramble(template, seed),
            lambda scrambled: _with_checksum(kind, value, scrambled),
        )
        return switch_on_kind(kind, cases, default)

    # Seed surnames without their gendered suffix, so that family members share a surrogate stem.
    seed_input = F.when(kind == OTHER_NAME, _strip_gendered_ending(value)).otherwise(
        value
    )
    return let(
        _keyed_digest(key, F.concat_ws(" ", kind, attempt, seed_input)),
        generate_from_seed,
    )


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators, case, country code or prefix of ``mention``."""
    stripped = F.regexp_replace(mention, "[^0-9A-Z]", "")
    prefixed = F.concat(
        F.left(stripped, F.length(stripped) - F.length(surrogate)), surrogate
    )
    is_upper = (mention == F.upper(mention)) & (mention != F.lower(mention))
    case_matched = F.when(is_upper, F.upper(surrogate)).otherwise(surrogate)
    separators = F.split(mention, "[0-9A-Z]")
    cases = {
        ("card", "iban", "phone", "ssn"): interleave(separators, F.split(prefixed, "")),
        (GIVEN_NAME, OTHER_NAME, "email", "ipv6"): case_matched,
        ("mac",): F.replace(case_matched, F.lit(":"), mention.substr(3, 1)),
        ("secret",): F.concat(
            F.regexp_extract(mention, f"^{SECRET_PREFIX}", 0), surrogate
        ),
    }
    return switch_on_kind(kind, cases, surrogate)


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``separators``."""
    return F.array_join(
        F.zip_with(separators, values, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _keyed_digest(key: str, message: Column) -> Column:
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), message), 256)), 256)


def _keyed_randint(seed: Column, pos: Column, n_choices: Column | int) -> Column:
    """Return an integer in ``[0, n_choices)`` for ``pos``, unpredictable without the key."""
    return F.pmod(F.xxhash64(seed, pos), F.lit(n_choices)).cast("int")


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle of names of the same script and gender."""
    name_map = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256")
        )
        name_map |= zip(cycle, cycle[1:] + cycle[:1])
    return name_map


def _scramble(value: Column, seed: Column) -> Column:
    """Replace each character with one from the same range. Hex values remain valid hex."""

    def replace_char(character: Column, pos: Column, ranges: Column) -> Column:
        def sample_from_range(char_range: Column) -> Column:
            first = F.ascii(char_range)
            last = F.ascii(F.right(char_range, F.lit(1)))
            code_point = first + _keyed_randint(seed, pos, last - first + 1)
            return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        matches = F.filter(
            ranges,
            lambda r: character.between(F.left(r, F.lit(1)), F.right(r, F.lit(1))),
        )
        fallback = F.when(character.rlike(r"[\p{L}\p{N}]"), "az")
        return F.coalesce(
            let(F.coalesce(F.get(matches, 0), fallback), sample_from_range), character
        )

    def replace_all(ranges: Column) -> Column:
        replaced = F.transform(
            F.split(value, ""), lambda c, pos: replace_char(c, pos, ranges)
        )
        return F.array_join(replaced, "")

    is_hexadecimal = value.rlike(f"^[{string.hexdigits}:]+$")
    range_spec = F.when(is_hexadecimal, "09 AF af").otherwise(
        " ".join(CHARACTER_RANGES)
    )
    return let(F.split(range_spec, " "), replace_all)


def _strip_gendered_ending(name: Column) -> Column:
    return F.regexp_replace(name, GENDERED_ENDING, "")


def _generate_surname(name: Column, seed: Column, extra_length: Column) -> Column:
    by_script = [
        F.when(name.rlike(rf"^\p{{Is{s}}}"), F.lit(list(letters)))
        for s, letters in SCRIPT_LETTERS.items()
    ]
    letter_sets = F.coalesce(*by_script, F.lit(list(SCRIPT_LETTERS["Latin"])))

    def sample_letter(pos: Column) -> Column:
        choices = letter_sets[pos % 2]
        return choices.substr(
            _keyed_randint(seed, pos, F.length(choices)) + 1, F.lit(1)
        )

    positions = F.sequence(
        F.lit(0),
        F.greatest(F.length(_strip_gendered_ending(name)), F.lit(4)) + extra_length - 1,
    )
    stem = F.initcap(F.array_join(F.transform(positions, sample_letter), ""))
    return F.concat(stem, F.regexp_extract(name, GENDERED_ENDING, 0))


def _generate_street_address(
    address: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a new house number and street name, preserving the street type."""

    def replace_part(part: Column, pos: Column) -> Column:
        part_seed = F.concat(seed, pos.cast("string"))
        low = F.pow(10, F.length(part) - 1)
        number = (
            (low + _keyed_randint(seed, pos, (9 * low).cast("int")))
            .cast("int")
            .cast("string")
        )
        return F.when(part.rlike(r"^\d"), number).otherwise(
            _generate_surname(part, part_seed, extra_length)
        )

    parts = F.regexp_extract_all(address, F.lit(STREET_PART), 0)
    return interleave(F.split(address, STREET_PART), F.transform(parts, replace_part))


def _generate_email(
    address: Column, seed: Column, extra_length: Column, key: str
) -> Column:
    """Generate an email address. Addresses with the same domain share a surrogate host."""
    local_part = F.concat(
        F.substring_index(address, "@", 1), F.repeat(F.lit("0"), extra_length)
    )
    domain = F.substring_index(address, "@", -1)
    first_label = F.substring_index(domain, ".", 1)
    host = let(
        _keyed_digest(key, domain),
        lambda domain_seed: _scramble(first_label, domain_seed),
    )
    return F.concat(_scramble(local_part, seed), F.lit("@"), host, F.lit(_MAIL_DOMAIN))


def _generate_ipv4(address: Column, seed: Column, extra_length: Column) -> Column:
    def replace_octet(octet: Column, pos: Column) -> Column:
        n_digits = F.when(extra_length == 0, F.length(octet)).otherwise(0)
        low = F.lit([0, 1, 10, 100])[n_digits]
        high = F.lit([255, 9, 99, 254])[n_digits]
        return (low + _keyed_randint(seed, pos, high - low + 1)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _with_checksum(kind: Column, value: Column, scrambled: Column) -> Column:
    payload = F.concat(
        F.left(value, F.lit(1)), scrambled.substr(F.lit(2), F.length(value) - 2)
    )
    luhn_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    country = F.left(value, F.lit(2))
    account = scrambled.substr(F.lit(5), F.length(value))
    check_digits = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
    cases = {
        ("card",): F.concat(payload, luhn_digit.cast("string")),
        ("iban",): F.concat(country, F.format_string("%02d", check_digits), account),
    }
    return switch_on_kind(kind, cases, scrambled)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(pos % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)


def _modulo_97(value: Column) -> Column:
    """Return an alphanumeric string modulo 97, reading A to Z as 10 to 35 (ISO 7064)."""
    numbers = F.transform(
        F.split(value, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
