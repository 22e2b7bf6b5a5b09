"""Generate surrogates that preserve a real value's type, script and format. Reproducing them requires the key."""

import hmac
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from random import Random

from optledger.llm.pii.mentions import (
    CARD,
    CREDENTIAL,
    EMAIL,
    FAMILY_NAME,
    GIVEN_NAME,
    IBAN,
    IP_ADDRESS,
    PHONE,
    SSN,
    iban_check_digits,
    luhn_check_digit,
)
from optledger.llm.pii.names import FEMALE, MALE, get_unicode_script

# After this many consecutive collisions a format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

# Per script: consonants, vowels, and the typical given-name suffix for each gender.
_ALPHABETS = {
    "LATIN": ("bcdfghjklmnprstvwz", "aeiou", {FEMALE: "a", MALE: "o"}),
    "CYRILLIC": ("бвгдзклмнпрстфх", "аеиоу", {FEMALE: "а", MALE: "ий"}),
    "GREEK": ("βγδζθκλμνξπρτφχ", "αεηιο", {FEMALE: "α", MALE: "ος"}),
}
# Gender-specific suffixes of Slavic and Greek family names.
_GENDERED_ENDING = re.compile(
    r"(?<=..)(?:ова|ева|ина|ая|ов|ев|ин|ий|ου|ος|ης|ova|ov|ska|ski)$"
)
_OCTETS_BY_DIGITS = {1: (1, 9), 2: (10, 99), 3: (100, 223)}


class SurrogateGenerator:
    """Generates candidate surrogates. The caller must check for collisions across the corpus."""

    def __init__(self, key: bytes, given_names: Mapping[str, str]):
        self._key = key
        name_pools = defaultdict(list)
        for name, gender in given_names.items():
            name_pools[get_unicode_script(name[0]), gender].append(name.lower())
        cycles = [
            sorted(pool, key=self._digest)
            for pool in name_pools.values()
            if len(pool) > 1
        ]
        # Rotate the known names within each script and gender, so no two share a surrogate.
        self._next_name = {
            name: cycle[i - 1] for cycle in cycles for i, name in enumerate(cycle)
        }

    def propose(self, kind: str, entity: str, gender: str | None, attempt: int) -> str:
        """Return the candidate surrogate for a zero-based `attempt`, in the same normalized form as `entity`."""
        if kind == GIVEN_NAME and attempt == 0 and entity in self._next_name:
            return self._next_name[entity]
        random = Random(self._digest(f"{kind}:{attempt}:{entity}"))
        extra = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
        if kind == GIVEN_NAME:
            return _generate_given_name(entity, gender, extra, random)
        return _GENERATORS[kind](entity, extra, random)

    def _digest(self, message: str) -> bytes:
        return hmac.digest(self._key, message.encode(), "sha256")


def match_mention_format(
    mention_text: str, kind: str, entity: str, surrogate: str
) -> str:
    """Format a surrogate to match the case, spacing and punctuation of the original mention."""
    if kind in (GIVEN_NAME, FAMILY_NAME):
        return surrogate.upper() if mention_text.isupper() else surrogate.title()
    if kind == EMAIL:
        char_pairs = zip(mention_text.rjust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in char_pairs)
    if kind in (IP_ADDRESS, CREDENTIAL):
        return surrogate
    # A phone number mention may omit the country code.
    surrogate_chars = iter(
        surrogate[len(entity) - sum(map(str.isalnum, mention_text)) :]
    )
    return "".join(
        next(surrogate_chars) if old.isalnum() else old for old in mention_text
    ) + "".join(surrogate_chars)


def _generate_given_name(
    entity: str, gender: str | None, extra: int, random: Random
) -> str:
    _, _, suffixes = _ALPHABETS.get(get_unicode_script(entity[0]), ("", "", {}))
    return _generate_pronounceable(
        entity[0] * (max(3, len(entity) - 1 | 1) + 2 * extra), random
    ) + suffixes.get(gender, "")


def _generate_family_name(entity: str, extra: int, random: Random) -> str:
    stem = _GENDERED_ENDING.sub("", entity)
    return (
        _generate_pronounceable(stem + stem[-1] * extra, random) + entity[len(stem) :]
    )


def _generate_email(entity: str, extra: int, random: Random) -> str:
    prefix, _, tld = entity.rpartition(".")
    return f"{_generate_pronounceable('a' * extra + prefix, random)}.{tld}"


def _generate_phone(entity: str, extra: int, random: Random) -> str:
    country_prefix = entity[: 1 if entity[0] in "17" else 2]
    return (
        country_prefix
        + random.choice("23456789")
        + _random_digits(len(entity) - len(country_prefix) - 1 + extra, random)
    )


def _generate_card_number(entity: str, extra: int, random: Random) -> str:
    payload = entity[:2] + _random_digits(len(entity) - 3 + extra, random)
    return payload + luhn_check_digit(payload)


def _generate_iban(entity: str, extra: int, random: Random) -> str:
    account = _randomize_characters(entity[4:], random) + _random_digits(extra, random)
    return entity[:2] + iban_check_digits(entity[:2], account) + account


def _generate_ssn(entity: str, extra: int, random: Random) -> str:
    area, group, serial = (
        random.randint(1, upper_bound) for upper_bound in (665, 99, 9999)
    )
    return f"{area:03d}{group:02d}{serial:04d}{_random_digits(extra, random)}"


def _generate_ip_address(entity: str, extra: int, random: Random) -> str:
    octets = [
        random.randint(*((1, 223) if extra else _OCTETS_BY_DIGITS[len(octet)]))
        for octet in entity.split(".")
    ]
    return ".".join(map(str, octets)) + _random_digits(
        max(0, extra - FORMAT_PRESERVING_ATTEMPTS), random
    )


def _generate_credential(entity: str, extra: int, random: Random) -> str:
    if re.fullmatch("[0-9a-f]+", entity):
        return "".join(random.choices("0123456789abcdef", k=len(entity) + extra))
    prefix = "AKIA" if entity.startswith("AKIA") else ""
    return (
        prefix
        + _randomize_characters(entity[len(prefix) :], random)
        + _random_digits(extra, random)
    )


_GENERATORS = {
    FAMILY_NAME: _generate_family_name,
    EMAIL: _generate_email,
    PHONE: _generate_phone,
    CARD: _generate_card_number,
    IBAN: _generate_iban,
    SSN: _generate_ssn,
    IP_ADDRESS: _generate_ip_address,
    CREDENTIAL: _generate_credential,
}


def _random_digits(count: int, random: Random) -> str:
    return "".join(random.choices(string.digits, k=count))


def _randomize_characters(value: str, random: Random) -> str:
    """Replace each ASCII digit, uppercase letter and lowercase letter with a random character of the same class."""
    char_classes = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
    return "".join(
        random.choice(next((chars for chars in char_classes if char in chars), char))
        for char in value
    )


def _generate_pronounceable(template: str, random: Random) -> str:
    """Replace digits with random digits, and letters with alternating consonants and vowels of the same script."""
    return "".join(
        random.choice(_get_replacement_chars(char, i % 2))
        for i, char in enumerate(template)
    )


def _get_replacement_chars(char: str, parity: int) -> str:
    if not char.isalpha():
        return string.digits if char.isdigit() else char
    if (script := get_unicode_script(char)) in _ALPHABETS:
        return _ALPHABETS[script][parity]
    nearby_chars = map(chr, range(ord(char) & ~0x3F, (ord(char) | 0x3F) + 1))
    return "".join(
        other
        for other in nearby_chars
        if unicodedata.category(other) == unicodedata.category(char)
    )
