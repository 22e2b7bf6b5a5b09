"""Detect PII mentions in a text and resolve each one to a normalized entity."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import regex

from optledger.llm.pii.names import TITLES

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
IP_ADDRESS = "ip"
CREDENTIAL = "credential"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
)
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}"
_NAME = r"\p{Lu}\p{L}{0,30}(?:['’-]\p{Lu})?\p{L}{1,30}"
# The regex for each PII kind. If two match at the same position, the one listed first takes precedence.
_PATTERNS_BY_KIND = {
    EMAIL: r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}",
    IBAN: r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    CARD: r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    SSN: r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    IP_ADDRESS: rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
    PHONE: f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
    CREDENTIAL: r"AKIA[A-Z0-9]{12,}",
}
_CREDENTIAL_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? {0,8}[:=] {0,8}["']?"""
)


class Mention(NamedTuple):
    """A PII span in code point offsets. `entity` is the normalized value; only given names have a `gender`."""

    start: int
    end: int
    kind: str
    entity: str
    gender: str | None = None


def build_prefilter_pattern(given_names: Mapping[str, str]) -> str:
    """Build a fast Java regex that matches every text containing a mention, with few false positives."""
    trigger_words = [*given_names, *TITLES]
    lowercase_initials = "".join(
        sorted({word[0] for word in trigger_words if not word[0].isupper()})
    )
    trigger_pattern = "|".join(rf"\Q{word}\E" for word in trigger_words)
    person_pattern = rf"(?=[^ ]{{1,64}}+ \p{{Lu}})(?:{trigger_pattern})\.? "
    value_pattern = r"""@|[0-9][ .()-]{0,2}[0-9][ .()-]{0,2}[0-9A-Z]|[:=][ "']{0,9}[\w+/.=-]{8}|AKIA"""
    return (
        rf"(?=[@0-9:=\p{{Lu}}{lowercase_initials}])(?:{value_pattern}|{person_pattern})"
    )


class MentionFinder:
    """Detects structured values by pattern and checksum, and person names by a title or a known given name."""

    def __init__(self, given_names: Mapping[str, str]):
        self._genders = given_names
        value_pattern = "|".join(
            f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS_BY_KIND.items()
        )
        assignment_pattern = rf"{_CREDENTIAL_ASSIGNMENT}(?P<{CREDENTIAL}>[A-Za-z0-9+/_.=-]{{7,}}[A-Za-z0-9=])"
        self._values = regex.compile(
            rf"(?<![\p{{L}}\p{{N}}])(?:{value_pattern}|{assignment_pattern})(?![\p{{L}}\p{{N}}])"
        )
        title_pattern = rf"(?:(?P<title>\L<titles>)\.? ){{1,3}}(?:(?P<given>{_NAME}) )?"
        self._people = regex.compile(
            rf"\b(?:{title_pattern}|(?:(?P<given>\L<names>) ){{1,3}})(?:\p{{Lu}}\. )?(?P<family>{_NAME})\b",
            titles=list(TITLES),
            names=list(given_names),
        )
        self._names = regex.compile(rf"\b{_NAME}\b")

    def find(self, text: str) -> list[Mention]:
        """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
        mentions: list[Mention] = []
        for mention in sorted(
            [*self._structured(text), *self._named(text)],
            key=lambda m: (m.start, -m.end),
        ):
            if not mentions or mentions[-1].end <= mention.start:
                mentions.append(mention)
        return mentions

    def _structured(self, text: str) -> Iterator[Mention]:
        for match in self._values.finditer(text):
            kind = match.lastgroup
            if entity := _normalize_entity(kind, match[kind]):
                yield Mention(*match.span(kind), kind, entity)

    def _named(self, text: str) -> Iterator[Mention]:
        """Yield a mention for each part of a detected person's name, including standalone uses in the same text."""
        name_parts: dict[str, tuple[str, str | None]] = {}
        for match in self._people.finditer(text):
            for given_name in match.captures("given"):
                gender = (
                    self._genders.get(given_name) or TITLES[match.captures("title")[0]]
                )
                name_parts.setdefault(given_name.lower(), (GIVEN_NAME, gender))
            name_parts.setdefault(match["family"].lower(), (FAMILY_NAME, None))
        for match in self._names.finditer(text) if name_parts else ():
            if (entity := match[0].lower()) in name_parts:
                kind, gender = name_parts[entity]
                yield Mention(*match.span(), kind, entity, gender)


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02d}"


def _normalize_entity(kind: str, mention_text: str) -> str | None:
    """Return the value with its formatting removed, or None if its checksum is invalid."""
    alnum = "".join(filter(str.isalnum, mention_text))
    if kind == CARD:
        return alnum if luhn_check_digit(alnum[:-1]) == alnum[-1] else None
    if kind == IBAN:
        return alnum if iban_check_digits(alnum[:2], alnum[4:]) == alnum[2:4] else None
    if kind == PHONE:
        return (
            f"1{alnum}"
            if len(alnum) == 10 and not mention_text.startswith("+")
            else alnum
        )
    return {SSN: alnum, EMAIL: mention_text.lower()}.get(kind, mention_text)
