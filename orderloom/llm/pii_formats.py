"""PII formats: detection patterns, validation and format-preserving pseudonymisation for each PII type.

A pseudonym is a valid value of the same type and format as the original. It does not depend on separators, so a
card number with and without spaces, or the same date in two formats, is pseudonymised consistently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

from orderloom.llm.feistel import KeyedPermutation

MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
HEX_LETTERS = "abcdef"
CHARACTER_CHUNK_SIZE = 64

# Order matters: an ambiguous date such as 03/04/2020 is parsed with the first matching layout.
DATE_LAYOUTS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{day:02}.{month:02}.{year}",
    "{day}.{month}.{year}",
    "{month:02}/{day:02}/{year}",
    "{day:02}/{month:02}/{year}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{month:02}-{day:02}-{year}",
    "{day:02}-{month:02}-{year}",
    "{name} {day}, {year}",
    "{name} {day:02}, {year}",
    "{day} {name} {year}",
    "{day:02} {name} {year}",
    "{name} {day}{suffix}, {year}",
    "{day}{suffix} {name} {year}",
    "{short} {day}, {year}",
    "{short} {day:02}, {year}",
    "{day} {short} {year}",
    "{day:02} {short} {year}",
    "{day:02}-{short}-{year}",
)
_DATE_FIELDS = {
    "year": "[0-9]{4}",
    "month": "[0-9]{1,2}",
    "day": "[0-9]{1,2}",
    "name": "|".join(MONTHS),
    "short": "|".join(SHORT_MONTHS),
    "suffix": "st|nd|rd|th",
}

_START = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_END = r"(?![0-9A-Za-z]|\.[0-9])"


class PiiFormat(NamedTuple):
    """A PII type. `pattern` captures candidates in its `value` group; `pseudonym` returns None for invalid ones."""

    kind: str
    pattern: re.Pattern[str]
    pseudonym: Callable[[str, KeyedPermutation], str | None]


def _pseudonymise_card(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    network, *account, check_digit = _extract_digits(value)
    if _luhn_digit([network, *account]) != check_digit:
        return None
    payload = [
        network,
        *permutation.choices(account, [digits] * len(account), f"card {network}"),
    ]
    return _replace_digits(value, [*payload, _luhn_digit(payload)])


def _luhn_digit(payload: list[str]) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - pos % 2), 10))
            for pos, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _pseudonymise_iban(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if (
        len(account.replace(" ", "")) < 11
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00".replace(" ", ""))
    )
    return f"{98 - number % 97:02}"


def _pseudonymise_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(part not in allowed for part, allowed in zip(parts, SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.choices(parts, SSN_PARTS, "ssn"))


def _pseudonymise_north_american_phone(
    value: str, permutation: KeyedPermutation
) -> str:
    """Pseudonymise a phone number, preserving whether its area code starts with 0 or 1 (real ones never do)."""
    number = _extract_digits(value)
    leading = digits[:2] if number[-10] in digits[:2] else digits[2:]
    return _replace_digits(
        value,
        number[:-10]
        + permutation.choices(number[-10:], [leading, *[digits] * 9], "phone"),
    )


def _pseudonymise_international_phone(value: str, permutation: KeyedPermutation) -> str:
    """Pseudonymise a phone number, preserving the first two digits (the country code or its zone)."""
    phone_digits = _extract_digits(value)
    prefix = "".join(phone_digits[:2])
    number = phone_digits[2:]
    return _replace_digits(
        value,
        [
            *prefix,
            *permutation.choices(number, [digits] * len(number), f"phone {prefix}"),
        ],
    )


def _pseudonymise_ipv4_address(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets, octet_ranges = zip(
        *((int(part), OCTETS_BY_WIDTH[len(part)]) for part in value.split("."))
    )
    if any(octet not in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, permutation.choices(octets, octet_ranges, "ip")))


def _pseudonymise_ipv6_address(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise an IPv6 address, preserving the first group and any zeros that can be omitted.

    This keeps the compressed and expanded forms of an address consistent.
    """
    try:
        IPv6Address(value)
    except ValueError:
        return None
    chars, positions, alphabets = list(value), [], []
    for match in _SIGNIFICANT_HEX.finditer(value, value.index(":")):
        for pos in range(*match.span()):
            positions.append(pos)
            alphabets.append(
                digits[pos == match.start() :] if value[pos] in digits else HEX_LETTERS
            )
    for pos, char in zip(
        positions,
        permutation.choices(
            [value[pos].lower() for pos in positions], alphabets, "ipv6"
        ),
    ):
        chars[pos] = char.upper() if value[pos].isupper() else char
    return "".join(chars) if positions else None


def _pseudonymise_mac_address(value: str, permutation: KeyedPermutation) -> str:
    return _permute_characters(value, permutation, "hardware", HEX_LETTERS)


def _pseudonymise_date(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise a date, cycle-walking until the result parses with the original layout."""
    if not (parsed := _parse_date(value)):
        return None
    layout, ordinal = parsed
    while True:
        (ordinal,) = permutation.choices([ordinal], [DAYS], "date")
        formatted = format_date(date.fromordinal(ordinal), layout)
        if _parse_date(formatted) == (layout, ordinal):
            return formatted


def format_date(day: date, layout: str) -> str:
    """Format `day` using one of `DATE_LAYOUTS`."""
    name = MONTHS[day.month - 1]
    suffix = ORDINAL_SUFFIXES.get(day.day, "th")
    return layout.format(
        year=day.year,
        month=day.month,
        day=day.day,
        name=name,
        short=name[:3],
        suffix=suffix,
    )


def _parse_date(value: str) -> tuple[str, int] | None:
    for layout, pattern in _DATE_PARSERS.items():
        if match := pattern.fullmatch(value):
            fields = match.groupdict()
            month = (
                fields.get("month")
                or SHORT_MONTHS.index(fields.get("short") or fields["name"][:3]) + 1
            )
            try:
                parsed_date = date(int(fields["year"]), int(month), int(fields["day"]))
            except ValueError:
                continue
            if (
                parsed_date.toordinal() in DAYS
                and format_date(parsed_date, layout) == value
            ):
                return layout, parsed_date.toordinal()
    return None


def _date_pattern(layout: str, group_template: str) -> str:
    """Build a regex for `layout`, formatting `group_template` with each field's name and pattern."""
    field_regex = re.compile(r"\{(\w+)(?::02)?\}")
    return field_regex.sub(
        lambda m: group_template.format(m[1], _DATE_FIELDS[m[1]]),
        layout.replace(".", r"\."),
    )


def _pseudonymise_email(value: str, permutation: KeyedPermutation) -> str:
    """Pseudonymise an email address, preserving the TLD. A given domain always maps to the same pseudonym."""
    user, domain = value.split("@")
    site, _, tld = domain.rpartition(".")
    return f"{_permute_characters(user, permutation, f'user {tld.lower()}')}@{_permute_characters(site, permutation, 'site')}.{tld}"


def _pseudonymise_secret(value: str, permutation: KeyedPermutation) -> str | None:
    """Pseudonymise a secret, or return None if unchanged (e.g. no alphanumerics). There is no checksum to verify."""
    permuted = _permute_characters(value, permutation, "secret")
    return permuted if permuted != value else None


def _permute_characters(
    value: str,
    permutation: KeyedPermutation,
    domain: str,
    letters: str = ascii_lowercase,
) -> str:
    """Permute ASCII letters and digits jointly, preserving each one's class and case. Other characters are kept."""
    chars = [char.lower() for char in re.findall("[0-9A-Za-z]", value)]
    permuted = []
    for start in range(0, len(chars), CHARACTER_CHUNK_SIZE):
        chunk = chars[start : start + CHARACTER_CHUNK_SIZE]
        alphabets = [digits if char in digits else letters for char in chunk]
        permuted += permutation.choices(chunk, alphabets, f"{domain} {start}")
    replacements = iter(permuted)
    return re.sub(
        "[0-9A-Za-z]",
        lambda m: next(replacements).upper() if m[0].isupper() else next(replacements),
        value,
    )


def _extract_digits(value: str) -> list[str]:
    return re.findall("[0-9]", value)


def _replace_digits(value: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _compile_standalone_pattern(*patterns: str, end: str = _END) -> re.Pattern[str]:
    return re.compile(f"{_START}(?P<value>{'|'.join(patterns)}){end}", re.ASCII)


_DATE_PARSERS = {
    layout: re.compile(_date_pattern(layout, "(?P<{}>{})")) for layout in DATE_LAYOUTS
}

_EMAIL = re.compile(
    r"(?<![\w.%+-])[_.%+-]*+(?P<value>[\w.%+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}+)"
)
_ASSIGNED_SECRET = re.compile(
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["'])(?P<value>[^\s"']{6,})"""
)
_ACCESS_KEY = re.compile(rf"{_START}(?:AKIA|gh[pousr]_)(?P<value>[0-9A-Za-z]{{16,}})")
_IBAN = _compile_standalone_pattern(
    r"[A-Z]{2}\d\d[0-9A-Z]{11,30}", r"[A-Z]{2}\d\d(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?"
)
_CARD = _compile_standalone_pattern(
    r"[2-6]\d{12,18}", r"[2-6]\d{3}(?:[ -]\d{4}){3}", r"3\d{3}[ -]\d{6}[ -]\d{4,5}"
)
_NORTH_AMERICAN_PHONE = _compile_standalone_pattern(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}",
    r"\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}",
)
_HEX = "[0-9A-Fa-f]"
_SIGNIFICANT_HEX = re.compile(f"(?!0){_HEX}+")
# Match only global, private and link-local addresses, since shorter ones such as 1::2 are common in source code.
_IPV6 = _compile_standalone_pattern(
    f"(?:[23]{_HEX}{{3}}|(?i:f[cd]){_HEX}{{2}}|(?i:fe80))(?:::?{_HEX}{{1,4}}){{1,7}}"
)
_MAC_ADDRESS = _compile_standalone_pattern(
    *(separator.join([f"{_HEX}{{2}}"] * 6) for separator in ":-")
)
_DATE = _compile_standalone_pattern(
    *(_date_pattern(layout, "(?:{1})") for layout in DATE_LAYOUTS),
    end=rf"(?:(?=T\d)|{_END})",
)

# When candidates start at the same offset, the longest takes precedence. Ties are broken by the order below.
FORMATS = (
    PiiFormat("email", _EMAIL, _pseudonymise_email),
    PiiFormat("iban", _IBAN, _pseudonymise_iban),
    PiiFormat("card", _CARD, _pseudonymise_card),
    PiiFormat(
        "ssn", _compile_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn
    ),
    PiiFormat("phone", _NORTH_AMERICAN_PHONE, _pseudonymise_north_american_phone),
    PiiFormat(
        "phone",
        _compile_standalone_pattern(r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip_address",
        _compile_standalone_pattern(r"(?:\d{1,3}\.){3}\d{1,3}"),
        _pseudonymise_ipv4_address,
    ),
    PiiFormat("ip_address", _IPV6, _pseudonymise_ipv6_address),
    PiiFormat("hardware_address", _MAC_ADDRESS, _pseudonymise_mac_address),
    PiiFormat("date", _DATE, _pseudonymise_date),
    PiiFormat("secret", _ACCESS_KEY, _pseudonymise_secret),
    PiiFormat("secret", _ASSIGNED_SECRET, _pseudonymise_secret),
)

# Any line containing a candidate matches this pattern, so all other lines can be skipped.
PREFILTER_PATTERN = "[0-9@=:_]|AKIA"
