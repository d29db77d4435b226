"""Synthetic sentences with labelled PII, to train a detector when no labelled data is available.

All values are randomly generated, not taken from real people. In a template, ``#`` is a digit,
``%`` a digit from 2 to 9, ``~`` a hexadecimal digit, ``?`` a lowercase letter, ``^`` an uppercase
letter or digit, ``*`` any letter or digit, and ``!`` a check digit that makes the value valid.
"""

import random
import string
from itertools import accumulate
from typing import NamedTuple

from ebbline.llm.pii_candidates import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS

_PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.digits + "abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless preceded by a negative keyword.
DISTINCTIVE_FORMATS = {
    "email": (
        "?????? [at] ??????? [dot] com",
        "????.???(at)?????(dot)org",
        "???## at ?????? dot co dot uk",
        "????? at ??????? dot net",
    ),
    "ip": ("2~~~:~~~~:~~~~:~~~~:~~~:~~~~:~~~~:~~~~", "2~~~:~~~::~~~~:~~", "fe80::~~~~"),
    "card": ("4###.####.####.###!", "5### #### #### ###!", "4##############!"),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE!! #### #### #### #### ##",
        "GB!!^^^^##############",
        "FR!!" + "#" * 23,
    ),
    "secret": ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "card": ("#### #### #### ####", "#" * 16),
    "phone": ("%#########", "%## ### ###", "%##-####"),
    "ssn": ("#########", "### ## ####"),
    "iban": ("DE## #### #### #### #### ##",),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "#" + "*" * 23),
}
# Hard negatives that are never PII: dates, times, amounts, identifiers and resource names.
NON_PII_FORMATS = (
    "20##-0#-1#",
    "0#/1#/19##",
    "1#.0#.20##",
    "20##-0#-1# 1#:##:##",
    "19##-20##",
    "1#:##:##",
    "% ### ###",
    "#.########",
    "## ## # ### ## #",
    "978-#-###-#####-#",
    "#" * 13,
    "#" * 20,
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "?????-????-20##-???????",
    "???????_??????_v#",
    "https://example.com/??????/##########/",
    "?????::???::????",
)
_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " = ", ' = "', "=", " me on ")
_SEPARATORS = (", ", ", ", "; ", " or ", " and ", " / ", "\n")


class Example(NamedTuple):
    """A text and the ``(kind, start, end)`` of each PII span in it."""

    text: str
    spans: list[tuple[str, int, int]]


def _luhn_digit(digits: str) -> int:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return -sum(value - 9 * (value > 9) for value in weighted) % 10


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_PLACEHOLDERS.get(char, char)) for char in template)
    compact = "".join(filter(str.isalnum, value))
    if "!!" in value:
        number = "".join(
            str(int(char, 36)) for char in compact[2:] + compact[:2] + "00"
        )
        return value.replace("!!", f"{98 - int(number) % 97:02}")
    return value.replace("!", str(_luhn_digit(compact))) if "!" in value else value


def _generate_filler(rng: random.Random) -> str:
    return " ".join(
        _fill_template("?" * rng.randint(1, 9), rng) for _ in range(rng.randint(0, 7))
    )


def _generate_example(rng: random.Random) -> Example:
    formats = rng.choice(
        [
            DISTINCTIVE_FORMATS,
            DISTINCTIVE_FORMATS,
            AMBIGUOUS_FORMATS,
            AMBIGUOUS_FORMATS,
            {None: NON_PII_FORMATS},
        ]
    )
    pii_type = rng.choice(list(formats))
    template = rng.choice(formats[pii_type])
    values = [
        _fill_template(template, rng)
        for _ in range(rng.randint(2, 5) if rng.random() < 0.15 else 1)
    ]
    keywords = rng.choice(
        [CONTEXT_KEYWORDS.get(pii_type), NEGATIVE_KEYWORDS, None, None]
    )
    is_pii = keywords is not NEGATIVE_KEYWORDS and (
        formats is DISTINCTIVE_FORMATS or bool(keywords)
    )

    keyword = (
        rng.choice([str.lower, str.title])(rng.choice(keywords)) if keywords else ""
    )
    connector = rng.choice(_CONNECTORS) if keywords or rng.random() < 0.2 else ""
    prefix = (
        _generate_filler(rng) + rng.choice([" ", " ", ". ", "\n"]) + keyword + connector
    )
    suffix_template = rng.choice(
        [" ", " ", ". ", ", ", "\n", *[" 0#/2# "] * 2 * (pii_type == "card")]
    )
    quote = '"' * connector.endswith('"')
    suffix = quote + _fill_template(suffix_template, rng) + _generate_filler(rng)
    separator = quote + rng.choice(_SEPARATORS) + quote
    starts = accumulate(
        (len(value + separator) for value in values), initial=len(prefix)
    )
    spans = [
        (pii_type, start, start + len(value)) for start, value in zip(starts, values)
    ]
    return Example(prefix + separator.join(values) + suffix, spans if is_pii else [])


def generate_synthetic_examples(count: int, seed: int) -> list[Example]:
    """Generate sentences with a value or list of values in positive, negative or neutral context."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]
