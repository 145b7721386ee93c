"""Synthetic annotated sentences for training a detector when no real annotations are available.

Every value is randomly generated from a template, where `#` is a digit, `%` a hexadecimal digit,
`^` an uppercase letter or digit, `*` any letter or digit, `~` a word, `Y` a year and `M` a month
or day.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from frostline.llm.expressions import create_literal_df

ANNOTATED_FIELDS = (
    "text: string, spans: array<struct<kind: string, start: int, end: int>>"
)

# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~.~@~.com",
        "~ [at] ~ [dot] org",
        "~##(at)~.de",
        "~ at ~ dot com",
        "~.~ @ ~.net",
        "~[at]~[dot]fr",
    ),
    "ip": (
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "6###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+##.###.###.###",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES## #### #### #### ####",
    ),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "AIza" + "*" * 35,
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "phone": ("##########", "### ####", "### ### ###", "###-####"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "*" * 10, "*" * 24, "~##!~", "~_~####"),
}
_PII_PREFIXES = {
    "email": ("contact ", "e-mail: ", "write to ", "correo "),
    "ip": ("IP ", "client ", "host address "),
    "card": ("card number ", "Visa ", "Kreditkarte ", "tarjeta "),
    "phone": ("phone: ", "call me on ", "Tel. ", "mobile ", "téléphone : ", "fax "),
    "national_id": ("SSN ", "SSN: ", "social security number ", "tax id "),
    "iban": ("IBAN ", "account ", "Konto: "),
    "secret": (
        "password=",
        "password: ",
        'token = "',
        "api_key=",
        "secret: '",
        "Passwort: ",
    ),
}
_NON_PII_FORMATS = (
    "Y-M-M",
    "M/M/Y",
    "M.M.Y",
    "Y-M-M M:M:M",
    "M:M:M",
    "Y-Y",
    "Y Y Y",
    "Y Y Y Y",
    "978-#-###-#####-#",
    "978##########",
    "1# ### ###",
    "1##.###.###",
    "1## ### ### ###",
    "1#####.##",
    "1#.######",
    "1#.##.####.###",
    "3##.4##.5##.6##",
    "1# 2# 3# 4# 5#",
    "+1# ### ###",
    "#######",
    "############",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~-~-~-Y-~",
    "~_~_~_v#_~",
    "~ at ~.com",
    "https://~.org/~",
    "~: ~~",
    "~=~~#",
    "password: required",
    "token: undefined",
)
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "commit ",
    "sha256: ",
    "total $",
    "ticket #",
)
_FILLER_WORDS = (
    "the and with from after report garden river north small people morning answer paper "
    "und nicht oder haus avec pour dans jardin para como tiempo casa"
).split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences annotated with PII `spans`, half of them hard negatives."""
    return create_literal_df(
        spark, generate_synthetic_sentences(count, seed), ANNOTATED_FIELDS
    )


def generate_synthetic_sentences(count: int, seed: int) -> Iterator[dict]:
    """Yield the rows for `generate_synthetic_examples`."""
    rng = random.Random(seed)
    for index in range(count):
        pii_type, prefix, value = (
            _generate_pii_value(rng) if index % 2 else _generate_hard_negative(rng)
        )
        before = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(6)), prefix])
        quote = prefix[-1] if prefix.endswith(('"', "'")) else ""
        separator = rng.choice([" ", " ", ". ", ", ", "\n"])
        after = separator + " ".join(rng.choices(_FILLER_WORDS, k=3))
        span = {"kind": pii_type, "start": len(before), "end": len(before) + len(value)}
        yield {
            "text": before + value + quote + after,
            "spans": [span] if pii_type else [],
        }


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str]:
    formats = _AMBIGUOUS_FORMATS if rng.random() < 0.3 else _UNAMBIGUOUS_FORMATS
    pii_type, template = rng.choice(
        [(pii_type, template) for pii_type in formats for template in formats[pii_type]]
    )
    value = _fill_template(template, rng)
    use_prefix = formats is _AMBIGUOUS_FORMATS or rng.random() < 0.3
    prefix = rng.choice(_PII_PREFIXES[pii_type]) if use_prefix else ""
    return (
        pii_type,
        prefix,
        _with_check_digit(value, 0) if pii_type == "card" else value,
    )


def _generate_hard_negative(rng: random.Random) -> tuple[None, str, str]:
    prefix = rng.choice(_NON_PII_PREFIXES) if rng.random() < 0.4 else ""
    draw = rng.random()
    if draw < 0.15:
        card_number = _fill_template(rng.choice(_UNAMBIGUOUS_FORMATS["card"]), rng)
        return None, prefix, _with_check_digit(card_number, rng.randrange(1, 10))
    formats = (
        rng.choice(list(_AMBIGUOUS_FORMATS.values()))
        if draw < 0.4
        else _NON_PII_FORMATS
    )
    return None, prefix, _fill_template(rng.choice(formats), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "^": string.ascii_uppercase + "234567",
        "*": string.ascii_letters + string.digits,
        "~": _FILLER_WORDS,
        "Y": range(1950, 2030),
        "M": [f"{month:02}" for month in range(1, 13)],
    }
    return "".join(str(rng.choice(choices.get(symbol, symbol))) for symbol in template)


def _with_check_digit(card_number: str, offset: int) -> str:
    """Replace the last digit with the Luhn check digit plus `offset`, modulo 10."""
    digits = [int(digit) for digit in reversed(card_number[:-1]) if digit.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{card_number[:-1]}{(offset - checksum) % 10}"
