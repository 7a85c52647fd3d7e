"""Labelled examples for training the PII detector on an unannotated corpus.

Random values of each PII kind, along with hard negatives (similar-looking non-PII values), are
inserted into snippets of the corpus. A few hand-written sentences, independent of the templates,
help tune the thresholds. All values are fictitious.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from meterlake.llm.pii_spans import Span, iban_remainder, passes_luhn

Example = tuple[str, list[Span]]

# Each placeholder in a template is replaced with a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "9": string.digits,
    "8": "23456789",
    "7": "3456",
    "~": string.ascii_lowercase,
    "^": "aeiouéèñüöç",
    "!": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters,
    "<": "bcdfghlmnprstv",
    ">": "aeiou",
}

# Template entries are (kind, value templates, context prefixes). A kind of None is a hard negative.
_PLAIN = ("", "", "")
_VALUE_TEMPLATES = [
    (
        "email",
        (
            "~~~~.~~~~~@~~~~~.com",
            "~^~~^.99@~~~~9.~~~~~~~.org",
            "~~~99@~~^~~.de",
            "^~.99@~~~~.~~.fr",
        )
        + (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~.~~~(at)~~~~.net",
            "~~~~[at]~~~~~[dot]org",
        ),
        (*_PLAIN, "email: ", "write to ", "contact "),
    ),
    (
        "ip",
        (
            "199.8.99.19",
            "89.109.9.219",
            "89[.]99[.]9[.]19",
            "2001:%%%:%%%%::%%",
            "fe80::%%%%:%%9",
        )
        + (":".join(["%%%%"] * 8),),
        (*_PLAIN, "IP ", "login from ", "host "),
    ),
    (
        "card",
        ("8" + "9" * 15, "9" * 16, "7999 9999 9999 9999", "7999-9999-9999-9999")
        + ("3799 999999 99999", "7999.9999.9999.9999"),
        (*_PLAIN, "card ", "Visa: ", "account no. ", "tarjeta "),
    ),
    (
        "phone",
        (
            "(899) 899-9999",
            "899-899-9999",
            "899.899.9999",
            "+1 (899) 555-9999",
            "+89 99 9999 9999",
        )
        + (
            "08 99 99 99 99",
            "089 9999 9999",
            "0899/9999999",
            "1-800-899-9999",
            "+899999999999",
        ),
        (*_PLAIN, "phone: ", "call ", "Tel. ", "mobile "),
    ),
    (
        "phone",
        ("8999999999", "899-9999", "899 999 999"),
        ("phone: ", "call ", "Tel. ", "fax "),
    ),
    ("ssn", ("799-99-9999", "199-89-9999"), (*_PLAIN, "SSN ", "social security ")),
    ("ssn", ("799999999", "799 99 9999"), ("SSN: ", "social security no. ")),
    (
        "iban",
        ("!!00" + "9" * 18, "!!00 9999 9999 9999 9999 99", "!!00!!!!" + "9" * 14),
        _PLAIN,
    ),
    (
        "secret",
        (
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "*" * 24,
            "*" * 40,
            "?" * 18,
            "?" * 32,
            "!~" * 11,
        ),
        ('token = "', "api_key: ", "password=", "secret '", "Bearer ", 'key="'),
    ),
    (
        "secret",
        ("sk-9" + "*" * 31, "ghp_9" + "*" * 35, "AKIA9" + "!" * 15),
        (*_PLAIN, "key "),
    ),
    (
        None,
        (
            "9" * 16,
            "9999-9999-9999",
            "899-899-9999",
            "978-9-99-999999-9",
            "799-99-9999",
            "9" * 13,
        ),
        ("order ", "invoice #", "tracking no. ", "ISBN ", "serial: ", "SKU ", "ref. "),
    ),
    (
        None,
        ("9.9.9.9", "19.9.9999.99", "9.19.9.199"),
        ("version ", "release ", "section ", "v"),
    ),
    (
        None,
        ("%" * 40, "%" * 32, "%" * 64),
        (*_PLAIN, "commit ", "sha256: ", "checksum "),
    ),
    (
        None,
        (
            "2019-08-19",
            "19.08.2019",
            "19/08/1999",
            "2019-08-19 19:29:59",
            "19:29:59",
            "1999-2019",
        )
        + (
            "20190819",
            "9 999 999",
            "99.999.999",
            "9999999",
            "99999999",
            "169" + "9" * 7,
        )
        + (
            "9.9999999",
            "1999 2009 2019",
            "9 8 19 9 29 99 9",
            "899.899.899.899",
            "9999999.99",
        )
        + (
            "9" * 24,
            "89 19 89 89 89",
            "19 89 89 89 19 89",
            "199 899 19 89",
            "8 8 19 89 899 8999",
        ),
        (*_PLAIN, "total ", "about ", "$", "since "),
    ),
    (
        None,
        ("~~~~~@9.9.19", "~~~~@~~~~~~", "~~~~_~~~~~~_~~~~_v9", "~~~~/~~~~~~/2019/~~~~")
        + (
            "!!99!!!!9999",
            "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
            "~~~~-~~~~~~-~~~-2019",
        )
        + ("~~~~~~~~~~~~~~~~99",),
        (*_PLAIN, "install ", "see "),
    ),
    (
        None,
        (
            "<><!><<><!><><<!><<",
            "!><<><99!><<><><!9!><<>",
            "><<9!>!><>99!<<><><",
            "-" * 20,
        )
        + (
            "<><<><><<><><<><><",
            "!><<><><<>><<><<><",
            "<><<><_<><<_<><><",
            "!!!!_!!!!!_!!!!!!",
        )
        + (
            "~>~999!~>~~!>~~>~",
            "!~~>9!!>~~>~!~>~~!9",
            "~~~!>!~>~~99!>~~",
            "!~~9!>~!~>~99!>~~>~",
        ),
        (*_PLAIN, "class ", "call ", "the "),
    ),
    (
        None,
        (
            "com/<><</99/<><<><><-9",
            "org/<><<><</<><<><>/<><9",
            "net/v9/<><<><</9999/<><<",
        ),
        ("https://www.example.", "see example.", "http://docs.example."),
    ),
]
# PII values are annotated as {kind|value}.
_ANNOTATED_SENTENCES = """
Questions go to {email|press.office@riverside-museum.example.org} on weekdays.
She gave it as {email|marta(at)example(dot)net} to keep the robots away.
Pin the package as lodash@4.17.21 before you deploy.
The router answered from {ip|192.0.2.44} within a second.
Traffic came from {ip|2001:db8:85a3::8a2e:370:7334} all night.
Upgrade the firmware to version 10.4.2.118 first.
The meeting runs 09:30:00 to 11:45:00 in the small hall.
He typed his Visa {card|4539 1488 0343 6468} into the wrong box.
The parcel has tracking no. 9400111202555842 and left today.
The second edition has ISBN 978-0-306-40615-7 on its back.
Ring the front desk on {phone|(415) 555-0132} after nine.
My mobile is {phone|07700 900461}, but I rarely pick up.
Téléphone : {phone|01 99 00 12 34} du lundi au vendredi.
The winning numbers were 14 22 37 41 48 this week.
Temperatures of 18 21 25 24 19 17 were logged that day.
The bridge cost 12 400 000 crowns to build.
The war lasted 1618-1648 and ruined the land.
His social security number, {ssn|078-05-1120}, was printed on the sample.
Part 482-19-7730 fits both older pumps.
Wire the deposit to {iban|GB82 WEST 1234 5698 7654 32} by Friday.
Set the password to {secret|vKqTzRwmXbLpHdNcYsGe} and restart.
Authorization: Bearer {secret|Zm9yIHRoZSB0ZXN0IG9ubHkx7Qp2}
The export reads API_KEY={secret|4fT9xLq27ZbWm0PcR8yNh3Ka} from the shell.
Subclass AbstractSingletonProxyFactoryBean only if you must.
The helper parseIso8601DateTimeString returns a pair.
It is filed at https://example.org/archive/2018/annual-report_v3 for now.
Die Donaudampfschifffahrtsgesellschaft fährt wieder.
Set MAX_CONNECTIONS_PER_HOST in the settings.
The fix landed in revision 3c9a51e07bd24f6a8e1d5b7c0f2a4968d1e3b5a7 last May.
"""
_ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|(.*?)\}")
_VALUE_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", '" ', "!! ", "### ")
_PLACEHOLDER_PATTERN = re.compile(
    "[" + re.escape("".join(_PLACEHOLDER_ALPHABETS)) + "]"
)


def _generate_value(kind: str | None, template: str, rng: random.Random) -> str:
    """Generate a random value from a template.

    Only half of the card numbers get their Luhn check digit fixed, since mistyped ones are still PII.
    """
    value = _PLACEHOLDER_PATTERN.sub(
        lambda match: rng.choice(_PLACEHOLDER_ALPHABETS[match[0]]), template
    )
    if kind == "card" and rng.random() < 0.5:
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(re.sub(r"\D", "", card)))
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value


def generate_synthetic_examples(
    snippets: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, each with one generated value inserted into a snippet.

    Digits and ``@`` are stripped from the snippets to avoid introducing unlabelled PII.
    """
    rng = random.Random(seed)
    contexts = [re.sub(r"[0-9@]", "", snippet).split() for snippet in snippets] or [[]]
    weights = [len(templates) + 3 for _, templates, _ in _VALUE_TEMPLATES]
    for kind, templates, prefixes in rng.choices(_VALUE_TEMPLATES, weights, k=count):
        context = rng.choice(contexts)
        insert_idx = rng.randint(0, len(context))
        left_context = " ".join([*context[:insert_idx], rng.choice(prefixes)])
        value = _generate_value(kind, rng.choice(templates), rng)
        text = (
            left_context
            + value
            + rng.choice(_VALUE_SUFFIXES)
            + " ".join(context[insert_idx:])
        )
        yield text, (
            [Span(kind, len(left_context), len(left_context) + len(value))]
            if kind
            else []
        )


def parse_annotated_examples(
    sentences: str = _ANNOTATED_SENTENCES,
) -> Iterator[Example]:
    """Parse one example per line. Each line may contain at most one ``{kind|value}`` annotation."""
    for line in sentences.strip().splitlines():
        spans = [
            Span(m[1], m.start(), m.start() + len(m[2]))
            for m in _ANNOTATION_PATTERN.finditer(line)
        ]
        yield _ANNOTATION_PATTERN.sub(r"\2", line), spans
