"""Generate training data for the PII tagger by injecting synthetic values into ordinary text.

Each value appears once in a template that identifies its kind, and is repeated elsewhere without that context. Negative
examples have the same format and are also repeated, but nothing identifies them as PII. Only the skip edges can tell
the repeated mentions apart, so the tagger learns to rely on them. All values are random, not real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from postvigil.llm.pii_patterns import Span, passes_luhn

# Context templates for each kind of PII, in English, German, French and Spanish.
PII_TEMPLATES = {
    "name": (
        "my name is {}",
        "My name is {}.",
        "Dear {},",
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Name: {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ),
    "phone": (
        "call {}",
        "phone: {}",
        "Phone {}",
        "Tel. {}",
        "mobile {}",
        "Telefon {}",
        "téléphone {}",
        "teléfono {}",
    ),
    "secret": (
        'api_key = "{}"',
        "API_KEY={}",
        'token = "{}"',
        "token: {}",
        'secret = "{}"',
        'password = "{}"',
        "password: {}",
        "Bearer {}",
        "Passwort: {}",
        "contraseña: {}",
    ),
}

# Context templates for non-PII values with the same format.
NEGATIVE_TEMPLATES = {
    "name": (
        "{}",
        "{}",
        "{}.",
        "{},",
        "the {}",
        "in {}",
        "it is {}",
        "Chapter: {}",
        "etc. {}",
        "however, {}",
    ),
    "phone": ("{}", "order {}", "invoice: {}", "No. {}", "part {}"),
    "secret": ("{}", "commit {}", "checksum: {}", 'version = "{}"', "id={}"),
}

PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "### ### ####",
    "###.###.####",
    "0### #######",
    "0## #### ####",
)
NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#.#",
    "#,###",
    "## ##",
    "## ###",
    "##:##",
    "####-##-##",
    "#.##.#",
    "###.###.###.9##",
)

# Approximate number of characters of source text per injected value.
CHARS_PER_VALUE = 150


class Phrase(NamedTuple):
    """A ``value`` and its template, ``frame``. ``kind`` is the PII kind, or None for a negative example."""

    kind: str | None
    value: str
    frame: str = "{}"


def inject_synthetic_pii(
    text: str, spans: Sequence[Span], chance: random.Random
) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between words. Return the new text with the shifted ``spans`` and the injected spans."""
    reserved = {pos for span in spans for pos in range(span.start - 1, span.end + 1)}
    insert_positions = [
        0,
        *(
            match.end()
            for match in re.finditer(r"\s", text)
            if match.start() not in reserved
        ),
    ]
    phrases = [
        phrase
        for _ in range(len(text) // CHARS_PER_VALUE + 1)
        for phrase in chance.choice(_PHRASE_GENERATORS)(chance)
    ]
    events = [(chance.choice(insert_positions), 0, phrase) for phrase in phrases] + [
        (span.start, 1, span) for span in spans
    ]
    parts, output_spans, cursor, shift = [], [], 0, 0
    for pos, _, event in sorted(events, key=lambda event: event[:2]):
        if isinstance(event, Span):
            output_spans.append(
                Span(event.kind, event.start + shift, event.end + shift)
            )
            continue
        if event.kind:
            start = pos + shift + event.frame.index("{}")
            output_spans.append(Span(event.kind, start, start + len(event.value)))
        rendered = event.frame.format(event.value) + chance.choice(
            (" ", " ", " ", " ", ", ", ". ", "\n")
        )
        parts += [text[cursor:pos], rendered]
        cursor, shift = pos, shift + len(rendered)
    return "".join([*parts, text[cursor:]]), output_spans


def _random_word(chance: random.Random) -> str:
    return "".join(chance.choices(string.ascii_lowercase, k=chance.randint(3, 11)))


def _random_number(fmt: str, chance: random.Random) -> str:
    return re.sub("#", lambda _: chance.choice(string.digits), fmt)


def _build_mentions(
    kind: str, value: str, variants: Sequence[str], chance: random.Random
) -> list[Phrase]:
    """Build a templated mention of ``value`` and up to three bare mentions sampled from ``variants``.

    With probability 0.5, all of them are negative examples.
    """
    label, templates = chance.choice(
        [(kind, PII_TEMPLATES), (None, NEGATIVE_TEMPLATES)]
    )
    mentions = chance.choices(variants, k=chance.randint(0, 3))
    return [
        Phrase(label, value, chance.choice(templates[kind])),
        *(Phrase(label, mention) for mention in mentions),
    ]


def _generate_person(chance: random.Random) -> list[Phrase]:
    names = [_random_word(chance).title() for _ in range(chance.randint(1, 2))]
    return _build_mentions(
        "name", " ".join(names), [" ".join(names), *names, f"{names[-1]}s"], chance
    )


def _generate_phone(chance: random.Random) -> list[Phrase]:
    number = _random_number(chance.choice(PHONE_FORMATS), chance)
    if chance.random() < 0.3:
        return [
            Phrase("phone", f"+{chance.randint(1, 99)} {number}"),
            Phrase("phone", number),
        ]
    return _build_mentions("phone", number, [number], chance)


def _generate_secret(chance: random.Random) -> list[Phrase]:
    alphabet = chance.choice(
        ("0123456789abcdef", string.ascii_letters + 2 * string.digits)
    )
    value = "".join(chance.choices(alphabet, k=chance.randint(10, 48)))
    return _build_mentions("secret", value, [value], chance)


def _generate_email(chance: random.Random) -> list[Phrase]:
    first, last, host = (_random_word(chance) for _ in range(3))
    at, dot = chance.choice(
        [("@", "."), ("@", "."), (" [at] ", " [dot] "), ("(at)", ".")]
    )
    address = Phrase(
        "email",
        f"{chance.choice([f'{first}.{last}', last])}{at}{host}{dot}{_random_word(chance)[:3]}",
    )
    return [address, *[Phrase("name", last.title())] * chance.randint(0, 1)]


def _generate_card(chance: random.Random) -> list[Phrase]:
    payload, is_valid = _random_number("#" * 15, chance), chance.random() < 0.5
    digits = next(
        payload + digit
        for digit in string.digits
        if passes_luhn(payload + digit) == is_valid
    )
    kind = "card" if is_valid else None
    formatted = chance.choice(("", " ", "-")).join(re.findall("....", digits))
    return [
        Phrase(kind, formatted),
        *[Phrase(kind, digits[-4:])] * chance.randint(0, 2),
    ]


def _generate_ip(chance: random.Random) -> list[Phrase]:
    if chance.random() < 0.5:
        return [Phrase("ip", ".".join(str(chance.randrange(256)) for _ in range(4)))]
    return [
        Phrase(
            "ip",
            ":".join(
                f"{chance.getrandbits(chance.choice((4, 12, 16, 16))):x}"
                for _ in range(8)
            ),
        )
    ]


def _generate_plain_number(chance: random.Random) -> list[Phrase]:
    numbers = [
        Phrase(None, _random_number(fmt, chance))
        for fmt in ("####", chance.choice(NUMBER_FORMATS))
    ]
    return chance.choices(numbers, k=chance.randint(2, 4))


def _generate_heading(chance: random.Random) -> list[Phrase]:
    words = [_random_word(chance).title() for _ in range(chance.randint(1, 4))]
    return [
        Phrase(
            None,
            chance.choice((" ", " ", ", ", ". ")).join(
                chance.choices(words, k=chance.randint(2, 8))
            ),
        )
    ]


_PHRASE_GENERATORS = (
    _generate_person,
    _generate_person,
    _generate_person,
    _generate_phone,
    _generate_phone,
    _generate_secret,
    _generate_secret,
    _generate_email,
    _generate_card,
    _generate_ip,
    _generate_plain_number,
    _generate_heading,
)
