"""Synthetic training data for the entity tagger, for use when no annotated corpus is available.

Fake names, secrets and account numbers are inserted into sentence templates and mixed with real
corpus lines. Additional mentions appear in random contexts, as do non-PII mentions such as places
and products, so the tagger must rely on skip edges to distinguish them.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from flatseat.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

# Common given names and surnames in English, French, German and Spanish text.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Anna Carlos Carmen Claire Daniel David Elena Emily Emma Hans James Jane Jean "
    "John José Julia Laura Linda Lucía Lukas Maria Marie Mary Michael Olivia Paul Peter Pierre "
    "Priya Robert Sarah Sophie Thomas Wei William"
).split()
_SURNAMES = (
    "Anderson Bernard Brown Chen Davis Dubois Dupont Fischer García Johnson Jones Khan López "
    "Martin Martínez Miller Moreau Müller Nguyen Patel Rodríguez Schmidt Schneider Smith Taylor "
    "Weber Williams Wilson"
).split()
_TITLES = "Mr. Mrs. Ms. Dr. Prof. Madame Monsieur Frau Herr Señor Señora".split()

# Positive templates, where the context identifies the entity kind of the slot.
_PII_TEMPLATES = {
    "name": (
        "My name is {full}.",
        "Hello, my name is {full} and I need help.",
        "Name: {full}",
        "Passenger: {full}",
        "Dear {given},",
        "Please contact {full} for details.",
        "The patient {full} was admitted.",
        "Our customer {full} wrote to us.",
        "Written by {full}",
        "Kind regards,\n{full}",
        "Sincerely, {full}",
        "Je m'appelle {full}.",
        "Mein Name ist {full}.",
        "Me llamo {full}.",
        *(
            f"{title} {{{slot}}} was there."
            for title in _TITLES
            for slot in ("surname", "full")
        ),
    ),
    "secret": (
        'token = "{secret}"',
        'api_key = "{secret}"',
        "secret = '{secret}'",
        "API_KEY={secret}",
        "password: {secret}",
        "The password is {secret}",
        "Authorization: Bearer {secret}",
        "Use the access key {secret} to log in.",
    ),
    "account": (
        "Account number: {account}",
        "My account is {account}.",
        "The passport number is {account}.",
        "Passport {account} was checked.",
        "IBAN {account}",
        "SSN: {account}",
        "Customer ID {account} is on hold.",
    ),
}
# Stop words that carry no signal about adjacent tokens.
_FUNCTION_WORDS = (
    "a and at by de der die el for from in is la of on that the to und was with"
).split()
# Hard negatives: templates with capitalised words, digits or trigger words, but no PII.
_NON_PII_TEMPLATES = (
    "The office in {thing} opened in {year}.",
    "{thing} {other} is a large firm.",
    "We flew from {thing} to {other} {thing} on Monday.",
    "Released under the {thing} {other} License, Version 2.0.",
    "Order {number} ships in March.",
    "The total is {number} units.",
    "The city is {thing} {other}. Das ist {thing}.",
    "Title: {thing} {other}",
    "See commit {digest} for the fix.",
    "The checksum is {digest}.",
    "The name is short. {thing} is not.",
    "Please contact support for details.",
    "The password is required. Your account is ready.",
    "Each token has a key. {thing} has none.",
    "The patient was admitted. {thing} is near.",
    "Dear all,",
    "{thing} {thing} {thing} {other} {other}",
    "{thing}. {other}. {loud}!! {loud} AND MORE!!",
    "{thing} | {other} | {loud}",
)
_SLOT_KINDS = {
    "full": "name",
    "given": "name",
    "surname": "name",
    "variant": "name",
    "secret": "secret",
    "account": "account",
}


def generate_synthetic_examples(
    corpus_lines: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield `count` labelled examples, using each corpus line at most once as non-PII text."""
    rng = random.Random(seed)
    for i in range(count):
        values = _generate_fake_values(rng)
        parts = [
            _fill_template(template, values) for template in _sample_sentences(rng)
        ]
        parts += [(line, []) for line in corpus_lines[i::count]]
        rng.shuffle(parts)
        text, spans = "", []
        for part, part_spans in parts:
            spans += [
                Span(kind, len(text) + start, len(text) + end)
                for kind, start, end in part_spans
            ]
            text += part + rng.choice("  \n" if part.endswith(".") else "\n")
        yield text, spans


def _sample_sentences(rng: random.Random) -> list[str]:
    def sample_mentions(*slots: str) -> list[str]:
        count = rng.choice([0, 0, 1, 1, 2, 3, 6])
        return [_generate_random_context(rng.choice(slots), rng) for _ in range(count)]

    sentences = [
        rng.choice(_NON_PII_TEMPLATES),
        *sample_mentions("thing"),
        *sample_mentions("other", "others"),
    ]
    sentences += sample_mentions(rng.choice(["digest", "number", "loud"]))
    kind = rng.choice(["name", "name", "name", "secret", "account", None])
    if kind:
        pii_template = rng.choice(_PII_TEMPLATES[kind])
        sentences.append(
            rng.choice(["", f"{_generate_fake_word(rng, 1, 3)} "]) + pii_template
        )
        slot = re.search(r"{(\w+)}", pii_template)[1]
        if slot == "full":
            slot = rng.choice(["given", "surname", "surname", "full"])
        variant_slots = ["variant"] if slot == "surname" and rng.random() < 0.3 else []
        sentences += sample_mentions(slot, *variant_slots)
    return sentences


def _generate_random_context(slot: str, rng: random.Random) -> str:
    long_word = _generate_fake_word(rng, 1, 9)
    short_word = _generate_fake_word(rng, 1, 3)
    fillers = (_FUNCTION_WORDS, [long_word], _FUNCTION_WORDS, [short_word])
    words = [*map(rng.choice, fillers), "{" + slot + "}"]
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


def _generate_fake_word(
    rng: random.Random, min_syllables: int, max_syllables: int
) -> str:
    return "".join(
        rng.choice("bcdfghjklmnprstvwz")
        + rng.choice("aeiou")
        + rng.choice(["", "", *"lnrs"])
        for _ in range(rng.randint(min_syllables, max_syllables))
    )


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def random_name() -> str:
        return _generate_fake_word(rng, 1, 4).capitalize()

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    hexadecimal = string.hexdigits[:16]
    alphanumeric = string.ascii_letters + string.digits * 2
    given, surname = (
        rng.choice(names) if rng.random() < 0.25 else random_name()
        for names in (_GIVEN_NAMES, _SURNAMES)
    )
    other = random_name()
    key_prefix = rng.choice(["", "sk-", "key_"])
    key = key_prefix + random_string(alphanumeric, 8, 40) + rng.choice(string.digits)
    dashed_number = "-".join(random_string(string.digits, 2, 4) for _ in range(3))
    return {
        "given": given,
        "surname": surname,
        "full": f"{given} {surname}",
        "variant": surname + "s" * (len(surname) > 4),
        "secret": rng.choice([random_string(hexadecimal, 24, 64), key, key.upper()]),
        "account": rng.choice(
            [
                random_string(string.ascii_uppercase, 0, 2)
                + random_string(string.digits, 7, 20),
                dashed_number,
            ]
        ),
        "thing": random_name(),
        "other": other,
        "others": other + "s",
        "loud": _generate_fake_word(rng, 1, 8).upper(),
        "year": str(rng.randint(1900, 2030)),
        "number": random_string(string.digits, 2, 20),
        "digest": random_string(hexadecimal, 7, 64),
    }


def _fill_template(template: str, values: dict[str, str]) -> Example:
    text, spans = "", []
    for literal, slot, _, _ in string.Formatter().parse(template):
        text += literal
        if slot in _SLOT_KINDS:
            spans.append(
                Span(_SLOT_KINDS[slot], len(text), len(text) + len(values[slot]))
            )
        text += values.get(slot, "")
    return text, spans
