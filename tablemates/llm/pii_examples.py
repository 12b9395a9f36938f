"""Training examples for unlabelled corpora, generated by injecting synthetic PII into corpus excerpts.

The values include formats that the regex patterns miss, such as ``name [at] host [dot] org``, national phone
numbers and IPv6. Non-PII look-alikes are injected as hard negatives. All values are randomly generated.
"""

import random
import re
import string
from collections.abc import Sequence

from tablemates.llm.pii_patterns import Span

# Placeholders: 9 is any digit, 1 a non-zero digit, h a hex digit, o an octet (0-255) and w a word.
VALUE_FORMATS = {
    "email": (
        "w@w.T",
        "w.w@w.T",
        "w_w@w-w.T",
        "w99@w.T",
        "w.99@w9.w.T",
        "w.9@w.w.T",
        "w+w@w.w.T",
        "w-w9@w99.T",
    ),
    "ip": (
        "o.o.o.o",
        "o.o.o.o",
        "10.9.o.o",
        "o[.]o[.]o[.]o",
        "hhhh:hhh:hhhh:hh:hhhh:hhhh:hhh:hhhh",
        "hhhh:hhh::hhh:hhhh",
    ),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+1 (999) 999-9999",
        "+19 99 9999 9999",
        "+1999999999",
        "+19 199 9999999",
        "+1-199-999-9999",
        "(199) 999-9999",
        "199-999-9999",
        "199.999.9999",
        "019 9999 9999",
        "01 99 99 99 99",
    ),
}
NON_PII_FORMATS = (
    "1",
    "19",
    "199",
    "1999",
    "19999",
    "1999999",
    "1.",
    "1.9",
    "1.9.",
    "1.99.9",
    "19.99",
    "1,999",
    "1,999,999.99",
    "19%",
    "$199",
    "1999-99-99",
    "19/99/1999",
    "19.99.1999",
    "19:99",
    "19:99:99",
    "1999-1999",
    "(1999)",
    "[19]",
    "#1999",
    "+19",
    "@w",
    "w.T",
    "w.w",
    "w-w",
    "w_w",
    "w9",
    "w 1.9.",
    "w-w 1.9.",
    "w://w.T/w/199",
    "w=199",
    "w(w)",
    "w (w)",
    "w [w]",
    'w = "' + "h" * 40 + '"',
    "h" * 40,
    "h" * 32,
    "h" * 12,
    "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
)
# Values for the T placeholder.
DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk", "info")
# Plain and obfuscated forms of the @ and the dots in an email address.
EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
    ("[at]", "."),
    (" (at) ", "."),
)
TRAILING_PUNCTUATION = (
    "",
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    "?",
    "!!",
    ")",
    '"',
    "###",
    "***",
    "%%%",
    "$$$",
    "&&&",
)
COMMON_WORDS = "the of and to in at is for on with by from or call mail write example version number page".split()
# Probability of appending another value to the same text.
NEIGHBOUR_SHARE = 0.4
_PLACEHOLDER_CHOICES = {
    "9": string.digits,
    "1": "123456789",
    "h": "0123456789abcdef",
    "o": range(256),
    "T": DOMAIN_SUFFIXES,
}


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts with labelled spans, skipping excerpts that may already contain PII."""
    rng = random.Random(seed)
    contexts = [
        excerpt.split(" ") for excerpt in excerpts if not re.search("[0-9@]", excerpt)
    ] + [COMMON_WORDS]
    words = [
        word
        for context in contexts
        for word in context
        if re.fullmatch("[A-Za-z]{1,14}", word)
    ]
    examples = []
    for _ in range(count):
        text, spans = _generate_example(contexts, words, rng)
        # Without multi-value examples, the model carries the first value's label over to the second.
        while rng.random() < NEIGHBOUR_SHARE:
            (next_text, next_spans), offset = (
                _generate_example(contexts, words, rng),
                len(text) + 1,
            )
            spans += [
                Span(kind, start + offset, end + offset)
                for kind, start, end in next_spans
            ]
            text += " " + next_text
        examples.append((text, spans))
    return examples


def _generate_example(
    contexts: Sequence[list[str]], words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    kind = rng.choice([*VALUE_FORMATS, None, None, None, None])
    value = _fill_template(
        rng.choice(VALUE_FORMATS.get(kind, NON_PII_FORMATS)), words, rng
    )
    if kind == "email":
        at, dot = rng.choice(EMAIL_SEPARATORS)
        name, host = value.split("@")
        value = name + at + host.replace(".", dot)
    context = (
        rng.choice(contexts) if rng.random() < 0.9 else rng.sample(COMMON_WORDS, 8)
    )
    context = context[: rng.choice([2, 4, 8, len(context)])]
    context = (
        [word + rng.choice(TRAILING_PUNCTUATION) for word in context]
        if rng.random() < 0.2
        else context
    )
    insert_at = rng.randint(0, len(context))
    prefix = "".join(f"{word} " for word in context[:insert_at]) + rng.choice(
        ["", "", "", "", "", "", "(", '"', "<"]
    )
    text = " ".join(
        [prefix + value + rng.choice(TRAILING_PUNCTUATION), *context[insert_at:]]
    )
    return text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def sample_word() -> str:
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(
            [
                rng.choice(words),
                rng.choice(words),
                rng.choice(COMMON_WORDS),
                random_word,
            ]
        )

    return "".join(
        (
            sample_word()
            if char == "w"
            else str(rng.choice(_PLACEHOLDER_CHOICES.get(char, char)))
        )
        for char in template
    )
