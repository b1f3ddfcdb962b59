"""Build labelled training examples for the PII tagger.

Real PII should be kept out of training sets, and most corpora have no annotations. So in addition to reading
annotated rows, this module generates synthetic examples by injecting random PII values and similar-looking non-PII
values into excerpts of the corpus to be redacted.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.span_tagger import TRAINING_WINDOW, Example, Span
from linernotes.llm.tables import bounded_sample, draw, sanitize_text

MAX_EXCERPTS = 2000
MAX_ANNOTATED_ROWS = 5000

# Placeholders: # is a digit, ~ one to three digits, ^ an uppercase letter, * a word and {name} a random string.
_PII_TEMPLATES = {
    "contact": (
        *(
            "*@*.{tld}",
            "*.*@*.{tld}",
            "*~@*.{tld}",
            "*.~@*#.*.{tld}",
            "*_*@*-*.{tld}",
            "*+*@*.*.{tld}",
        ),
        *(
            "* [at] * [dot] {tld}",
            "*(at)*.{tld}",
            "*.*[at]*.{tld}",
            "* (at) * (dot) {tld}",
        ),
    ),
    "number": (
        *(
            "+# (###) ###-####",
            "+~ ## #### ####",
            "+~-###-###-####",
            "+###########",
            "+## # ## ## ## ##",
        ),
        *("(###) ###-####", "###-###-####", "###.###.####", "###-##-####"),
        *("~.~.~.~", "###.~.###.~", "^^## #### #### #### #### ##"),
    ),
    "secret": ("{hex}", "{hex}", "{key}", "sk_{key}", "{short}", "{short}"),
}
_SECRET_CONTEXTS = (
    *(('token = "', '"'), ('api_key = "', '"'), ("secret: ", ""), ("Bearer ", "")),
    *(("password='", "'"), ("password=", ""), ('password = "', '"')),
)
# Keys that are recognizable by format alone, without surrounding context.
_BARE_SECRET_TEMPLATES = (
    "AKIA{caps}",
    "AKIA" + "^" * 16,
    "^^^^{caps}",
    "sk_{key}",
    "ghp_{key}",
)
# Pattern matching detects card numbers with a valid checksum. Other long numbers are PII only after a context keyword.
_LONG_NUMBER_TEMPLATES = (
    "#" * 13,
    "#" * 15,
    "#" * 16,
    "#" * 16,
    "#" * 19,
    "#### #### #### ####",
    "####-####-####-####",
)
_NUMBER_CONTEXTS = ("card ", "card: ", "account ", "account: ")
_NON_PII_TEMPLATES = (
    *(
        "~",
        "~",
        "####",
        "#####",
        "######",
        "~,###",
        "~,###,###",
        "~.#",
        "~.##",
        "$~.##",
        "~%",
        "(~)",
        "[~]",
        "~th",
    ),
    *(
        "~, ~, ~",
        "~ ~",
        "~-~",
        "####-####",
        "(####)",
        "####-##-##",
        "##.##.####",
        "#/##/####",
        "##:##",
        "##:##:##",
    ),
    *(
        "version #.#.",
        "v#.~.#",
        "^^ ^^-^^ #.#.",
        "^^^-#.#",
        "*#",
        "*-~",
        "* @ ~",
        "* at *",
        "+~",
        "~ + ~ = ~",
    ),
    *(
        "*.{tld}",
        "www.*.{tld}",
        "https://*.*.{tld}/*/####",
        "*.*",
        "*_*",
        "*-*",
        "****",
        '* = "*"',
        "* [*]",
        "(*)",
    ),
    *(
        "####-##-##T##:##:##Z",
        "####-##-##T##:##:##.###+##:##",
        "####-##-## ##:##:##",
        "########T######Z",
    ),
    *(
        "#.##############",
        "~.######",
        "#.####################",
        "-~.####, ~.####",
        "#.###e-##",
    ),
    *(
        "#### ####",
        "#### #### ####",
        "#### #### #### #### #### ####",
        "####, ####, ####",
    ),
    *(
        "^^#",
        "^###",
        "^#^",
        "^^v#",
        "#^",
        "{letters}##_##",
        "{letters}_~",
        "{letters}~",
        "{short}",
        "*='{short}'",
    ),
    *(
        "{letters}=~",
        "*=~",
        "* = ~",
        "*: ~",
        "{letters}='{letters}#'",
        '{letters} = "*#"',
    ),
)
# These ISBN formats closely resemble PII numbers, so the tagger needs many examples to distinguish them.
_HARD_NEGATIVE_TEMPLATES = (
    "###-#-##-######-#",
    "###-#-###-#####-#",
    "#-###-#####-#",
    "#-##-######-#",
    "#-####-####-X",
)
_NON_PII_CONTEXTS = (
    "",
    "",
    "* ",
    "*: ",
    "ISBN ",
    "ISBN ",
    "order ",
    "Order ",
    "id ",
    "No. ",
)
_TLDS = ("com", "org", "net", "edu", "de", "fr", "io", "co.uk")
_EXCERPT_CHARACTERS = 600


def collect_annotated_examples(
    annotated_docs: DataFrame, max_rows: int = MAX_ANNOTATED_ROWS
) -> list[Example]:
    """Collect up to `max_rows` examples from (text, spans: array of kind, start, end) rows, dropping invalid spans."""
    text = sanitize_text("text")

    def is_valid_span(span):
        return (
            F.isnotnull(span.kind)
            & span.start.between(0, span.end - 1)
            & (span.end <= F.length(text))
        )

    sample = bounded_sample(
        annotated_docs.select(
            text.alias("text"), F.filter("spans", is_valid_span).alias("spans")
        ),
        max_rows,
    )
    return [
        Example(text, [Span(s.kind, s.start, s.end) for s in spans or []])
        for text, spans in sample.collect()
    ]


def build_synthetic_examples(
    docs: DataFrame,
    num_examples: int = 12_000,
    max_excerpts: int = MAX_EXCERPTS,
    seed: int = 0,
) -> list[Example]:
    """Build `num_examples` examples from up to `max_excerpts` excerpts of `text`, sampled at random offsets."""
    start = (
        F.pmod(
            draw(seed, "text"),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    excerpts = docs.select(
        sanitize_text(
            F.substr("text", start.cast("int"), F.lit(_EXCERPT_CHARACTERS))
        ).alias("text")
    )
    return inject_synthetic_pii(
        [row.text for row in bounded_sample(excerpts, max_excerpts, seed).collect()],
        num_examples,
        seed,
    )


def inject_synthetic_pii(
    excerpts: list[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples from `excerpts`, injecting a synthetic PII value into about half of them.

    Words containing a digit or @ are dropped because they may be real PII.
    """
    rng = Random(seed)
    word_lists = [
        [word for word in text.split() if not re.search(r"[\d@]", word)]
        for text in excerpts
    ]
    word_lists = [words for words in word_lists if words]
    word_lists += [_random_words(rng) for _ in range(20 + len(word_lists) // 5)]
    return [_generate_example(rng.choice(word_lists), rng) for _ in range(num_examples)]


def _generate_example(words: list[str], rng: Random) -> Example:
    before = _sample_filler_text(words, rng)
    after = _sample_filler_text(words, rng)
    length = rng.choice([TRAINING_WINDOW] * 4 + [rng.randrange(TRAINING_WINDOW)])
    if rng.random() < 0.5:
        if rng.random() < 0.4:
            hard_negative = rng.choice(_NON_PII_CONTEXTS) + rng.choice(
                _HARD_NEGATIVE_TEMPLATES + _LONG_NUMBER_TEMPLATES
            )
            before = f"{before[: rng.randrange(TRAINING_WINDOW // 2)]} {_fill_template(hard_negative, words, rng)}"
        text, spans = (before + " " + after)[:length], []
    else:
        kind = rng.choice(list(_PII_TEMPLATES))
        templates = _PII_TEMPLATES[kind]
        contexts = [("", "")] * 8 + ["<>", "()", '""']
        if kind == "secret":
            templates, contexts = (
                (_BARE_SECRET_TEMPLATES, contexts)
                if rng.random() < 0.25
                else (templates, _SECRET_CONTEXTS)
            )
        elif kind == "number" and rng.random() < 0.2:
            templates = _LONG_NUMBER_TEMPLATES
            contexts = [(keyword, "") for keyword in _NUMBER_CONTEXTS]
        value, (prefix, suffix) = _fill_template(
            rng.choice(templates), words, rng
        ), rng.choice(contexts)
        suffix += rng.choice(
            ["", "", "", ".", ",", rng.choice(string.punctuation) * rng.randint(1, 3)]
        )
        max_context = max(length - len(value), 0)
        left_context = f"{before} {prefix}"[::-1][
            : rng.randint(min(len(prefix), max_context), max_context)
        ][::-1]
        text = f"{left_context}{value}{suffix} {after}"[
            : max(length, len(left_context) + len(value))
        ]
        spans = [Span(kind, len(left_context), len(left_context) + len(value))]
    use_uppercase = rng.random() < 0.08 and len(text.upper()) == len(text)
    return Example(text.upper() if use_uppercase else text, spans)


def _sample_filler_text(words: list[str], rng: Random) -> str:
    start = rng.randrange(len(words))
    filler_words = (words[start:] + words[:start])[:16]
    for _ in range(rng.choice([0, 1, 3, 6])):
        filler_words.insert(
            rng.randint(0, len(filler_words)),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), words, rng),
        )
    return " ".join(filler_words)


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    generators = {
        "#": lambda: random_string(string.digits, 1),
        "~": lambda: random_string(string.digits, 1, 2, 3),
        "^": lambda: random_string(string.ascii_uppercase, 1),
        "*": lambda: re.sub(r"\W", "", rng.choice(words))[:14].lower()
        or random_string(string.ascii_lowercase, 3, 5, 7),
        "{tld}": lambda: rng.choice(_TLDS),
        "{hex}": lambda: random_string("0123456789abcdef", 16, 24, 32, 40, 48),
        "{short}": lambda: random_string("0123456789abcdef", 4, 6, 8)
        + random_string(string.digits, 1),
        "{letters}": lambda: random_string(string.ascii_lowercase, 1, 1, 2, 3),
        "{caps}": lambda: random_string(string.ascii_uppercase + "234567", 16),
        "{key}": lambda: random_string(
            string.ascii_letters + string.digits, 20, 28, 36
        ),
    }
    return re.sub(r"[#~^*]|\{\w+\}", lambda match: generators[match[0]](), template)


def _random_words(rng: Random) -> list[str]:
    """Generate random words to cover spellings, scripts and punctuation that the excerpts may lack."""
    alphabet = rng.choice(
        [string.ascii_lowercase + "aeiou" * 2] * 4 + ["abcdefé", "aeinrstäñç", "абв字"]
    )
    words = ("".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(60))
    punctuation = [""] * 100 + [*string.punctuation.replace("@", ""), *"—©”", "..."]
    return [
        rng.choice([word] * 5 + [word.title()]) + rng.choice(punctuation)
        for word in words
    ]
