"""Generate labelled training data without manual annotation by mixing synthetic PII with words from a corpus.

The templates include formats that the regex patterns miss, and hard negatives that must not be tagged.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from roomnights.llm.span_tagger import Example, Span

# Template placeholders: # is a digit, ~ a number up to 255, ^ a hexadecimal digit, N a name and T a top-level domain.
PII_TEMPLATES = {
    "email": [
        *[
            "N@N.T",
            "N.N@N.T",
            "N.##@N#.N.T",
            "N_N##@N-N.T",
            "N+N@N.T",
            "N @ N.T",
            "Né.N@N.T",
            "NüN@N.T",
        ],
        *[
            "N [at] N [dot] T",
            "N.N [at] N.T",
            "N(at)N(dot)T",
            "N[at]N[dot]T",
            "N## (at) N.T",
            "N@N[.]T",
        ],
    ],
    "ip": [
        "~.~.~.~",
        "~.~.~.~",
        "~[.]~[.]~[.]~",
        "^^^^:^^^:^^^^::^^^:^^^^",
        "^^^^:^^^^:^:^^:^^^^:^^^:^:^^^^",
    ],
    "card": [
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ],
    "phone": [
        *[
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+############",
            "+## # ## ## ## ##",
            "+## ###/#######",
        ],
        *[
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
            "0###/#######",
        ],
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "######",
        "#.#",
        "#.##.#",
        "##%",
        "$#,###.##",
        "#,###,###",
        "(####)",
        "[##]",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "N-####",
        "+##",
        "N.T",
        "@N",
        "(N)",
        "[N]",
    ],
    *[
        "N_N",
        "N: N",
        "https://N.T/N",
        "^^^^^^^^-^^^^-^^^^",
        '= "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^"',
    ],
]
_TOP_LEVEL_DOMAINS = ["com", "org", "net", "de", "fr", "es", "io", "co.uk"]
_SEPARATORS = [" "] * 12 + [
    ", ",
    ". ",
    ".\n",
    "\n",
    ": ",
    "; ",
    "! ",
    "!! ",
    " | ",
    "** ",
    "## ",
]


def generate_synthetic_examples(
    context_words: Sequence[str], n_examples: int, max_length: int = 80, seed: int = 0
) -> list[Example]:
    """Generate ``n_examples`` labelled texts of at most ``max_length`` characters.

    Random names replace some context words, or all of them if ``context_words`` is empty.
    """
    random = Random(seed)
    return [
        _generate_example(context_words, max_length, random) for _ in range(n_examples)
    ]


def fill_template(template: str, random: Random) -> str:
    def replace_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "#":
                return random.choice(string.digits)
            case "~":
                return str(random.randrange(random.choice([10, 256, 256])))
            case "^":
                return random.choice("0123456789abcdef")
            case "T":
                return random.choice(_TOP_LEVEL_DOMAINS)
        name = "".join(random.choices(string.ascii_lowercase, k=random.randint(2, 9)))
        return random.choices([name, name.capitalize(), name.upper()], [10, 2, 1])[0]

    return re.sub("[#~^NT]", replace_placeholder, template)


def _generate_example(
    context_words: Sequence[str], max_length: int, random: Random
) -> Example:
    text, spans = "", []
    while True:
        kind = random.choice(list(PII_TEMPLATES)) if random.random() < 0.25 else None
        if kind or random.random() < 0.25:
            segment = fill_template(
                random.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
                random,
            )
        else:
            segment = (
                random.choice(context_words)
                if random.randrange(len(context_words) + 500) < len(context_words)
                else fill_template("N", random)
            )
        if len(text) + len(segment) > max_length:
            return Example(text[:max_length], spans)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += segment + random.choice(_SEPARATORS)
