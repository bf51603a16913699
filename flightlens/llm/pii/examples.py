"""Generate training examples for an unlabelled corpus by injecting synthetic PII into its passages."""

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.corpus import text_or_empty
from flightlens.llm.pii.patterns import Span
from flightlens.llm.pii.tagger import Example

# Template placeholders: # is a digit, N a number up to 255, H hex digits, W a word and T a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W[at]W.T",
        "W @ W.T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "###############",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "## ## ## ## ##",
        "+## ### ### ###",
        "####/#######",
    ),
}
# Hard negatives that resemble PII: dates, times, versions, amounts, identifiers, URLs and handles.
_NON_PII_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "#.#",
    "#.#.",
    "Version #.#.",
    "v#.N.#",
    "####",
    "#.",
    "N",
    "N N",
    "####-####",
    "$#,###.##",
    "#,###,###",
    "######",
    "N%",
    "#.#####",
    'W = "HHHHHHHHHH"',
    "HHHHHHHH",
    "W-##",
    "https://W.W.T/W/N",
    "W.T",
    "@W",
    "W(W)",
    "[N]",
    "W_W.W",
    "W: N",
    "(####)",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "co.uk", "io")
_CONTEXT_TEMPLATES = ("{}",) * 8 + (
    "{}.",
    "{},",
    "({})",
    "<{}>",
    '"{}"',
    "{}\n",
    "{}!!",
    "{} |",
    "{}***",
    "{}&&&",
    "{}%%%",
)
_NOISE_CHARACTERS = string.punctuation + "\t\r«»€©—… 中文я٣́\U0001f600"

_PASSAGE_CHARACTERS = 160
_POSSIBLE_PII_PATTERN = re.compile(r"@|[0-9](?:[^0-9]{0,3}[0-9]){3}")


def bootstrap_examples(
    documents: DataFrame, n_examples: int, seed: int = 42
) -> list[Example]:
    """Generate ``n_examples`` examples from a deterministic sample of short passages, one per distinct text."""
    text = text_or_empty()
    text_hash = F.xxhash64(text, F.lit(seed))
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length(text) - _PASSAGE_CHARACTERS, F.lit(1))
    )
    passages = documents.select(
        text_hash.alias("order"),
        F.substring(text, start, _PASSAGE_CHARACTERS).alias("passage"),
    )
    sample = passages.distinct().orderBy("order", "passage").limit(n_examples).collect()
    return generate_synthetic_examples(
        [row.passage for row in sample], n_examples, seed
    )


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 42
) -> list[Example]:
    """Insert synthetic PII and hard negatives between the words of PII-free passages."""
    rng = Random(seed)
    clean_passages = [
        passage for passage in passages if not _POSSIBLE_PII_PATTERN.search(passage)
    ]
    words = re.findall(r"[a-z]{2,12}", " ".join(clean_passages).lower())
    random_word_range = range(500 + len(words) // 4)
    words += [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in random_word_range
    ]
    clean_passages += [
        " ".join(rng.choices(words, k=20)).capitalize() + "." for _ in range(100)
    ]
    return [
        _build_synthetic_example(clean_passages[i % len(clean_passages)], words, rng)
        for i in range(n_examples)
    ]


def _build_synthetic_example(passage: str, words: list[str], rng: Random) -> Example:
    parts: list[tuple[str | None, str, str]] = [
        (None, word, "{}") for word in passage.split(" ")
    ]
    kind = rng.choice(list(_PII_TEMPLATES))
    for label, value in (
        (kind, _fill_template(rng.choice(_PII_TEMPLATES[kind]), words, rng)),
        (None, _fill_template(rng.choice(_NON_PII_TEMPLATES), words, rng)),
        (None, _fill_template(rng.choice(_NON_PII_TEMPLATES), words, rng)),
        (None, rng.choice(_NOISE_CHARACTERS) * rng.randint(1, 4)),
    ):
        cased_value = value.upper() if rng.random() < 0.08 else value
        parts.insert(
            rng.randint(0, len(parts)),
            (label, cased_value, rng.choice(_CONTEXT_TEMPLATES)),
        )
    text, spans = "", []
    for label, value, context in parts:
        start = len(text) + context.index("{}")
        spans += [Span(label, start, start + len(value))] if label else []
        text += context.replace("{}", value) + " "
    return Example(text[:-1], spans)


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
