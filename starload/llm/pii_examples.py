"""Weak supervision for unlabelled corpora: synthetic PII values inserted into real text."""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.corpus import text_or_empty
from starload.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PII_KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Template placeholders: # is a digit, N a digit from 2 to 9, B a byte, H four hex digits, W a word,
# and D, M and Y are a day, a month and a year.
_PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W##@W.W.org",
            "W [at] W [dot] com",
            "W(at)W(dot)net",
            "W[at]W.org",
        ),
        *(
            "W at W dot com",
            "W dot W at W dot org",
            "W @ W.com",
            "W.## at W dot W dot com",
        ),
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "2001:H:H:H:H:H:H:H", "2001:H::H:H", "fe80::H:H:H:H"),
    "card": (
        *(
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "4###.####.####.####",
        ),
        *(
            "37#############",
            "34## ###### #####",
            "6011############",
            "5###############",
        ),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "N## N## ####",
            "(N##)N##-####",
        ),
        *("0N# #### ####", "0N ## ## ## ##", "0N##/#######"),
    ),
    "ssn": ("1##-N#-N###", "5##-1#-1###", "0N#-N#-N###", "4## N# N###"),
    "iban": (
        "de00 #### #### #### #### ##",
        "es00####################",
        "gb00bank##############",
    ),
    "birth_date": (),
}
# Templates that count as PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("N##N######",),
    "ssn": ("1##N#N###", "5##1#1###"),
    "birth_date": ("D/M/Y", "Y-M-D", "D.M.Y", "M/D/Y"),
}
_NON_PII_TEMPLATES = (
    *(
        "#.#.#.#.#",
        "9##.B.7##.B",
        "##:##:##",
        "978-#-###-#####-#",
        "#########",
        "#############",
    ),
    *(
        "HHHHHHHHHH",
        "H#########aH",
        "H-H-####-####-HHH",
        "W at W.W",
        "W at W.com",
        "0#.##",
    ),
    *(
        "0# ##",
        "19## 19## 20##",
        "###-###-####-###",
        "a##########",
        "#### #### #### #### ####",
    ),
)
_SURROUNDING_CHARS = 240


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 12_000, max_excerpts: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate training rows for :func:`starload.llm.pii.fit_pii_model`.

    Returns ``num_examples`` rows of ``text`` and ground-truth ``spans``. Each row uses one of at
    most ``max_excerpts`` corpus excerpts, stripped of digits and ``@`` signs, with one synthetic
    value inserted: either PII or a hard negative that resembles it.
    """
    texts = docs.select(text_or_empty().alias("text"))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(max(texts.count(), 1)))
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - _SURROUNDING_CHARS, F.lit(1))
        )
        + 1
    )
    excerpt = F.regexp_replace(
        F.substr("text", start, F.lit(_SURROUNDING_CHARS)), "[0-9@]", ""
    )
    sampled = (
        texts.filter(sample_key < max_excerpts)
        .select(sample_key.alias("lot"), excerpt.alias("text"))
        .distinct()
    )
    excerpt_rows = sampled.orderBy("lot", "text").limit(max_excerpts).collect()
    contexts = [text.split() for _, text in excerpt_rows] or [[]]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        row_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        for batch in batches:
            rngs = (Random(f"{seed}:{row_id}") for row_id in batch["id"].to_pylist())
            rows = [_generate_example(rng.choice(contexts), rng) for rng in rngs]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    return docs.sparkSession.range(num_examples).mapInArrow(generate_batches, schema)


def _generate_example(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    kind, value, keyword, is_pii = _generate_value(rng)
    insert_at = rng.randint(0, len(words))
    keyword_phrase = (
        keyword + rng.choice((" ", ": ", " is ", " number ", " no. ", " me on "))
        if keyword
        else ""
    )
    noise_digits = (
        _fill_template("## ", rng) if rng.random() < 0.1 and not keyword else ""
    )
    prefix = " ".join([*words[:insert_at], keyword_phrase + noise_digits])
    separator = rng.choice(
        (" ", " ", " ", ". ", ", ", "\n", _fill_template(" ## ", rng))
    )
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
    return prefix + value + separator + " ".join(words[insert_at:]), spans


def _generate_value(rng: Random) -> tuple[str, str, str, bool]:
    """Return a random ``(kind, value, keyword, is_pii)``. The context keyword may be empty."""
    kind, draw = rng.choice(PII_KINDS), rng.random()
    pii_keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS)
    keyword = rng.choice(("", "", pii_keyword, non_pii_keyword))
    if draw < 0.25:
        negative_keyword = "" if keyword == pii_keyword else keyword
        return (
            kind,
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
            negative_keyword,
            False,
        )
    if kind in _AMBIGUOUS_TEMPLATES and (draw < 0.5 or not _PII_TEMPLATES[kind]):
        return (
            kind,
            _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng),
            keyword,
            keyword == pii_keyword,
        )
    value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    if kind in ("card", "iban"):
        checksum_error = rng.randint(1, 9) if draw < 0.55 else 0
        return (
            kind,
            _with_checksum(kind, value.upper(), checksum_error),
            keyword,
            not checksum_error,
        )
    return kind, value, keyword, kind == "email" or keyword != non_pii_keyword


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: str(rng.randint(0, 9)),
        "N": lambda: str(rng.randint(2, 9)),
        "B": lambda: str(rng.randint(1, 254)),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "D": lambda: f"{rng.randint(1, 28):02}",
        "M": lambda: f"{rng.randint(1, 12):02}",
        "Y": lambda: str(rng.randint(1930, 2020)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_checksum(kind: str, value: str, checksum_error: int) -> str:
    alphanumeric = "".join(filter(str.isalnum, value))
    if kind == "card":
        return f"{value[:-1]}{(checksum_error - luhn_remainder(alphanumeric[:-1] + '0')) % 10}"
    return f"{value[:2]}{(98 - iban_remainder(alphanumeric) + checksum_error) % 97:02}{value[4:]}"
