"""Synthetic texts for the corpus tests, including deliberate edge cases."""

import random

from hypothesis import strategies as st

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SYLLABLES = "an be co da el fi go hu in jo ka lu me no pa ri so tu ve wo".split()


def prose(seed: object, n_words: int = 120) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  words",
    "a\x00b \x1c\x85 c\u00a0d \u2003e",
    "İstanbul STRASSE ǅ ÉÀ K ſ",
    "e\u0301 👩\u200d👩\u200d👧 \U0010ffff \ufeff 漢字かな",
    "it's we'll 'd ''s <|endoftext|> x<|endoftext|><|endoftext|>",
    "<s> ▁marked </s> <0x41>",
    "a" * 5_000,
    "ha " * 5_000,
    prose("long", 70_000),
]

_FRAGMENTS = [*"' 's 'll re é the in 7 ½ ! ▁".split(), " ", " ", "\n", "\u00a0"]
edge_case_text_strategy = st.lists(
    st.one_of(
        st.sampled_from([*_FRAGMENTS, "<|endoftext|>"]), st.characters(codec="utf-8")
    ),
    max_size=25,
).map("".join)
