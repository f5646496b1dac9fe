"""Small documents for the tests, odd ones among them; all text is made up."""

import random

PROSE = "The quick brown fox jumps over the lazy dog while seven wizards box with jugs of liquid"

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "Ünïcödé ÀÉ×÷ wörter, l'été fin　中文字 ende ▁mark",
    "tabs\tand  double  spaces \r\nlines more 's 'll don't x's",
    PROSE,
    PROSE,
    PROSE.upper() + "!!! " + PROSE,
    "1" * 3000 + " " + "a" * 5000 + "@" + "b" * 4000,
    "<s> </s> <|endoftext|> 😀👩‍👩‍👧 \x00 \x7f",
]


def documents(spark, extra=(), n_random=40, seed=3):
    """Rows of (doc_id, text, lang, TEXT_LENGTH) from the odd texts, ``extra`` and random prose."""
    rng = random.Random(seed)
    words = PROSE.split() + ["é", "ça", "42", "3.14", "\n", "--", "a_b", "(x)", "MIT", "naïve"]
    texts = [*ODD_TEXTS, *extra]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n_random)]
    rows = [(i * 7 % 1009, t, "en" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words bigint").repartition(3)
