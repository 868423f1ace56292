"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00",
    "nul\x00inside \x00 \x00\x00 word\x1c\x1f",
    "No\u00a0break \u2003 em\u3000 space\u0085 next \u2028 \u1680 x\u00a0  y",
    "It's WE'LL they've 'tis rock'n'roll a.b,c!d\"e#f 12,5 x1.",
    "Größe İstanbul ǅ naïve e\u0301 Привет, мир. 你好，世界 😀😀 👩‍👩‍👧",
    "<|endoftext|> is plain<|endoftext|>text",
    "trailing   \n\n  spaces \n",
    "a" * 3_000,
    "ab " * 400,
    " " * 500 + "x",
]


def split_words(text):
    """Split text on ASCII whitespace. Return an empty list for null."""
    return WORD_PATTERN.findall(text or "")


def generate_text(
    rng,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "tu", "ré", "sha", "vo", "ü", "pri"),
):
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def generate_corpus_rows(seed=0):
    """Generate (doc_id, text) rows with exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    passages = [generate_text(rng, size) for size in (6, 7, 9, 12, 13, 14, 20, 60)]
    originals = [generate_text(rng, size) for size in (30, 80, 120)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *passages, *originals * 3]
    texts += [
        replace_random_words(rng, rng.choice(originals), rng.randint(1, 3))
        for _ in range(25)
    ]
    for _ in range(40):
        prefix, suffix = (generate_text(rng, rng.randint(0, 9)) for _ in range(2))
        parts = [prefix, *rng.sample(passages, 2), suffix]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [" ".join(rng.choices("ab", k=rng.randint(10, 90))) for _ in range(12)]
    texts.append(
        f"{generate_text(rng, 9_000)} {passages[-1]} {generate_text(rng, 3_000)} {originals[0]}"
    )
    rng.shuffle(texts)
    rows = [(7 * index - 100, text) for index, text in enumerate(texts)]
    null_id_text = generate_text(rng, 25)
    duplicate_id_text = generate_text(rng, 25)
    rows += [
        *rows[:5],
        (None, originals[1]),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(2, duplicate_id_text), (2, f"{duplicate_id_text} z")]
    rng.shuffle(rows)
    return rows


def create_corpus_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from ``rows``, spread across multiple partitions."""
    return create_df(spark, rows, schema).repartition(3)


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted((tuple(row) for row in rows), key=repr)
