"""Small test corpora. All text is synthetic, including the corrupted and low-quality samples."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use, for testing name collisions.
COLLIDING_COLUMN_NAMES = (
    "key row count size rate copies lines kept score fingerprint ids learned priority shard source_key lot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 345 !!! ...",
    "Ünïcödé  İstanbul ΟΔΟΣ 日本語のテキスト。 😀😀 é ́a",
    "non breaking　and other   spaces\x1c\x85 here \x00 too",
    "It's  they're\n\n\nwe'll ,a.b!? <|endoftext|> done.  ",
    "line\r\nline\r\n\r\nline\n",
    "a" * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_prose(
    seed,
    num_words=120,
    syllables="ka to mi ren sol ba du ne shi lo pe ar".split(),
    line=None,
):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    parts = []
    for i in range(1, num_words + 1):
        word = "".join(
            rng.choices(syllables, range(len(syllables), 0, -1), k=rng.randint(1, 3))
        )
        parts.append(
            word
            + rng.choices(["", ",", "."], [12, 1, 1])[0]
            + ("\n" if line and i % line == 0 else " ")
        )
    return "".join(parts).strip().capitalize()


def make_documents(spark, rows):
    """Build a DataFrame from texts (given sequential IDs) or full or partial ``(doc_id, text, lang, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *(None, None, "en", "web")[len(row) :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def make_edge_case_rows():
    """Build rows covering nulls in every column, a very long text, duplicate rows and IDs, and min/max IDs."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, generate_prose(20, 220_000, line=9), "en", "books"),
        (21, generate_prose(21), None, None),
    ]
    rows += [(22, generate_prose(22), "en", "web")] * 2 + [
        (22, generate_prose(23), "en", "web")
    ]
    rows += [(None, generate_prose(24), "en", "books"), (None, None, None, None)]
    return rows + [
        (-(2**63), generate_prose(25), "en", "web"),
        (2**63 - 1, generate_prose(26), "en", "web"),
    ]


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
