"""Small test corpora. All text is synthetic."""

import random

from catalogkit.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "size",
    "copies",
    "place",
    "col",
    "count",
    "salt",
    "words",
    "fingerprint",
    "prediction",
    "text_sha256",
    "host",
    "part",
    "odd.name",
]


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vé",
        "Do",
        "ni",
        "pa",
        "que",
        "zo",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits=1):
    """Return ``text`` with ``n_edits`` random word replacements applied."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _build_edge_case_rows():
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "É",
        "é",
        "1234 !!!",
        "nul\x00 bytes \x00\x00 and emoji 🙂 " * 6,
        "nul\x00 bytes \x00\x00 and emoji 🙂 " * 3 + "\x00",
        "a" * 400,
        "a" * 90,
        "wide\u00a0spaces\u3000 and\u2028 lines \x0b\x1c here",
        generate_text(3, 30_000) + " " + passage,
        original,
        original,
        original.upper(),
        *(replace_random_words(original, seed) for seed in range(12)),
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20)}"
            for seed in range(10, 16)
        ),
        *(generate_text(seed, seed) for seed in range(20, 50)),
    ]
    rows = [
        (3 * n - 9, text, "xx" if n % 5 else None, f"s{n % 4}" if n % 7 else None)
        for n, text in enumerate(texts)
    ]
    duplicate_row = rows[-1]
    duplicate_id_row = (rows[-2][0], passage, "xx", "s1")
    null_id_rows = [
        (None, original, "xx", "s0"),
        (None, generate_text(4, 40), "xx", "s0"),
        (None, None, None, None),
    ]
    return [*rows, duplicate_row, duplicate_row, duplicate_id_row, *null_id_rows]


# Covers nulls in every column, empty and very long texts, exact and near duplicates, shared passages,
# and duplicate rows and ids.
EDGE_CASE_ROWS = _build_edge_case_rows()
SHARED_PASSAGE = generate_text(2, 60)


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        spark.createDataFrame([(*row, None, None)[:4] for row in rows], SCHEMA)
    )


def with_clashing_columns(df):
    return materialize(
        df.selectExpr(
            "*", *(f"'{name}' as `{name}`" for name in CLASHING_COLUMNS)
        ).coalesce(3)
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
