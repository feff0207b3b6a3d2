"""Small test corpora. All texts are synthetic, and the malformed or unusual ones are intentional."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOC_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": "sk vor dal hei rik sto bjo gra".split(),
    "south": "la mi no pe ta lu ca si".split(),
    "east": "жи ра ко мы ту ле ва ни".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id_hash text_hash count copies copy size score label node tile words window start "
    "length shard rank bucket weight spans position digest draw priority unnamed _salt place"
).split()


def words(rng, count, language="south"):
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng, num_words, language="south"):
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng, text, num_replacements):
    """Return the text with randomly chosen words replaced."""
    tokens = text.split(" ")
    for _ in range(num_replacements):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows(first_id=9000, long_words=30_000):
    """Return rows with nulls, blanks, unusual characters, a very long text and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text = random_text(rng, 70)
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "Two  Words",
        "12 34 !!",
        "\x00 nul\x00byte \x7f \x1c\x85",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}T\N{NO-BREAK SPACE}\N{KELVIN SIGN} \N{SNAKE}"
        * 30,
        "<|endoftext|> is only text",
        "a" * 700,
        random_text(rng, long_words, "east"),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_id_rows = [(first_id - 1, duplicate_text)] * 3 + [
        (first_id - 1, random_text(rng, 60))
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, random_text(rng, 50)),
        (None, None),
        (None, None),
        (-5, "minus"),
    ]


def make_docs_df(spark, rows, schema=DOC_SCHEMA, partitions=3):
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    extra_columns = {
        name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS
    }
    return (
        make_df(spark, rows, schema).repartition(partitions).withColumns(extra_columns)
    )
