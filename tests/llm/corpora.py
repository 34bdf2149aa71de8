"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept score row lines positions variant block bucket hash size words spans license dice "
    "component_id n_shingles item_id start ids lang_pred _salt _slices _word _bits a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa ze".split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, num_words=80):
    """Generate text with ten words per sentence and four sentences per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (None, generate_text(1)),
    (-(2**63), None),
    (-1, ""),
    (0, " \t\r\n\n"),
    (1, "One"),
    (2, "one"),
    (3, generate_text(1)),
    (3, generate_text(1)),
    (4, generate_text(2)),
    (4, generate_text(3)),
    (5, generate_text(3).upper()),
    (
        6,
        "ÉCOLE Straße İi \0 \N{FERRIS WHEEL}\N{NO-BREAK SPACE}日本語のテキスト\r\n" * 3,
    ),
    (
        7,
        "éCOLE Straße İi \0 \N{FERRIS WHEEL}\N{NO-BREAK SPACE}日本語のテキスト\r\n" * 3,
    ),
    (8, "x" * 30_000),
    (9, "x" * 20_000 + " " + generate_text(4, 30_000)),
    (10, None),
    (2**63 - 1, generate_text(1)),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).select("*", *extra_columns)


def with_extra_columns(rows):
    """Append to each row the extra column values that `create_documents_df` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def read_generated_rows(data_dir, table_name, *columns):
    """Read the given columns of a generated table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]
