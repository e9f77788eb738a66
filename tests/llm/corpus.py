"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainlane.llm.jobs import SCHEMAS
from rainlane.operators.frames import create_literal_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_no key word bits lane place block role group position length prefix verdict share is_suspect
    score keep kept rejected shard slot set_id ids""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ken lu sa vi don pe a"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "12 34 !?"),
    (5, "one"),
    (6, "ONE"),
    (7, "o n e"),
    (8, " o\tne"),
    (9, "one two ▁ É é é 漢字 😀 \x00 <|endoftext|> İ"),
    (10, generate_text(1, 60)),
    (10, generate_text(1, 60)),
    (10, generate_text(2, 60)),
    (None, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (-7, generate_text(4, 30_000)),
    (2**62, replace_random_words(generate_text(4, 30_000), 0, 100)),
    (11, "x" * 20_000),
    (12, generate_text(5, 200) + " a"),
    (13, generate_text(5, 200) + " b"),
]

_SAMPLE_HTML = "<p>" + generate_text(6, 40) + "</p>"
EDGE_CASE_ROWS = {
    "documents": [
        (doc_id, text, "xx" if doc_id != 5 else None, None, None)
        for doc_id, text in EDGE_CASE_TEXTS
    ],
    "pages": [
        (5, "http://example.org/a b\r\nWARC-Type: revisit", _SAMPLE_HTML),
        (-3, None, _SAMPLE_HTML),
        (None, "http://example.org/é", _SAMPLE_HTML),
        (6, "", None),
        (7, "u", ""),
        (8, "u", "é" * 49 + "x"),
        (9, "u", "é" * 49 + "x"),
        (10, "u", "é" * 50),
        (10, "u", "é" * 50),
        (11, "u", "é" * 50),
        (12, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
        (13, "u", "漢" * 100_000),
    ],
    "embeddings": [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (-50, [0.0, 0.0]),
        (50, None),
        (100, [1.0, None]),
        (150, [float("nan"), 1.0]),
        (200, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
        (3, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (1, [-3.0, 2.0]),
    ],
}


def write_corpus(tables_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write the three corpus tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' columns or require quoting."""
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]]
    )


def read_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(tables_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the corpus tables as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(tables_dir, f"{name}.parquet"))).create_view(
                name
            )
        return conn.sql(statement).to_arrow_table()
