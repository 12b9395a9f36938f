"""Small test corpora and related helpers. All text is synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemates.llm.pii_patterns import passes_luhn
from tablemates.llm.terms import TERM_PATTERN

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "a",
    "  two  spaces\tand a tab\r\nand a line\x0b\x0c ",
    "no break em\x1cseparator\x85next \x00nul",
    "Ünïcödé É é é ß İ 漢字かな 🙂👩‍👩‍👧 \U0010fffd",
    "<s> </s> <unk> <0x0A> &amp; \\n",
    "again and again " * 40,
    "x" * 700,
]
REFERENCE_PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def documents(spark, texts: Iterable[str | None], **columns: list) -> DataFrame:
    """Build a corpus DataFrame with three partitions.

    Unless overridden in ``columns``, IDs start at 0 and all rows have the same language and source.
    """
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["xx"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    return spark.createDataFrame(pa.table(defaults | columns, DOCUMENTS)).repartition(3)


class TextGenerator(Random):
    """Generate synthetic text whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, syllables: str = "ka lo mi ne su ra te vo an is"):
        super().__init__(seed)
        self._words = [
            "".join(self.choices(syllables.split(), k=self.randint(1, 4)))
            for _ in range(800)
        ]

    def words(self, count: int) -> list[str]:
        return [
            self._words[int(len(self._words) ** self.random()) - 1]
            for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        words = self.words(n_words)
        return "\n".join(
            " ".join(words[start : start + 20]).capitalize() + "."
            for start in range(0, n_words, 20)
        )

    def edited(self, text: str, n_edits: int, alphabet: str = "qwé漢🙂") -> str:
        """Return ``text`` after ``n_edits`` random character insertions, deletions or substitutions."""
        for _ in range(n_edits):
            position, (n_deleted, n_inserted) = self.randint(0, len(text)), self.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            text = (
                text[:position]
                + self.choice(alphabet) * n_inserted
                + text[position + n_deleted :]
            )
        return text


def terms_in(text: str | None, pattern: str = TERM_PATTERN) -> Counter:
    """Return the frequency of each term matching ``pattern``, lowercasing ASCII letters only."""
    return Counter(re.findall(pattern, (text or "").encode().lower().decode()))


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each ``REFERENCE_PII_PATTERNS`` match that passes validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the given tables and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(query).to_arrow_table()


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> list:
    """Collect the rows as dictionaries, or the values of a single column, ordered by ``doc_id``."""
    table = df.toArrow().sort_by("doc_id")
    return (table[column] if column else table).to_pylist()
