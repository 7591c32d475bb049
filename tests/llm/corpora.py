"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key row place count size first rank draw group cut _slice _place a.b".split()
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def windows(words, width):
    return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]


def positions_to_spans(positions):
    """Merge consecutive positions into sorted half-open ranges."""
    positions = set(positions)
    starts = sorted(n for n in positions if n - 1 not in positions)
    return list(zip(starts, sorted(n + 1 for n in positions if n + 1 not in positions)))


class TextGenerator:
    """Random text generator whose vocabulary includes long and non-ASCII words."""

    def __init__(self, seed=0, vocabulary=5000):
        self.random = random.Random(seed)
        syllables = "ka lo mi ne su ra té vü zo shi pla gren".split()
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 6)))
            for _ in range(vocabulary)
        ]

    def words(self, num_words):
        return self.random.choices(self.vocabulary, k=num_words)

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        """Return the text with random words replaced, inserted or deleted."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(max(len(words), 1))
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame from strings or (doc_id, text[, lang[, source]]) tuples.

    Plain strings use their index as `doc_id`.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    rows = [
        {"lang": "en", "source": "web"} | dict(zip(DOCUMENTS.names, row))
        for row in rows
    ]
    rows = [row | {"n_chars": row["text"] and len(row["text"]) or 0} for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS)).repartition(3)


def with_clashing_columns(df, *output_columns):
    """Add sentinel string columns whose names collide with internal and given output columns."""
    names = (*INTERNAL_COLUMN_NAMES, *output_columns)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_as_dicts(df):
    """Collect rows as dicts, asserting that `with_clashing_columns` values are preserved."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    if "_slice" in df.columns:
        passthrough_columns = set(INTERNAL_COLUMN_NAMES) - {"size"}
        assert all(row[name] == "mine" for row in rows for name in passthrough_columns)
    return rows


def by_id(df, id_column="doc_id"):
    rows = collect_as_dicts(df)
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
