"""Helpers and edge-case data for building test corpora."""

import random
import struct
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

# Output and intermediate column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = "kept n_words score digest size count partition row found block group toxic key likely c0".split()
CLASHING_COLUMNS += "_toxicity _score _text _bucket _Result row_no cut form".split()


def generate_prose(seed, num_words):
    """Generate lines of random, mostly unique words interspersed with stop words."""
    rng = random.Random(seed)
    words = [
        f"w{rng.randrange(10**6):x}" if n % 5 else rng.choice(["the", "of", "and"])
        for n in range(num_words)
    ]
    return "".join(
        word + ("\n" if n % 12 == 11 else " ") for n, word in enumerate(words)
    ).strip()


# All addresses and numbers are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one  two",
    "one two three four five",
    "12 34 ... !!!",
    "a a a a a a a",
    "x y z x y z x y q\nx y z\n\n \nx y z\n \nx y z\r\n",
    "It's  we'll  they'RE   x　 y\x85 z\x1c w\x00v <|endoftext|> end \n",
    "İstanbul ΟΔΟΣ straße Kelvin é ́a 中文 字。 😀😀 𝒳𝒴 नमस्ते दुनिया",
    "#a* $b% &c| <d>\n- one\n• two…\nthree ... ",
    "MIT license; mit\nLICENSE, the Apache-License. General Public License general public mıt license mit licenseé",
    "a@b.co+c@d.org x@y 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004 é 4111 1111 1111 1111 4111-1111-1111-1112",
    "😀 +1 (000) 555-0100, +12 34, +4111111111111111 and u@1.2.3.4 then 1.2.3."
    + "9" * 5000,
    generate_prose(1, 200),
    generate_prose(1, 200),
    generate_prose(1, 200).upper(),
    generate_prose(1, 210),
    generate_prose(2, 60_000),
    "ab" * 100_000 + " who@example.org",
    "spam and " * 30_000,
]


class Corpus:
    """A directory containing the ``documents`` and ``labels`` tables. ``str()`` returns its path."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __str__(self):
        return str(self.folder)

    @classmethod
    def write(cls, folder, texts):
        ids = pa.array([7 * n - 20 for n in range(len(texts))], pa.int64())
        non_null_mask = [n % 2 == 0 for n in range(len(texts))]
        documents = {
            "doc_id": ids,
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(
                ["en" if has_value else None for has_value in non_null_mask],
                pa.string(),
            ),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [len(text) if text else None for text in texts], pa.int64()
            ),
            **dict.fromkeys(
                CLASHING_COLUMNS, pa.array(["clash"] * len(texts), pa.string())
            ),
        }
        labels = pa.array(
            [0 if has_value else None for has_value in non_null_mask], pa.int32()
        )
        pq.write_table(pa.table(documents), folder / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
            folder / "labels.parquet",
        )
        return cls(folder)

    def column(self, table, name):
        rows = pq.read_table(self.folder / f"{table}.parquet", columns=["doc_id", name])
        return dict(zip(*rows.to_pydict().values()))

    @cached_property
    def texts(self):
        """Document texts keyed by ``doc_id``, with nulls replaced by empty strings."""
        return {
            doc_id: text or ""
            for doc_id, text in self.column("documents", "text").items()
        }

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.register(
                "documents", pq.read_table(self.folder / "documents.parquet")
            )
            return pa.table(connection.sql(query))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding all ``CLASHING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["clash"] * len(rows), pa.string())),
    }
    return spark.createDataFrame(pa.table(columns))


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt halfway through its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("made to fail")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)
