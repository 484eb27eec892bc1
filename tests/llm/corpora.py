"""Small synthetic corpora and shared test helpers."""

import random
import re
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from hallscope.llm.tokenizing import resolve_tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def make_random_text(seed: int, n_words: int, n_types: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_types)}" for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one  TWO"),
    (-6, "Ünï ÇODE 日本語　の 🙂 text\x00with\x1fcontrols\xa0and\x85more"),
    (7, make_random_text(7, 120)),
    (7, make_random_text(7, 120)),
    (7, make_random_text(8, 120)),
    (None, make_random_text(9, 120)),
    (None, None),
    (2**62, make_random_text(10, 60_000)),
]


def documents(spark, rows, n_partitions: int = 3):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    colliding_columns = [
        "key",
        "row",
        "start",
        "end",
        "ids",
        "spans",
        "kept",
        "words",
        "fingerprint",
        "n_words",
        "held_out",
    ]
    df = spark.createDataFrame(table).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in colliding_columns)
    )
    return df.repartition(n_partitions)


def read_stored_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
